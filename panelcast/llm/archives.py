"""Web archives: conversion of legacy ARC files to WARC, and a reader for the result.

An ARC file opens with a version block; every record then has one header line, whose fields depend
on the version, and a body of the length that the line declares.  ARC has no record identifiers,
types or digests, so the converter makes them: identifiers from a record's place in its file,
types from its content, SHA-1 digests from its payload.  Captures that repeat the payload of
another one become revisit records, which keep only their HTTP headers.

Archives are read as rows of Spark's ``binaryFile`` source and written by its text writer, so they
may lie in any store that Spark reaches.  Memory per task is one compressed file and one record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelcast.llm.store import prepare, written

# Fields of a record's header line, by version; only the first one may hold blanks.
ARC_FIELDS = {
    1: ["url", "ip", "date", "mime", "length"],
    2: ["url", "ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"],
}
_CAPTURE = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("ip", pa.string()),
                      ("date", pa.string()), ("mime", pa.string()), ("head", pa.binary()), ("payload", pa.binary()),
                      ("digest", pa.string())])
_WARC = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
                   ("digest", pa.string()), ("refers_to", pa.string()), ("head", pa.binary()), ("payload", pa.binary())])
BATCH_BYTES = 1 << 22


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """The archives of a folder as rows with their path and content, compressed or not."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")


def read_arc(files: DataFrame) -> DataFrame:
    """The records of ARC files: record_id, record_type (``response`` for HTTP captures, else
    ``resource``), uri, ip, date (ISO 8601), mime, head (HTTP headers, null for a resource), payload
    and digest (SHA-1 in base 32).  A body shorter than declared or an unreadable header line raises
    an error that names the file."""
    prepare(files.sparkSession)
    return files.mapInArrow(lambda batches: _batches(_arc_records, batches, _CAPTURE), _ddl(_CAPTURE))


def read_warc(files: DataFrame) -> DataFrame:
    """The records of WARC files: record_id, record_type, uri, date, digest (SHA-1 in hexadecimal),
    refers_to (the record that a revisit repeats), head and payload."""
    prepare(files.sparkSession)
    return files.mapInArrow(lambda batches: _batches(_warc_records, batches, _WARC), _ddl(_WARC))


def convert(files: DataFrame, path: str, newest: Column | None = None, min_bytes: int = 1000) -> None:
    """Write the records of ARC files as gzipped WARC files under ``path``.

    Of captures with equal payloads of at least ``min_bytes`` bytes the one with the largest
    ``newest`` (an expression over the columns of ``read_arc``; by default its date) stays whole
    and the others refer to it.  Ties go to the larger record_id, nulls come last."""
    captures = read_arc(files)
    rank = (F.col("date") if newest is None else newest).alias("rank")
    whole = (F.col("record_type") == "response") & (F.octet_length("payload") >= min_bytes)
    known = written(captures.where(whole).select("digest", "record_id", "uri", "date", rank), "captures")
    first = known.groupBy("digest").agg(F.max(F.struct("rank", "record_id", "uri", "date")).alias("first"), F.count("*").alias("n"))
    first = written(first.where("n > 1").select("digest", "first"), "originals")
    repeats = known.select("digest", "record_id").join(first, "digest").where("record_id <> first.record_id")
    repeats = written(repeats.select("record_id", "first"), "revisits")
    (captures.join(repeats, "record_id", "left").select(_warc_text().cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path))


def _warc_text() -> Column:
    """One record without the two line ends behind it, which the writer adds."""
    again = F.col("first").isNotNull()
    empty = F.lit(b"")
    body = F.concat(F.coalesce("head", empty), F.when(again, empty).otherwise(F.col("payload")))
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise(F.col("record_type"))),
        ("WARC-Record-ID", F.format_string("<urn:uuid:%s>", "record_id")),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.col("uri")),
        ("WARC-IP-Address", F.col("ip")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(again, F.format_string("<urn:uuid:%s>", "first.record_id"))),
        ("WARC-Refers-To-Target-URI", F.col("first.uri")),
        ("WARC-Refers-To-Date", F.col("first.date")),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.when(F.col("head").isNotNull(), "application/http;msgtype=response").otherwise(F.col("mime"))),
        ("Content-Length", F.octet_length(body).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    head = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'string'}" for f in schema)


def _batches(parse, batches, schema):
    rows, size = [], 0
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            file = pa.input_stream(content.as_buffer())
            file = gzip.GzipFile(fileobj=file) if content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b" else file
            for row in parse(path, io.BufferedReader(file, 1 << 18)):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _body(path: str, file, length: str) -> bytes:
    body = file.read(int(length))
    if len(body) < int(length):
        raise ValueError(f"{path}: a record ends before its declared length")
    return body


def _arc_records(path: str, file):
    version, place = 1, 0
    while line := file.readline():
        line = line.strip(b"\r\n").decode("utf-8", "replace")
        if not line:
            continue
        if line.startswith("filedesc://"):  # the version stands in the block that this line opens
            block = _body(path, file, line.rsplit(" ", 1)[-1])
            version = int(block.split(b" ", 1)[0])
            continue
        values = line.rsplit(" ", len(ARC_FIELDS[version]) - 1)
        if len(values) < len(ARC_FIELDS[version]) or not values[-1].isdigit():
            raise ValueError(f"{path}: not a record header of ARC version {version}: {line[:200]}")
        record = dict(zip(ARC_FIELDS[version], values, strict=True))
        block, head = _body(path, file, record["length"]), None
        if block.startswith(b"HTTP/"):
            head, gap, block = block.partition(b"\r\n\r\n")
            head += gap
        date = record["date"].ljust(14, "0")
        yield {
            "record_id": str(uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{place}")), "uri": record["url"], "ip": record["ip"],
            "record_type": "resource" if head is None else "response", "mime": record["mime"], "head": head, "payload": block,
            "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            "digest": base64.b32encode(hashlib.sha1(block).digest()).decode()}
        place += 1


def _warc_records(path: str, file):
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while line := file.readline().strip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(": ")
            fields[name.lower()] = value
        block, head = _body(path, file, fields["content-length"]), None
        if fields.get("content-type", "").startswith("application/http"):
            head, gap, block = block.partition(b"\r\n\r\n")
            head += gap
        name = lambda key: fields[key][10:-1] if key in fields else None
        yield {"record_id": name("warc-record-id"), "record_type": fields["warc-type"], "uri": fields.get("warc-target-uri"),
               "date": fields["warc-date"], "digest": base64.b32decode(fields["warc-payload-digest"][5:]).hex(),
               "refers_to": name("warc-refers-to"), "head": head,
               "payload": None if fields["warc-type"] == "revisit" else block}
