"""Archives, token stores and shards: exact round trips on texts made up for the tests."""

import gzip
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import archives, sharding, token_store

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def arc(version, records):
    """An ARC file; each record is (url, date, body)."""
    about = f"{version} 0 Example\nURL IP-address Archive-date ...\n".encode()
    extra = b"" if version == 1 else b" 200 - - 0 x.arc"
    out = b"filedesc://x.arc 0.0.0.0 20010203 text/plain %d\n%s\n" % (len(about), about)
    for url, date, body in records:
        out += b"%s 192.0.2.7 %s text/html%s %d\n%s\n" % (url, date, extra, len(body), body)
    return out


def test_arc_records_become_warc_records(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
    long = b"\xff\x00 bytes that are no text\r\n\r\nWARC/1.1\r\n" * 40
    old = [(b"http://a.example/with blank", b"20010203040506", http + long), (b"http://b.example/", b"2001020304", http)]
    new = [(b"http://c.example/", b"20020203040506", http + long), (b"dns:c.example", b"20020203040506", b"192.0.2.9\n")]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(arc(1, old))
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(arc(2, new)))
    archives.convert(archives.archive_files(spark, str(tmp_path / "arc")), str(tmp_path / "warc"))
    got = {r.uri: r for r in archives.read_warc(archives.archive_files(spark, str(tmp_path / "warc"))).collect()}
    a, b, c, dns = (got[x[0].decode()] for x in [*old, *new])
    assert [r.record_type for r in (a, b, c, dns)] == ["revisit", "response", "response", "resource"]
    assert a.refers_to == c.record_id and a.payload is None and a.digest == c.digest == hashlib.sha1(long).hexdigest()
    assert bytes(c.payload) == long and bytes(c.head) == http and bytes(b.payload) == b"" and bytes(dns.payload) == b"192.0.2.9\n"
    assert b.date == "2001-02-03T04:00:00Z" and dns.head is None


def test_a_cut_archive_raises(spark, tmp_path):
    (tmp_path / "cut.arc").write_bytes(arc(1, [(b"http://a.example/", b"2001", b"HTTP/1.0 200 OK\r\n\r\nabc")])[:-3])
    with pytest.raises(Exception, match="declared length"):
        archives.read_arc(archives.archive_files(spark, str(tmp_path))).collect()


def test_token_ids_match_the_tokenizer(spark, odd_docs, tmp_path):
    made_up = ["a　 b  c", "é  x  y", "don't  \n\n stop<|endoftext|> \x1c!\x1c now", "\t\tx ", "The the THE"] * 3
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(made_up, 100)), "doc_id long, text string"))
    token_store.write_ids(docs, str(tmp_path / "ids"), TOKENIZER, end_id=2)
    got = token_store.read_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in docs.collect()]
    key = lambda x: (x[0] or 0, x[1])
    assert sorted(((r.doc_id, x) for r, x in zip(got, ids)), key=key) == sorted(want, key=key)
    assert [r.start for r in got] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    found = [r.doc_id for r in got if r.doc_id is not None]
    assert found == sorted(found)

    token_store.write_ids(docs.limit(0), str(tmp_path / "none"), TOKENIZER)
    assert token_store.read_ids(spark, str(tmp_path / "none")).count() == 0


def test_shards_hold_every_row_once(spark, odd_docs, tmp_path):
    docs = odd_docs.withColumn("slot", F.lit("clashes")).union(
        spark.range(500).select("id", F.concat(F.lit("t"), "id"), F.lit("en"), F.col("id"), F.lit("x")))
    got = sharding.write_shards(docs, str(tmp_path / "a"), shards=7, seed=3).collect()
    key = lambda r: (r.doc_id or -1, zlib.crc32((r.text or "").encode()), r.lang or "", r.keep)
    assert sorted(map(key, got)) == sorted(map(key, docs.collect()))
    places = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in places.values())
    assert {len(x) for x in places.values()} == {73, 74}
    own = {r.doc_id: r.shard for r in got if r.text and r.text.startswith("t")}
    assert 40 < sum(own[k] == own[k + 1] for k in range(10, 400)) < 80  # neighbours meet by chance only
    again = sharding.write_shards(docs.repartition(3), str(tmp_path / "b"), shards=7, seed=3).collect()
    assert {(key(r)[:2], r.shard, r.slot) for r in got} == {(key(r)[:2], r.shard, r.slot) for r in again}
    assert sharding.write_shards(docs.limit(0), str(tmp_path / "c"), shards=7).count() == 0
