"""Corpus jobs over a data folder that holds ``documents`` and the other text tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelcast.llm import (
    archives, decontaminate, filter_audit, infill, language_id, line_dedup, near_dedup, pieces, quality_model,
    quality_rules, sharding, simhash, token_store)
from panelcast.llm.store import written
from panelcast.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, linked from 80 % shared 4-word shingles."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), words=4, percent=80)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share: how many lines it had and
    lost, and the SHA-256 of what stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    left = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs, min_chars=1, min_docs=10))
    return left.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def in_fold(folds: int, fold: int, id_col: str = "doc_id"):
    """Whether the CRC-32 of a row's id, as text, leaves ``fold`` when divided by ``folds``; rows
    without an id are in no fold."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled four fifths that are not held out."""
    docs = table(spark, data_dir, "documents")
    languages = language_id.learn(docs.where(~in_fold(5, 0)))
    found = language_id.identify(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", in_fold(5, 0).alias("held_out"), "lang_pred", "score")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in a store of the whole corpus, how many they are, and
    their CRC-32, all read back from the store."""
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_ids(table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return token_store.read_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen random shards of the corpus with equal row counts: the place of each document, its
    size and the CRC-32 of its text, read back from the shards."""
    path = scratch_path(spark, "shards")
    placed = sharding.write_shards(table(spark, data_dir, "documents").select("doc_id", "text"), path, shards=16)
    words = F.coalesce("text", F.lit("")).cast("binary")
    return placed.select(
        "doc_id", (F.octet_length(words) + 1).cast("long").alias("size"), F.crc32(words).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def converted_captures(spark: SparkSession, arc_dir: str, page_id: Column) -> DataFrame:
    """Legacy archives converted to WARC and read back: each capture's page, the size and SHA-1 of
    its full payload, its record type, and for revisits the page whose record holds the payload.

    ``page_id`` finds a capture's page number, as text, in its HTTP headers (column ``head``)."""
    path = scratch_path(spark, "warc")
    page = F.nullif(page_id, F.lit("")).cast("long")
    archives.convert(archives.archive_files(spark, arc_dir), path, newest=page, min_bytes=1000)
    records = archives.read_warc(archives.archive_files(spark, path))
    records = written(records.select("record_id", page.alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                                     F.col("digest").alias("payload_digest"), "record_type", F.col("refers_to").alias("original")), "records")
    whole = records.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("original"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"))
    return records.join(whole, "original", "left").select(
        "page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item of which it holds a copy, edited ones included,
    with the score of their alignment."""
    leaks = decontaminate.leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "score", "last_word")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of the three quarters that are
    not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model.learn(docs, table(spark, data_dir, "labels").where(~in_fold(4, 2)))
    return quality_model.classify(docs, model).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule measures and perplexity of every document, and whether it stays."""
    return quality_rules.judge(table(spark, data_dir, "documents"))


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document was cut for fill-in-the-middle training, and the SHA-256 of what came out
    and of the text put together from it again."""
    cut = infill.fill_in_middle(table(spark, data_dir, "documents"), seed=7, percent=100, spm_percent=50)
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", sha(F.col("output")).alias("output_sha256"),
                      sha(infill.restored("output", "form")).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in each of their 120 orders."""
    return filter_audit.audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of documents with close ones."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), words=3, most_bits=3)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, how many they are, and whether decoding them gives
    the text back."""
    return with_pieces(table(spark, data_dir, "documents").select("doc_id", "text"))


def with_pieces(docs: DataFrame) -> DataFrame:
    """doc_id, n_pieces, restored and ids of whole texts, with the model in TOKENIZER_DIR."""
    vocabulary = pieces.load(docs.sparkSession, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = pieces.encode(docs.select("doc_id", "text"), vocabulary)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "restored", "ids")
