"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes the documents that the stage before it kept and returns them in the same columns;
the last one returns ids.  Every result is written as Parquet under the session's checkpoint folder
and read again, so a run that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelcast.llm import decontaminate, language_id, line_dedup, near_dedup
from panelcast.llm.queries import table, with_pieces
from panelcast.llm.store import written


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one, so that none has the name of one that an operator adds."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*rest).alias("rest"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(c if c in ("doc_id", "text") else F.col(f"rest.`{c}`") for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones have; texts without letters and
    those that no language explains better than the rest go."""
    found = language_id.identify(packed(docs), language_id.learn(docs))
    return unpacked(found.where((F.col("lang_pred") != "und") & (F.col("score") >= 0.5)), docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a line that ten or more of them share stays only at its first occurrence,
    so one copy of a text that is repeated as a whole stays; n_chars follows the text, and documents
    of which only white space stays go."""
    left = line_dedup.drop_lines(packed(docs), line_dedup.keep_bitmaps(docs, min_docs=10, keep_first=True))
    left = unpacked(left.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")), docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by 80 % shared 5-word shingles: that with the smallest id.
    Rows with equal ids count as one document and stay or go together, and so do those without an id."""
    kept = near_dedup.near_duplicates(docs, words=5, percent=80).where("kept").select("doc_id").distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.doc_id), "left_semi")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return decontaminate.without_leaks(docs, decontaminate.leaked_items(docs, table(spark, data_dir, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return with_pieces(docs)


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("near dedup", one_of_near_copies),
    ("decontamination", without_benchmark_items),
    ("SentencePiece", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
