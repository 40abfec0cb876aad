"""Quality rules: measures of words, lines and repetition, and bands of perplexity per language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelcast.llm import perplexity, text
from panelcast.llm.store import prepare, written

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          min_words: int = 50, repeat_percent: int = 50, spread: float = 3.0, least_room: float = 0.1,
          least_texts: int = 20) -> DataFrame:
    """The measures of every document and whether it stays.

    n_words, word_chars (code points in words), n_symbols (any of ``#*$%&|<>``), n_dup_lines (lines
    with a word that equal an earlier one) and n_repeat_words (words in runs of three that the text
    has twice or more).  base_failed: fewer than ``min_words`` words, or more than
    ``repeat_percent`` % of them in repeated runs.  perplexity: of the character model learned from
    all rows.  kept: not base_failed, and the log perplexity is within the quartiles of its language
    widened by ``spread`` times their distance on either side, by
    ``least_room`` at least.  A language with fewer than ``least_texts`` texts has no quartiles worth
    the name and takes those of all languages together.  Documents that failed do not count
    for the quartiles, and copies count once, also most edited ones: else a text that fills most of
    a language would leave no room for the others.  Rows without a language form one of their own.
    Null texts have no words.
    """
    prepare(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(perplexity.learn(docs, text_col))

    @F.arrow_udf(", ".join(f"{c} long" for c in (*MEASURES, "sketch")) + ", surprise double")
    def measured(texts: pa.Array) -> pa.Array:
        columns = [pa.array(x) for x in (*measures(texts), perplexity.log_perplexity(model.value, texts))]
        return pa.StructArray.from_arrays(columns, [*MEASURES, "sketch", "surprise"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("version"),
                       measured(text_col).alias("m")).select("doc_id", "lang", "version", "m.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    rows = written(rows.withColumn("base_failed", failed), "measures")
    quarters = F.percentile_approx("surprise", [0.25, 0.75], 10_000)
    one = F.when(F.col("n_words") < 3, F.col("version")).otherwise(F.col("sketch"))
    texts = (rows.where("not base_failed").groupBy("lang", one.alias("one"))
             .agg(F.min(F.struct("version", "surprise")).alias("first")).select("lang", "first.surprise"))
    bands = texts.groupBy("lang").agg(quarters.alias("own"), F.count("*").alias("texts")).withColumnRenamed("lang", "band")
    bands = bands.crossJoin(F.broadcast(texts.agg(quarters.alias("all"))))  # one row
    bands = bands.select("band", F.when(F.col("texts") < least_texts, F.col("all")).otherwise(F.col("own")).alias("q"))
    room = F.greatest(spread * (F.col("q")[1] - F.col("q")[0]), F.lit(least_room))
    within = F.col("surprise").between(F.col("q")[0] - room, F.col("q")[1] + room)
    return rows.join(bands, rows.lang.eqNullSafe(bands.band), "left").select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
        F.exp("surprise").alias("perplexity"))


def measures(texts: pa.Array) -> np.ndarray:
    """The five measures (rows) of each text (columns), and the smallest hash of its runs of three
    words, which copies of a text mostly share even if they were edited."""
    out = np.zeros((len(MEASURES) + 1, len(texts)), np.int64)
    for first, bounds, data in text.chunks(texts):
        n = len(bounds) - 1
        own = out[:, first : first + n]
        hashes, _, firsts = text.words(bounds, data, exact=True)
        own[0] = np.diff(firsts)
        own[1] = _between((~text.SPACE[data]) & ((data & 0xC0) != 0x80), bounds)
        own[2] = _between(_SYMBOL[data], bounds)

        starts, ends, lines = text.line_spans(bounds, data)
        full, _, _ = text.ink(data, starts, ends)
        row = np.repeat(np.arange(n), np.diff(lines))[full]
        _, at = np.unique(_of_row(text.spans(data, starts[full], ends[full], exact=True), row), return_index=True)
        own[3] = np.bincount(row, minlength=n) - np.bincount(row[at], minlength=n)

        runs, at = text.grams(hashes, firsts, 3)
        row = np.searchsorted(firsts, at, "right") - 1
        some, starts = np.unique(row, return_index=True)
        own[5, some] = np.minimum.reduceat(runs, starts).view(np.int64) if len(some) else 0
        _, inverse, counts = np.unique(_of_row(runs, row), return_inverse=True, return_counts=True)
        at = at[counts[inverse] > 1]
        repeated = np.zeros(len(hashes), bool)
        for k in range(3):
            repeated[at + k] = True
        own[4] = _between(repeated, firsts)
    return out


def _between(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks lie between each two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def _of_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within a row."""
    return text.mix(hashes + text.mix(row.astype(np.uint64) + np.uint64(1)))
