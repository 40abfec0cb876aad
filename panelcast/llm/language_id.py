"""Language identification: known words first, then ever shorter character n-grams.

A word that the training texts hold often enough counts with its log frequency in each language.
Any other word counts with the mean of its known 4-grams; if it has none, of its 3-grams, and so
on down to single letters.  A word or n-gram is known if it makes up a minimum share of a
language's text, so the tables have a fixed largest size whatever the corpus holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from panelcast.llm import text
from panelcast.llm.store import prepare, written

LENGTHS = (4, 3, 2, 1)
WORD, ENTRIES = 0, {0: 1 << 18, 4: 1 << 16, 3: 1 << 15, 2: 1 << 13, 1: 1 << 11}
_KIND = np.random.default_rng(9).integers(1, 2**63, 8).astype(np.uint64)


@dataclass
class Languages:
    """Sorted hashes of known words and n-grams, and their log frequency in each language."""

    names: list[str]
    keys: np.ndarray
    logs: np.ndarray

    def look_up(self, hashes: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """A row of log frequencies for each hash, and whether it is known."""
        if not len(self.keys):
            return np.zeros((len(hashes), len(self.names)), np.float32), np.zeros(len(hashes), bool)
        wanted = hashes ^ _KIND[kind]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return self.logs[at], self.keys[at] == wanted


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Languages:
    """Word and n-gram frequencies over all rows that have a language.

    With L languages, at most 2**18 words and 2**16, 2**15, 2**13 and 2**11 n-grams of four to one
    letters are kept in all: each must make up L in that many of the words or n-grams of one."""
    spark = docs.sparkSession
    prepare(spark)
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    counts = labelled.mapInArrow(_tally, "lang string, kind int, key long, n long")
    counts = written(counts.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")), "frequencies")
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total")).collect()
    names = sorted({r.lang for r in totals})
    least = spark.createDataFrame([(r.lang, r.kind, r.total, r.total * len(names) / ENTRIES[r.kind]) for r in totals],
                                  "lang string, kind int, total long, least double")
    known = (counts.join(F.broadcast(least), ["lang", "kind"]).where("n >= least")
             .select("lang", "kind", "key", F.log(F.col("n") / F.col("total")).cast("float").alias("log"),
                     F.log(F.col("least") / F.col("total") / 2).cast("float").alias("floor")).toPandas())
    keys, at = np.unique(known["key"].to_numpy(np.int64).view(np.uint64) ^ _KIND[known["kind"].to_numpy(int)],
                         return_inverse=True)
    logs = np.zeros((len(keys), len(names)), np.float32)
    logs[at] = known["floor"].to_numpy(np.float32)[:, None]
    logs[at, np.searchsorted(names, known["lang"].to_numpy(str)) if len(names) else at] = known["log"]
    return Languages(names, keys, logs)


def identify(docs: DataFrame, languages: Languages, text_col: str = "text") -> DataFrame:
    """``docs`` with two more columns: lang_pred, the most probable language, and score, its
    probability from 0 to 1.  A text without letters, null ones included, is ``und`` with score 0;
    so is any text if there was nothing to learn from."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        total, letters = _totals(model, texts)
        if not model.names:
            return pa.StructArray.from_arrays([pa.array(["und"] * len(texts)), pa.array(np.zeros(len(texts)))],
                                              ["lang_pred", "score"])
        share = np.exp(total - total.max(axis=1, keepdims=True))
        best = np.where(letters, total.argmax(axis=1), len(model.names))
        score = np.where(letters, share.max(axis=1) / share.sum(axis=1), 0.0)
        return pa.StructArray.from_arrays([pa.array([*model.names, "und"]).take(pa.array(best)), pa.array(score)],
                                          ["lang_pred", "score"])

    found = docs.withColumn("_found", predict(F.col(text_col)))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("lang_pred", "score")}).drop("_found")


def _letters(texts: pa.Array) -> pa.Array:
    """Lower-case words of letters only."""
    lower = pc.utf8_lower(texts.fill_null(""))
    return pc.replace_substring_regex(lower, pattern=r"[^\p{L}]+", replacement=" ")


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` characters within the given words, and each run's word."""
    heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first, last = np.searchsorted(heads, starts), np.searchsorted(heads, ends)
    many = np.maximum(last - first - n + 1, 0)
    word = np.repeat(np.arange(len(starts)), many)
    at = np.arange(len(word)) - np.repeat(np.cumsum(many) - many, many) + first[word]
    return text.spans(data, heads[at], heads[at + n]), word


def _tally(batches):
    """Counts of words and of their n-grams, by language."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            found = {kind: [] for kind in ENTRIES}
            for _, bounds, data in text.chunks(_letters(own)):
                hashes, starts, _ = text.words(bounds, data)
                keys, at, n = np.unique(hashes, return_index=True, return_counts=True)
                found[WORD].append((keys, n))
                starts, ends = starts[at], text.word_ends(bounds, data)[at]
                for length in LENGTHS:
                    grams, word = _grams(data, starts, ends, length)
                    found[length].append(_sums(grams, n[word]))
            for kind, parts in found.items():
                if parts:
                    keys, n = _sums(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(keys), pa.string()), pa.array(np.full(len(keys), kind, np.int32)),
                         pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "kind", "key", "n"])


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, n, len(keys)).astype(np.int64)


def _totals(model: Languages, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The log probability of each text in each language, and whether it has letters."""
    total, letters = np.zeros((len(texts), len(model.names))), np.zeros(len(texts), bool)
    for first, bounds, data in text.chunks(_letters(texts)):
        hashes, starts, firsts = text.words(bounds, data)
        letters[first : first + len(bounds) - 1] = np.diff(firsts) > 0
        hashes, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        logs, known = model.look_up(hashes, WORD)
        logs[~known] = 0
        starts, ends, rest = starts[at], text.word_ends(bounds, data)[at], np.flatnonzero(~known)
        for n in LENGTHS:
            grams, word = _grams(data, starts[rest], ends[rest], n)
            parts, hit = model.look_up(grams, n)
            many = np.bincount(word[hit], minlength=len(rest))
            done = many > 0
            for k in range(len(model.names)):
                sums = np.bincount(word[hit], parts[hit, k], len(rest))
                logs[rest[done], k] = sums[done] / many[done]
            rest = rest[~done]
        sums = np.concatenate([np.zeros((1, len(model.names))), np.cumsum(logs[inverse], axis=0, dtype=float)])
        total[first : first + len(bounds) - 1] = sums[firsts[1:]] - sums[firsts[:-1]]
    return total, letters
