"""Near-duplicate documents by one-permutation MinHash.

Each distinct set of word shingles gets one signature: its hashes fall into equal ranges (bins),
the smallest hash of each bin is kept, and an empty bin borrows from the first filled one in an
order of its own.  Groups of bins form bands; sets that agree on a band share a bucket.  Candidate
pairs form stars: each member of a bucket meets its centres only, so m sets cost about m pairs.
Candidates are confirmed on the full sets.  Where that leaves a bucket in several groups, as with
pages of one template, its members are dealt into finer buckets by the shingles in which they
differ from the centre, and stars are drawn there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelcast.llm import text
from panelcast.llm.components import connected_components
from panelcast.llm.store import prepare, written

BANDS, BAND_BINS = 24, 4
BINS = BANDS * BAND_BINS
ROUNDS = 3  # of stars: the last one joined no group on any corpus measured
LACKING = 4
_EDGES = (np.arange(BINS + 1, dtype=object) * 2**64 // BINS)[:-1].astype(np.uint64)
_LENDERS = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
_SALTS = np.random.default_rng(8).integers(1, 2**63, BINS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``n`` words.  A text with fewer words has
    one hash for all of them, one without words has none."""
    for _, bounds, data in text.chunks(texts):
        hashes, _, firsts = text.words(bounds, data)
        runs, at = text.grams(hashes, firsts, n)
        cuts = np.searchsorted(at, firsts)
        for k in range(len(bounds) - 1):
            own = hashes[firsts[k] : firsts[k + 1]]
            if 0 < len(own) < n:
                yield text.grams(own, np.array([0, len(own)]), len(own))[0]
            else:
                yield np.unique(runs[cuts[k] : cuts[k + 1]])


def fingerprint(shingles: np.ndarray) -> np.uint64:
    """One hash for the whole set."""
    return text.mix(shingles * np.uint64(2) + np.uint64(1)).sum()


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of a non-empty sorted set, empty bins filled from others."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.diff(first, append=len(shingles)) > 0
    lender = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    order = _LENDERS[empty]
    lender[empty] = order[np.arange(len(empty)), filled[order].argmax(axis=1)]
    return shingles[first[lender]]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 4, percent: int = 80) -> DataFrame:
    """Documents grouped over links between similar texts.

    Two documents are linked if their sets of ``words``-word shingles share at least ``percent`` %
    of their union.  Returns for each row: doc_id, n_shingles (size of its set), component_id (the
    smallest id that it reaches) and kept (it has that id itself).

    A null or wordless text has an empty set and is linked with nothing.  Rows with equal ids keep
    their own sets; rows without an id are kept and are found only as exact copies.
    """
    spark = docs.sparkSession
    prepare(spark)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = written(source.mapInArrow(_signer(words), "doc_id long, n_shingles long, print long, bands array<long>"),
                     "signatures")
    roots = _groups(source, signed, words, percent)

    rows = signed.select("doc_id", "n_shingles", "print").join(
        roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rows.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    smallest = written(smallest, "groups")  # a join of two plain shuffles can split a large group
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (rows.join(smallest, "root", "left").withColumn("component_id", own)
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _signer(n: int):
    """Id, set size, fingerprint of the set and band hashes of every document."""

    def sign(batches):
        for batch in batches:
            sizes, prints, rows, sigs = [], [], [], []
            for k, shingles in enumerate(shingle_sets(batch.column("text"), n)):
                sizes.append(len(shingles))
                prints.append(fingerprint(shingles))
                if len(shingles):
                    rows.append(k)
                    sigs.append(signature(shingles))
            mixed = text.mix(np.array(sigs, np.uint64).reshape(-1, BINS) * _SALTS)
            bands = text.mix(mixed.reshape(-1, BANDS, BAND_BINS).sum(axis=2))
            ends = np.zeros(len(sizes) + 1, np.int32)
            ends[np.array(rows, int) + 1] = BANDS
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(prints, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(bands.reshape(-1).view(np.int64)))],
                ["doc_id", "n_shingles", "print", "bands"])

    return sign


def _buckets(signed: DataFrame) -> DataFrame:
    """The sets (print) in each bucket (band) that holds different ones."""
    banded = signed.select("print", F.explode("bands").alias("band"))
    mixed = (banded.groupBy("band").agg(F.min("print").alias("low"), F.max("print").alias("high"))
             .where("low < high").select("band"))
    return written(banded.join(mixed, "band", "left_semi").distinct(), "buckets")


def _stars(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of each bucket's members (a) with its two centres (b): the set that shares the most
    buckets with others, and that with the most copies, which is often the text that others edited."""
    sizes = members.groupBy("band").agg(F.count("*").alias("size"))
    shared = members.join(sizes, "band").groupBy("print").agg(F.sum("size").alias("shared")).join(sets.select("print", "copies"), "print")
    centres = members.join(shared, "print").groupBy("band").agg(
        F.array(F.max_by("print", F.struct("shared", "print")), F.max_by("print", F.struct("copies", "shared", "print"))).alias("b"))
    return members.join(centres, "band").select(F.col("print").alias("a"), F.explode("b").alias("b")).where("a <> b").distinct()


def _groups(source: DataFrame, signed: DataFrame, n: int, percent: int) -> DataFrame:
    """The root of each set that is linked to others.

    A star misses links between two members that its centre is not similar to.  Such members have
    shingles in common that the centre lacks, or lack some that it has; these become finer buckets,
    each with a star of its own, as long as they hold members of several groups."""
    members = _buckets(signed)
    sets = written(_shingles(source, signed, members, n), "sets")
    roots = None
    for left in reversed(range(ROUNDS)):
        met = written(_compared(_stars(members, sets), sets, percent), "compared")
        alike = met.where("alike").select("a", "b")
        roots = connected_components(alike if roots is None else roots.union(alike))
        members = _finer(met, roots) if left else members
        if members.isEmpty():
            break
    return roots


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with alike (their full sets are similar enough) and apart: shingles by which ``a``
    differs from ``b``, those that it lacks as their complements.

    A set similar to ``a`` has percent % of its shingles.  So if ``a`` shares fewer with ``b``, the
    two agree on one of the first 100 - percent % of those that ``b`` lacks."""
    left = sets.select(F.col("print").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("print").alias("b"), F.col("shingles").alias("y"))
    met = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("x", "y")))
    size, common = F.size("x"), F.col("common")
    least = F.ceil(size * percent / 100)
    own = F.slice(F.array_except("x", "y"), 1, F.greatest(size - least + 1, F.lit(1)).cast("int"))
    lacking = F.transform(F.slice(F.array_except("y", "x"), 1, LACKING), F.bitwise_not)
    return met.select("a", "b", (100 * common >= percent * (size + F.size("y") - common)).alias("alike"),
                      F.when(common < least, own).otherwise(F.concat(own, lacking)).alias("apart"))


def _finer(met: DataFrame, roots: DataFrame) -> DataFrame:
    """Buckets (band, print) of sets that differ from one centre in the same shingle, where these
    lie in several groups."""
    placed = met.join(roots.withColumnRenamed("node", "a"), "a", "left").withColumn("root", F.coalesce("root", "a"))
    shared = placed.select(F.col("a").alias("print"), "root", "b", F.explode("apart").alias("shingle")).select(
        "print", "root", F.xxhash64("b", "shingle").alias("band"))
    split = (shared.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("band"))
    return written(shared.join(split, "band", "left_semi").select("band", "print"), "buckets")


def _shingles(source: DataFrame, signed: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """The full sets (print, shingles) of all members of buckets, and how many rows have each."""
    wanted = members.select("print").distinct()
    chosen = written(signed.join(wanted, "print", "left_semi").groupBy("print").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "chosen")

    def expand(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), n))
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            flat = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            prints = np.array([fingerprint(x) for x in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["print", "shingles"])

    # Where ids repeat, texts that nobody asked for come along; their fingerprints tell them apart.
    texts = source.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi").select("text")
    sets = texts.mapInArrow(expand, "print long, shingles array<long>")
    return sets.join(chosen.select("print", "copies"), "print").dropDuplicates(["print"])
