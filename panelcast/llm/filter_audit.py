"""How text filters interact: what each removes, alone and after the others, in every order.

Each document gets a mask of the filters that it fails.  Masks are counted per part of the corpus,
and every order of the filters is answered from these counts, so no order reads the documents again.

One filter removes repeated texts.  A counting Bloom sketch goes first: tasks count the cells of
their own texts, the sketches are added up, and a text with a cell of its own is certainly unique.
Only the others are shuffled, whole, to find the smallest id of each text.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from panelcast.llm import text
from panelcast.llm.store import prepare, written

LEAST_CELLS, MOST_CELLS = 1 << 20, 1 << 30
BLOCK_BYTES = 1 << 16
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_SYMBOL = np.isin(np.arange(256), list(b"#$%&*|"))


def rule_mask(min_words: int = 50, distinct_percent: int = 65, capital_percent: int = 5):
    """A function of a text column: which of four rules a text fails, as bits from the lowest.

    Fewer than ``min_words`` words; fewer distinct words (A-Z differ from a-z) than
    ``distinct_percent`` % of all; more capitals A-Z than ``capital_percent`` % of the code points;
    any of ``#$%&*|``.  A null text counts as an empty one, which fails the first rule only."""

    @F.arrow_udf("int")
    def mask(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.int32)
        for first, bounds, data in text.chunks(texts):
            within = lambda marks, ends=bounds: np.diff(np.concatenate([[0], np.cumsum(marks)])[ends])
            hashes, _, firsts = text.words(bounds, data, exact=True)
            words = np.diff(firsts)
            row = np.repeat(np.arange(len(words)), words)
            _, at = np.unique(text.mix(hashes + text.mix(row.astype(np.uint64) + np.uint64(1))), return_index=True)
            distinct = np.bincount(row[at], minlength=len(words))
            fails = [words < min_words, 100 * distinct < distinct_percent * words,
                     100 * within(_CAPITAL[data]) > capital_percent * within((data & 0xC0) != 0x80), within(_SYMBOL[data]) > 0]
            out[first : first + len(words)] = sum(f.astype(np.int32) << k for k, f in enumerate(fails))
        return pa.array(out)

    return mask


def _cells(keys: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of each text's hash."""
    mixed = text.mix(keys.view(np.uint64))
    low = np.uint64(cells - 1)
    return (mixed & low).astype(np.int64), ((mixed >> np.uint64(32)) & low).astype(np.int64)


def possible_repeats(keys: DataFrame, rows: int):
    """A function of a column of text hashes: False where the text occurs only once in ``keys``.

    The sketch has 16 to 32 cells for each of the ``rows`` texts, MOST_CELLS (128 MB broadcast) at
    most: in corpora of more than about 10^8 texts it clears fewer of the unique ones, and the rest
    are compared in full like repeats.  A cell counts to two; more makes no difference."""
    cells = min(max(LEAST_CELLS, 1 << (16 * max(rows, 1)).bit_length()), MOST_CELLS)
    size = min(cells // 8, BLOCK_BYTES)

    def count(batches):
        once, twice = np.zeros((2, cells // 8), np.uint8)
        for batch in batches:
            first, second = _cells(batch.column(0).to_numpy(zero_copy_only=False), cells)
            own = np.concatenate([first, second[second != first]])
            cell, times = np.unique(own, return_counts=True)
            at, bit = cell >> 3, np.left_shift(1, cell & 7).astype(np.uint8)
            again = (once[at] & bit > 0) | (times > 1)
            np.bitwise_or.at(twice, at[again], bit[again])
            np.bitwise_or.at(once, at, bit)
        for k in np.flatnonzero(once.reshape(-1, size).any(axis=1)).tolist():
            part = slice(k * size, (k + 1) * size)
            yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()), "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]})

    def add(batches):
        total = {}
        for batch in batches:
            for block, *counts in zip(*(batch.column(c).to_pylist() for c in ("block", "once", "twice")), strict=True):
                once, twice = (np.frombuffer(x, np.uint8) for x in counts)
                seen, again = total.get(block, (np.uint8(0), np.uint8(0)))
                total[block] = seen | once, again | twice | (seen & once)
        for block, (_, again) in total.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "twice": [again.tobytes()]})

    sketches = keys.mapInArrow(count, "block int, once binary, twice binary")
    merged = sketches.repartition("block").mapInArrow(add, "block int, twice binary").toArrow()
    shared = np.zeros((cells // 8 // size, size), np.uint8)
    for block, bits in zip(merged.column("block").to_pylist(), merged.column("twice").to_pylist(), strict=True):
        shared[block] = np.frombuffer(bits, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(shared.reshape(-1))

    @F.arrow_udf("boolean")
    def repeated(hashes: pa.Array) -> pa.Array:
        taken = [shared.value[c >> 3] >> (c & 7).astype(np.uint8) & 1 for c in _cells(hashes.to_numpy(zero_copy_only=False), cells)]
        return pa.array((taken[0] & taken[1]).astype(bool))

    return repeated


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source", **rules) -> DataFrame:
    """doc_id, part and mask of every row: the four bits of ``rule_mask``, and a fifth if a row with
    a smaller id has the same text.

    Null texts count as empty ones, and a null part as an empty string.  Rows with equal ids are not
    repeats of each other; rows without an id are neither repeats nor originals."""
    spark = docs.sparkSession
    prepare(spark)
    whole = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         whole.alias("text"))
    rows = written(source.select("doc_id", "part", F.xxhash64("text").alias("key"), rule_mask(**rules)("text").alias("mask")), "flags")
    repeated = possible_repeats(rows.select("key"), rows.count())
    firsts = (source.where("doc_id IS NOT NULL").where(repeated(F.xxhash64("text"))).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
              .select("doc_id", F.xxhash64("text").alias("key"), F.lit(True).alias("first")))
    later = repeated("key") & F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(firsts, ["doc_id", "key"], "left").select(
        "doc_id", "part", (F.col("mask") + F.when(later, 16).otherwise(0)).alias("mask"))


def interactions(masks: DataFrame, names: str = "ABCDE") -> DataFrame:
    """What each filter does at each step of each order, per part.

    ``masks`` has part, mask (bit k is set if filter k fails the document), good and toxic (whether a
    label calls it that).  One row per part, filter_order and step (from 1): kept (documents after
    it), removed, redundant (fail this filter, but went before), unique_fails (fail no other),
    good_lost and toxic_lost (removed here), and shapley: what the filter removes, summed over all
    orders.  An empty table has no parts and gives no rows; the number of orders is the factorial of
    that of the filters, so keep those few."""
    if len(names) > 7:
        raise ValueError("more than seven filters have too many orders to list")
    counted = masks.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good"),
                                                F.sum(F.col("toxic").cast("long")).alias("toxic"))
    places = [(1 << f, before) for f in range(len(names)) for before in range(1 << len(names)) if not before >> f & 1]
    place = F.explode(F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(b).alias("before")) for f, b in places]))
    fails, gone = F.col("mask").bitwiseAND(F.col("filter")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    share = (F.lit(factorial(len(names))) / F.bit_count("mask")).cast("long")  # orders in which a filter comes first of those that fail

    def total(when: Column, what: Column | str = "n") -> Column:
        return F.sum(F.when(when, F.col(what) if isinstance(what, str) else what).otherwise(0)).cast("long")

    counts = counted.select("*", place.alias("_place")).select("*", "_place.*").groupBy("part", "filter", "before").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("filter")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"), total(fails, F.col("n") * share).alias("shapley"))
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(names[k] for k in order), step, 1 << f, before))
            before |= 1 << f
    steps = masks.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    return counts.join(F.broadcast(steps), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source", **rules) -> DataFrame:
    """``interactions`` of the four text rules and the removal of repeated texts.

    ``labels`` has the id column, quality and toxic; of several rows for one id, one with a 1 is
    enough.  Documents without a label are neither good nor toxic."""
    marks = labels.groupBy(F.col(id_col).cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failed_filters(docs, id_col, text_col, part_col, **rules).join(marks, "doc_id", "left")
    return interactions(rows.select("part", "mask", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))
