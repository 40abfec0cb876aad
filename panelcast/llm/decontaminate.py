"""Benchmark items that occur in training documents, also as edited or paraphrased copies.

Pairs of neighbouring words are the seeds that lead from passages of documents to items, and a
Smith-Waterman alignment of the words scores each passage, so changed, added and lost words cost
little.  An alignment that scores half of what the whole item would get has about a third of the
item's word pairs in it, with one word in between at most.  So the pairs that the documents have most often
can be left out, and a passage must meet several of the rarer ones, without losing a copy.

The items are looked for in blocks of bounded size.  Each block is sent to the tasks that read the
documents, so no text moves and no passage that many documents share gathers in one task.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from panelcast.llm import text
from panelcast.llm.store import prepare, written

BLOCK_WORDS = 1 << 18
TABLE_BITS = 24
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


class Sought(NamedTuple):
    """A block of items, with the seeds that lead to them."""

    items: np.ndarray  # a hash of each item
    words: np.ndarray  # the words of all items, one item after the other
    firsts: np.ndarray  # each item's first word, and the number of words
    least: np.ndarray  # the alignment score that makes a copy
    hits: np.ndarray  # how many seeds a copy has at least
    seeds: np.ndarray  # in ascending order
    starts: np.ndarray  # each seed's first owner, and the number of owners
    owners: np.ndarray  # items
    table: np.ndarray  # which values the low bits of the seeds take


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row for each document and benchmark item of which it holds a copy.

    Returns doc_id, version (a hash of the text, which tells rows with equal ids apart), item_id,
    score and last_word (where the copy ends in the document).  The score is that of the best local
    alignment, 2 for an equal word and -1 for another, missing or additional one, as a share of
    what the whole item would get; pairs below ``least``, which is 0.5 or more, are left out, and so
    are those with fewer than three words in common (of a shorter item: all).  Words are compared
    without ASCII punctuation and in lower case.  Items and documents without words match nothing.
    """
    if least < 0.5:
        raise ValueError("copies that score below 0.5 need not share a seed")
    spark = docs.sparkSession
    prepare(spark)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    asked = written(asked.mapInArrow(_item_words, "item_id long, item long, words array<long>").dropDuplicates(["item_id", "item"]), "items")
    texts = asked.groupBy("item").agg(F.first("words").alias("words"))
    blocks = 1 + (texts.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS

    found = []
    for k in range(blocks):
        rows = texts.where(F.pmod("item", F.lit(blocks)) == k).toArrow()
        every = index(rows, least)
        counts = source.mapInArrow(_count(spark.sparkContext.broadcast(every)), "seed int, n long").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
        common = np.zeros(len(every.seeds), np.int64)
        common[counts.column("seed").to_numpy()] = counts.column("n").to_numpy()
        rare = spark.sparkContext.broadcast(index(rows, least, common))
        found.append(source.mapInArrow(_copies(rare), "doc_id long, version long, item long, score double, last_word int"))
    best = reduce(DataFrame.union, found).groupBy("doc_id", "version", "item").agg(F.max(F.struct("score", "last_word")).alias("best"))
    return best.join(asked.select("item_id", "item"), "item").select("doc_id", "version", "item_id", "best.score", "best.last_word")


def without_leaks(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a copy of a benchmark item."""
    found = leaks.select("doc_id", "version").distinct()
    same = docs[id_col].cast("long").eqNullSafe(found["doc_id"]) & (F.xxhash64(docs[text_col]) == found["version"])
    return docs.join(found, same, "left_anti")


def _words(texts: pa.Array):
    """Runs of documents: the first row, the hashes of all words, and each document's first word."""
    folded = pc.replace_substring(pc.utf8_lower(texts.fill_null("")), "ß", "ss")
    for first, bounds, data in text.chunks(folded):
        hashes, _, firsts = text.words(bounds, _PLAIN[data])
        yield first, hashes, firsts


def _item_words(batches):
    for batch in batches:
        for first, hashes, firsts in _words(batch.column("text")):
            some = np.flatnonzero(np.diff(firsts))
            whole = [text.grams(hashes[a:b], np.array([0, b - a]), b - a)[0] for a, b in zip(firsts[some], firsts[some + 1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").slice(first).take(pa.array(some)),
                 pa.array(np.concatenate([*whole, np.zeros(0, np.uint64)]).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.append(firsts[some], len(hashes)).astype(np.int32)), pa.array(hashes.view(np.int64)))],
                ["item_id", "item", "words"])


def _pairs(words: np.ndarray, firsts: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and the one ``gap`` places on in the same text, and the first one's place."""
    ends = np.repeat(firsts[1:], np.diff(firsts))
    at = np.flatnonzero(np.arange(len(words)) + gap < ends)
    return text.mix(words[at] * np.uint64(3) + words[at + gap]), at


def index(rows: pa.Table, least: float, common: np.ndarray | None = None) -> Sought:
    """The items with all their word pairs as seeds; with the number of times that documents have
    each seed, without the most common ones.

    In an alignment of n item words, let c steps from one equal word to the next be seeds.  Any other
    step costs 2, or costs 1 and skips an item word; so the score is at most 2 + 2 c + (n - 1 - c) / 2.
    """
    lists = rows.column("words").combine_chunks()
    words = lists.flatten().to_numpy().view(np.uint64)
    n = lists.value_lengths().to_numpy().astype(np.int64)
    firsts = np.concatenate([[0], np.cumsum(n)])
    score = np.maximum(np.ceil(2 * least * n), 2 * np.minimum(n, 3) - 1).astype(np.int64)
    hits = np.maximum(-((n + 3 - 2 * score) // 3), 1)

    keys, at = _pairs(words, firsts, 1)
    alone = firsts[:-1][n == 1]  # the seed of a single word pairs it with itself
    keys, at = np.concatenate([keys, text.mix(words[alone] * np.uint64(4))]), np.concatenate([at, alone])
    owners = np.searchsorted(firsts, at, "right") - 1
    if common is not None:
        order = np.lexsort((-common[np.unique(keys, return_inverse=True)[1]], owners))
        keys, owners = keys[order], owners[order]
        rank = np.arange(len(owners)) - np.searchsorted(owners, owners)
        rare = rank >= hits[owners] // 2
        keys, owners, hits = keys[rare], owners[rare], hits - hits // 2
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    seeds, starts = np.unique(keys[new], return_index=True)
    table = np.zeros(1 << TABLE_BITS, bool)
    table[seeds & np.uint64((1 << TABLE_BITS) - 1)] = True
    return Sought(rows.column("item").to_numpy(), words, firsts, score, hits, seeds, np.append(starts, new.sum()), owners[new], np.packbits(table))


def _met(sought: Sought, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds in a run of documents, also with a word put in between, and their places."""
    seeds, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for gap in (0, 1, 2) if (np.diff(sought.firsts) == 1).any() else (1, 2):
        keys, at = _pairs(words, firsts, gap)
        cell = keys & np.uint64((1 << TABLE_BITS) - 1)
        some = np.flatnonzero(sought.table[cell >> np.uint64(3)] >> (np.uint64(7) - (cell & np.uint64(7))).astype(np.uint8) & np.uint8(1))
        seed = np.minimum(np.searchsorted(sought.seeds, keys[some]), len(sought.seeds) - 1)
        same = sought.seeds[seed] == keys[some] if len(some) else np.zeros(0, bool)
        seeds.append(seed[same])
        places.append(at[some[same]])
    return np.concatenate(seeds), np.concatenate(places)


def _count(sought):
    def count(batches):
        total = np.zeros(len(sought.value.seeds), np.int64)
        for batch in batches:
            for _, words, firsts in _words(batch.column("text")):
                total += np.bincount(_met(sought.value, words, firsts)[0], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["seed", "n"])

    return count


def passages(sought: Sought, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of documents with enough seeds of an item close together: document, item, first word
    and end.  A copy takes at most twice the item's words."""
    seeds, places = _met(sought, words, firsts)
    n = np.diff(sought.starts)[seeds]
    items, places = sought.owners[text.ranges(sought.starts[seeds], n)], np.repeat(places, n)
    order = np.lexsort((places, items))
    items, places = items[order], places[order]
    docs = np.searchsorted(firsts, places, "right") - 1
    reach = 2 * np.diff(sought.firsts)[items]
    last = np.arange(len(items)) + sought.hits[items] - 1
    near = last < len(items)
    last[~near] = 0
    near &= (items[last] == items) & (docs[last] == docs) & (places[last] - places < reach)
    low = np.maximum(places - reach, firsts[docs])[near]
    high = np.minimum(places[last] + reach + 1, firsts[docs + 1])[near]
    items, docs = items[near], docs[near]
    new = np.ones(len(items), bool)
    new[1:] = (items[1:] != items[:-1]) | (docs[1:] != docs[:-1]) | (low[1:] > high[:-1])
    return docs[new], items[new], low[new], high[np.append(new[1:], True)[: len(new)]]


def alignment(sought: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The best Smith-Waterman score (equal 2, else -1) and the place of the last word it uses."""
    place = np.arange(1, len(words) + 1)
    row, best, last = np.zeros(len(words) + 1, np.int64), 0, 0
    for word in sought:
        step = np.maximum(row[:-1] + np.where(words == word, 2, -1), row[1:] - 1)
        step = np.maximum.accumulate(np.maximum(step, 0) + place) - place  # gaps along the passage
        row[1:] = step
        if len(step) and step.max() > best:
            best, last = int(step.max()), int(step.argmax())
    return best, last


def _copies(sought):
    def score(batches):
        block = sought.value
        for batch in batches:
            rows, items, scores, lasts = [], [], [], []
            for first, words, firsts in _words(batch.column("text")):
                for doc, item, low, high in zip(*passages(block, words, firsts), strict=True):
                    own = block.words[block.firsts[item] : block.firsts[item + 1]]
                    if 2 * np.isin(own, words[low:high]).sum() < block.least[item]:  # the score cannot be reached
                        continue
                    best, last = alignment(own, words[low:high])
                    if best >= block.least[item]:
                        rows.append(first + doc)
                        items.append(block.items[item])
                        scores.append(best / (2 * len(own)))
                        lasts.append(low + last - firsts[doc])
            own = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("version"), pa.array(items, pa.int64()),
                                              pa.array(scores, pa.float64()), pa.array(lasts, pa.int32())],
                                             ["doc_id", "version", "item", "score", "last_word"])

    return score
