"""SimHash groups against brute force on texts and fingerprints made up for the tests."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from panelcast.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups(prints, most_bits=3):
    root = np.arange(len(prints))
    for k, p in enumerate(prints):
        for other in {int(root[x]) for x in np.flatnonzero(np.bitwise_count(prints ^ p) <= most_bits)}:
            root[(root == other) | (root == root[k])] = min(other, root[k])
    return root


def test_groups_match_brute_force(spark, odd_docs):
    rng = random.Random(9)
    rows = []
    for _ in range(60):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 2, 5, 60, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            text = rng.choice([" ", "\n\t "]).join(w if rng.random() < 0.99 else "Other" for w in base)
            rows.append((rng.randrange(10**9), rng.choice([text, text.upper()])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    rows = [tuple(r) for r in docs.collect()]
    prints = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    root = groups(prints)
    smallest = {r: min((i for (i, _), x in zip(rows, root) if x == r and i is not None), default=None) for r in root}
    want = sorted(((i, f"{p:016x}", smallest[r]) for (i, _), p, r in zip(rows, prints.tolist(), root, strict=True)), key=repr)
    assert sorted((tuple(r) for r in simhash.near_duplicates(docs).collect()), key=repr) == want
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_walk_joins_exactly_the_close_fingerprints(spark):
    """Clouds of fingerprints around centres, some so dense that whole nodes of the trie belong together."""
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 12, np.uint64)
    flips = np.left_shift(np.uint64(1), rng.integers(0, 64, (3000, 5)).astype(np.uint64)) * (rng.random((3000, 5)) < 0.6)
    prints = np.unique(np.bitwise_xor.reduce(flips.astype(np.uint64), axis=1) ^ centres[rng.integers(0, 12, 3000) ** 2 // 12])
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    for most_bits in (1, 3):
        links = simhash._links(frame, most_bits).collect()
        place = {int(p): k for k, p in enumerate(prints.view(np.int64))}
        root = np.arange(len(prints))
        simhash._unite(root, *np.array([(place[r.a], place[r.b]) for r in links]).T)
        assert (root == groups(prints, most_bits)).all()
        assert len(links) < 4 * len(prints)
