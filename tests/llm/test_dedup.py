"""Near-duplicate groups and repeated lines against brute force on made-up texts."""

import itertools
import random
import re
from collections import Counter

from panelcast.llm.line_dedup import drop_lines, keep_bitmaps
from panelcast.llm.near_dedup import near_duplicates

UPPER = {i: i + 32 for i in range(65, 91)}


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n):
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((root[a], root[b]))
            root = {i: x if r == y else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(500)]
    rows = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([3, 6, 40, 200]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            edited = [rng.choice(vocabulary) if rng.random() < rng.choice([0, 0.01, 0.03]) else w for w in base]
            rows.append((rng.randrange(10**9), rng.choice([" ", "\n", " \t"]).join(edited).title()))
    rows += [(1, None), (2, ""), (3, " \n")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute_force(rows, 4)


def test_pages_of_one_template_match_brute_force(spark):
    """Any two pages share 79 % of their shingles; only those of a pair, with some more words in common, are linked."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    template, rows = words(180), []
    for k in range(100):
        common = words(6)
        rows += [(2 * k + j, " ".join(template + common + words(18))) for j in range(2)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = brute_force(rows, 4)
    assert len({root for _, root, _ in want.values()}) == 100
    assert {r[0]: tuple(r[1:]) for r in found} == want


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert sorted(r.component_id for r in found if r.doc_id == 7) == [7, 7, 7]
    assert all(r.kept for r in found)
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_repeated_lines_match_brute_force(spark, odd_docs):
    rng = random.Random(4)
    rows = [(k, "\n".join(rng.choice(["Menu ", "\tmenu", "", "ü", "Ü", f"own {k}", f"pair {k % 40}"])
                          for _ in range(rng.randrange(9)))) for k in range(300)] + [(1000, None)]
    strip = "\x20\x09\x0a\x0b\x0c\x0d"
    key = lambda line: line.strip(strip).translate(UPPER)
    split = {i: (t or "").split("\n") for i, t in rows}
    count = Counter(k for lines in split.values() for k in {key(x) for x in lines} if k)
    want = {i: (len(x), sum(count[key(y)] >= 7 for y in x), "\n".join(y for y in x if count[key(y)] < 7))
            for i, x in split.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = drop_lines(docs, keep_bitmaps(docs, min_docs=7)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in got} == want

    first = drop_lines(docs, keep_bitmaps(docs, min_docs=7, keep_first=True)).collect()
    left = Counter(key(x) for r in first for x in (r.text or "").split("\n"))
    assert all(left[k] == 1 for k, n in count.items() if n >= 7)


def test_lines_of_odd_rows(spark, odd_docs):
    got = drop_lines(odd_docs, keep_bitmaps(odd_docs, min_docs=2))
    assert got.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
    assert {(r.doc_id, r.n_dropped) for r in got.collect()} == {(k, 0) for k in [None, *range(1, 9)]}
    assert keep_bitmaps(odd_docs.limit(0)).count() == 0
    once = drop_lines(odd_docs, keep_bitmaps(odd_docs, min_docs=1)).collect()
    assert all(not (r.text or "").strip() for r in once) and sum(r.n_dropped for r in once) == 40_010
