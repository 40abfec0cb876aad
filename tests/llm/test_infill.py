"""Fill-in-the-middle against a plain version on texts made up for the tests."""

import hashlib
import random
import re

from panelcast.llm.infill import fill_in_middle, restored


def plain_version(doc_id, text, percent=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(lines)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_a_plain_version_and_texts_come_back(spark, odd_docs):
    rng = random.Random(2)
    line = lambda: "".join(rng.choice(["a", "é", "\U0001f600", " ", "\r", "<", "<S", ">"]) for _ in range(rng.choice([0, 1, 5, 300])))
    texts = ["\n".join(line() for _ in range(rng.choice([1, 2, 9, 400]))) for _ in range(400)]
    texts += ["\n", "\n\n\n", "x", "x\n", "x<M>\ny", "<P>", "é" * 70_000 + "\n" + "z" * 70_000]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    want = sorted((plain_version(r.doc_id, r.text) + (r.text or "",) for r in docs.collect()), key=repr)
    got = fill_in_middle(docs)
    got = got.select("n", "form", "prefix_chars", "middle_chars", "output", restored("output", "form"))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want
    assert {w[1] for w in want} == {"plain", "spm", "psm"}


def test_a_share_of_texts_stays_as_it_is(spark, odd_docs):
    docs = spark.createDataFrame([(k, f"one {k}\ntwo\nthree") for k in range(500)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in fill_in_middle(docs, percent=30).collect()}
    assert got == {r.doc_id: plain_version(r.doc_id, r.text, 30) for r in docs.collect()}
    assert fill_in_middle(odd_docs.limit(0)).count() == 0
