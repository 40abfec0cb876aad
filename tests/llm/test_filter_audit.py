"""The filter audit against every order applied one by one, on texts made up for the tests."""

import itertools
import random
import re
from collections import Counter

from panelcast.llm import filter_audit


def masks(rows):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, part or "", {
            f for f, fails in zip("ABCDE", (
                len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                bool(re.search(r"[#$%&*|]", text)), i is not None and i > first[text]), strict=True) if fails}


def brute_force(rows, labels):
    failed, out = list(masks(rows)), {}
    for part in {p for _, p, _ in failed}:
        own, total = [(i, f) for i, p, f in failed if p == part], Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i, fails in left if f in fails]
                left = [(i, fails) for i, fails in left if f not in fails]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in x for _, x in own) - len(gone), sum(x == {f} for _, x in own),
                    sum((i, "quality", 1) in labels for i in gone), sum((i, "toxic", 1) in labels for i in gone), f]
        for (p, *_), row in out.items():
            if p == part:
                row[6] = total[row[6]]
    return {k: tuple(v) for k, v in out.items()}


def rows_made_up(rng):
    word = lambda: rng.choice(["rain", "Rain", "corn", "ä", "WHEAT", "x%"] if rng.random() < 0.1 else [f"w{rng.randrange(900)}"])
    texts = [" ".join(word() for _ in range(rng.choice([0, 3, 49, 50, 80]))) for _ in range(150)]
    return [(k, rng.choice(texts), rng.choice(["web", "web", "books", "", None])) for k in range(600)]


def test_audit_matches_every_order_applied(spark, odd_docs):
    rng = random.Random(6)
    rows = rows_made_up(rng) + [(2000 + k, *r[1:]) for k, r in enumerate([(None, None, "web"), (None, "", "web"), (None, "same " * 60, "one")])]
    rows += [(None, "same " * 60, "one"), (5, rows[5][1], "web"), (5, "another text", "web")]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 700, 2)] + [(0, 1, 1), (0, 0, 0)]
    marks = {(i, name, v) for i, *values in labels for name, v in zip(("quality", "toxic"), values, strict=True)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS mask", "2 AS part")
    got = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == brute_force(rows, marks)
    assert len(got) == 600 * len({r[2] or "" for r in rows})


def test_odd_rows_and_empty_tables(spark, odd_docs):
    docs = odd_docs.withColumnRenamed("lang", "source")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    got = filter_audit.audit(docs, labels).where("step = 5").groupBy("part").agg({"kept": "max", "removed": "min"})
    assert {r.part for r in got.collect()} == {"", "en"}
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


def test_only_possible_repeats_are_compared(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(if(id < 19000, id, id % 10)) AS key")
    repeated = filter_audit.possible_repeats(keys, 20_000)
    counts = keys.groupBy("key").count().select("count", repeated("key").alias("maybe")).collect()
    assert all(r.maybe for r in counts if r["count"] > 1)
    assert sum(r.maybe for r in counts) < 200
