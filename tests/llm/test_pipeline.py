"""The stages of the corpus pipeline on texts made up for the tests."""

import random

import corpus_pipeline


def test_a_text_with_many_copies_stays_once(spark, workdir):
    rng = random.Random(11)
    line = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(12))
    text = lambda: "\n\n".join(line() for _ in range(4))
    copied = text()
    rows = [(k, copied, "en") for k in range(5, 30)] + [(k, text(), "en") for k in range(30, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "cast(length(text) as long) AS n_chars")
    spark.createDataFrame([(1, line())], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        if name != "SentencePiece":
            docs = stage(spark, docs, workdir)
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left == {k: t for k, t, _ in rows if k == 5 or k >= 30}


def test_own_columns_keep_their_values_beside_those_that_operators_add(spark, workdir):
    rng = random.Random(12)
    line = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(12))
    own = ["score", "lang_pred", "n_lines", "n_dropped", "keep", "version", "_id", "_version", "_kept", "_found", "component_id", "kept"]
    rows = [(k, f"{line()}\nshared by all of them\n{line()}", "en", 0, *range(k, k + len(own))) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{c} int" for c in own))
    spark.createDataFrame([(1, line())], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, workdir)
        if name != "SentencePiece":
            assert docs.columns == columns, name
            left = {r.doc_id: r for r in docs.collect()}
            assert {k: tuple(r[4:]) for k, r in left.items()} == {r[0]: r[4:] for r in rows}, name
    assert docs.count() == 20
