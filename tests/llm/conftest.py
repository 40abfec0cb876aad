import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls in every column, empty, blank and very long texts,
    repeated rows and ids, and a column whose name clashes with those that operators add."""
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "Müll\n\nMüll"), (6, "x y z\r\nw " * 40_000),
            (None, "no id at all here"), (None, "no id at all here"), (7, "same row twice over"),
            (7, "same row twice over"), (7, "same id, another text"), (8, "\U0001f600   \x1c x")]
    return spark.createDataFrame([(*r, "en" if k % 2 else None, k) for k, r in enumerate(rows)],
                                 "doc_id long, text string, lang string, keep long")
