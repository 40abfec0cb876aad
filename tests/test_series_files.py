"""Text files made up for the tests, read into typed tables."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from panelcast.sources.tables import read_panel, read_series

SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
                       T.StructField("note", T.StringType()), T.StructField("at", T.TimestampType())])
HEAD = "day,close,volume,note,at\n"


def test_cells_return_exactly_and_unreadable_numbers_become_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        HEAD + '2024-01-02,1.5,7," two\r\nlines, ""quoted"" é ",2024-01-02T03:04:05.678901Z\n2024-01-03,n/a,NaN,"",\n', newline="")
    (tmp_path / "b.csv").write_text(HEAD + "soon,NaN,n/a,,2024-01-02T03:04:05Z\n")
    got = read_series(spark, [str(tmp_path / f) for f in ("b.csv", "missing.csv", "a.csv")], SCHEMA).drop("at").collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted([
        (dt.date(2024, 1, 2), 1.5, 7, ' two\r\nlines, "quoted" é ', ), (dt.date(2024, 1, 3), None, None, ""), (None, None, None, None)], key=repr)
    at = read_series(spark, str(tmp_path / "a.csv"), SCHEMA).where("volume = 7").selectExpr("unix_micros(at)").first()[0]
    assert at == 1704164645678901


def test_missing_files_and_other_headers(spark, tmp_path):
    (tmp_path / "corn.csv").write_text(HEAD + "2024-01-02,1,2,x,\n")
    (tmp_path / "other.csv").write_text("day,price,volume,note,at\n2024-01-02,1,2,x,\n")
    named = {"corn": str(tmp_path / "corn.csv"), "rice": str(tmp_path / "rice.csv")}
    assert [(r.series_id, r.close) for r in read_panel(spark, named, SCHEMA).collect()] == [("corn", 1.0)]
    with pytest.raises(FileNotFoundError, match="rice"):
        read_series(spark, named["rice"], SCHEMA)
    with pytest.raises(FileNotFoundError):
        read_panel(spark, {"rice": named["rice"]}, SCHEMA)
    with pytest.raises(Exception, match="(?i)header|malformed"):
        read_series(spark, str(tmp_path / "other.csv"), SCHEMA).collect()
