"""Catalogs and CSV lines at their edges; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from codeframe.functions.text import plain_number
from codeframe.functions.text import render_integer_like
from codeframe.operators.catalog import CatalogTable


def listing(spark, *rows):
    data = [(i, p, 1, None, dt.datetime(2025, 1, d), None, "api") for i, p, d in rows]
    return spark.createDataFrame(data, "file_id long, path string, bytes long, created_at timestamp, "
                                       "modified_at timestamp, mime_type string, uploader string")


def test_catalog_continues_after_reopening(spark, tmp_path):
    path = str(tmp_path / "catalog")
    CatalogTable(spark, path).merge(listing(spark, (1, "a", 1), (2, "b", 1)))
    (tmp_path / "catalog" / "snapshot=00000002").mkdir()  # a merge that stopped before it was complete
    again = CatalogTable(spark, path).merge(listing(spark, (3, "a", 2)))
    assert {(r["path"], r["file_id"]) for r in again.current().collect()} == {("a", 3), ("b", 2)}


def test_numbers_keep_every_digit(spark):
    numbers = [12.345678901234567, 1e-11, -0.5, 3.0, 123456789.125]
    df = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", plain_number(F.col("x")).alias("t"))
    for r in df.collect():
        assert float(r["t"]) == r["x"] and "E" not in r["t"]
    texts = spark.createDataFrame([("00" + "7" * 40,), ("-0",), ("18.0",), ("1d",)], "t string")
    assert [r[0] for r in texts.select(render_integer_like(F.col("t"))).collect()] == ["7" * 40, "0", "18", "1d"]
