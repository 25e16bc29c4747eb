"""Declared schemas of the lake tables and their readers.

The ingest service lands eight Parquet tables.  Reading them with the declared
schema (instead of trusting whatever a file's footer says) keeps every job's
plan stable, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_RANGE = T.StructType([T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())])
_LABEL = T.StructType([T.StructField("code", T.StringType()), T.StructField("label", T.StringType())])


def _schema(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in ddl])


SCHEMAS: dict[str, T.StructType] = {
    "lake_files": _schema([
        ("file_id", T.LongType()), ("path", T.StringType()), ("bytes", T.LongType()),
        ("created_at", T.TimestampType()), ("modified_at", T.TimestampType()),
        ("mime_type", T.StringType()), ("uploader", T.StringType()),
    ]),
    "var_headers": _schema([
        ("file_id", T.LongType()), ("position", T.IntegerType()), ("name", T.StringType()),
        ("label", T.StringType()), ("storage_type", T.StringType()),
        ("display_format", T.StringType()), ("measure", T.StringType()),
        ("display_width", T.IntegerType()), ("missing_codes", T.ArrayType(T.StringType())),
        ("missing_ranges", T.ArrayType(_RANGE)), ("value_labels", T.ArrayType(_LABEL)),
    ]),
    "survey_records": _schema([
        ("file_id", T.LongType()), ("case_id", T.LongType()), ("hh_id", T.LongType()),
        ("wave", T.IntegerType()), ("interview_ts", T.TimestampType()),
        ("received_ts", T.TimestampType()), ("region", T.StringType()),
        ("urban", T.BooleanType()), ("sex", T.LongType()), ("age", T.LongType()),
        ("educ", T.StringType()), ("income", T.StringType()), ("gpa", T.DoubleType()),
        ("hours", T.DoubleType()), ("employed", T.BooleanType()),
        ("interview_date", T.DateType()), ("hh_size", T.IntegerType()),
        ("wt", T.DoubleType()), ("wt_alt", T.DoubleType()), ("note", T.StringType()),
    ]),
    "csv_uploads": _schema([
        ("file_id", T.LongType()), ("line_no", T.LongType()), ("line", T.BinaryType()),
    ]),
    "geo_features": _schema([
        ("file_id", T.LongType()), ("layer", T.StringType()), ("feature_id", T.LongType()),
        ("kind", T.StringType()), ("name", T.StringType()), ("pop", T.LongType()),
        ("area_km2", T.DoubleType()), ("code", T.StringType()), ("crs", T.StringType()),
        ("geometry", T.StringType()),
    ]),
    "raster_bands": _schema([
        ("raster_id", T.LongType()), ("band", T.IntegerType()), ("width", T.IntegerType()),
        ("height", T.IntegerType()), ("origin_x", T.DoubleType()), ("origin_y", T.DoubleType()),
        ("pixel_w", T.DoubleType()), ("pixel_h", T.DoubleType()), ("crs", T.StringType()),
        ("nodata", T.DoubleType()), ("dtype", T.StringType()),
    ]),
    "raster_rows": _schema([
        ("raster_id", T.LongType()), ("band", T.IntegerType()), ("row", T.IntegerType()),
        ("cells", T.ArrayType(T.DoubleType())),
    ]),
    "job_requests": _schema([
        ("request_id", T.LongType()), ("submitted_at", T.TimestampType()),
        ("route", T.StringType()), ("body", T.StringType()), ("client", T.StringType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return posixpath.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one lake table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Lake:
    """The lake's tables under one base folder, read lazily by attribute.

    ``overrides`` replaces tables by DataFrames (for instance one micro-batch
    of requests, or the requests still pending in a queue).
    """

    def __init__(self, spark: SparkSession, base: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self.overrides = dict(overrides or {})
        self.tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("spark", "base", "overrides", "tables"):
            raise AttributeError(name)
        if name in self.overrides:
            return self.overrides[name]
        if name in SCHEMAS:
            # One DataFrame per table and lake, so facts learned about it (such
            # as a bounded row count) are learned once per job.
            if name not in self.tables:
                self.tables[name] = read_table(self.spark, self.base, name)
            return self.tables[name]
        raise AttributeError(name)

    def with_table(self, name: str, df: DataFrame) -> "Lake":
        return Lake(self.spark, self.base, {**self.overrides, name: df})
