"""Column expressions over file paths: extensions, kinds and matching keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vector and raster extensions recognised by the geospatial inventory.
VECTOR_EXTENSIONS = ("geojson", "shp", "kml", "kmz", "gpkg", "gdb")
RASTER_EXTENSIONS = ("nc", "tif", "bil", "ascii", "pdf", "jpg", "gif", "adf", "ovr")
# The wider lists add json as vector and tiff, txt, jpeg as raster.
VECTOR_EXTENSIONS_WIDE = VECTOR_EXTENSIONS + ("json",)
RASTER_EXTENSIONS_WIDE = RASTER_EXTENSIONS + ("tiff", "txt", "jpeg")
# Kinds of lake files by content, for the lake summary.
SURVEY_EXTENSIONS = ("dta", "sav")
TABLE_EXTENSIONS = ("csv",)
LAKE_VECTOR_EXTENSIONS = ("geojson", "shp", "kml", "kmz", "gpkg", "gdb", "json")
LAKE_RASTER_EXTENSIONS = ("nc", "tif", "tiff", "bil", "ascii", "asc")

_LAST_SEGMENT_EXT = r"\.([^./]*)$"


def extension(path: Column) -> Column:
    """Lower-cased text after the last '.' of the last path segment; null when there is none."""
    ext = F.regexp_extract(path, _LAST_SEGMENT_EXT, 1)
    has = path.rlike(_LAST_SEGMENT_EXT)
    return F.when(has, F.lower(ext))


def path_key(path: Column) -> Column:
    """A path with the text after its last dot lower-cased, for case-blind extension matching."""
    has = path.rlike(_LAST_SEGMENT_EXT)
    stem = F.regexp_extract(path, r"^(.*)\.[^./]*$", 1)
    return F.when(has, F.concat(stem, F.lit("."), F.lower(F.regexp_extract(path, _LAST_SEGMENT_EXT, 1)))).otherwise(path)


def replace_extension(path: Column, new_ext: str) -> Column:
    """The path with its final extension replaced (or added) by ``new_ext``."""
    has = path.rlike(_LAST_SEGMENT_EXT)
    stem = F.regexp_extract(path, r"^(.*)\.[^./]*$", 1)
    return F.concat(F.when(has, stem).otherwise(path), F.lit("." + new_ext))


def geo_kind(ext: Column, wide: bool = False) -> Column:
    vec = VECTOR_EXTENSIONS_WIDE if wide else VECTOR_EXTENSIONS
    ras = RASTER_EXTENSIONS_WIDE if wide else RASTER_EXTENSIONS
    return F.when(ext.isin(*vec), "vector").when(ext.isin(*ras), "raster").otherwise("unknown")


def lake_kind(ext: Column) -> Column:
    return (F.when(ext.isin(*SURVEY_EXTENSIONS), "survey")
            .when(ext.isin(*TABLE_EXTENSIONS), "table")
            .when(ext.isin(*LAKE_VECTOR_EXTENSIONS), "vector")
            .when(ext.isin(*LAKE_RASTER_EXTENSIONS), "raster")
            .otherwise("other"))
