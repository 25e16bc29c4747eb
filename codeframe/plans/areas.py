"""Sites counted in areas: a spatial join of points and polygons in any coordinate systems.

Each area gets a grid whose cells are about a quarter of its extent, so it covers few of them, whatever its size.  Sites
meet an area where they share a cell and lie in its box.  Whether a site is inside is decided by the edges at its latitude
alone: the ray to the east crosses an odd number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.functions import geo as G
from codeframe.operators.variables import broadcast_if_small
from codeframe.plans.dictionary import materialize
from codeframe.plans.geo import parsed_features
from codeframe.session import run_dir
from codeframe.sources.lake import Lake

CELLS_ACROSS = 4


def usable_features(features: DataFrame) -> DataFrame:
    """Features, each once, with a usable geometry in a coordinate system that can be converted."""
    once = features.dropDuplicates(["feature_id"]).where(F.col("crs").isin(*G.SUPPORTED_CRS))
    return parsed_features(once).where(G.usable(F.col("__pts")))


def area_edges(features: DataFrame) -> DataFrame:
    """(feature_id, part, x1, y1, x2, y2): every edge of every polygon in longitude and latitude; parts are polygons."""
    g = F.col("__geom")
    polygons = F.when(g["type"] == "Polygon", F.array(g["polygon"])).when(g["type"] == "MultiPolygon", g["multipolygon"])

    def edges(ring: Column) -> Column:
        ends = F.concat(F.slice(ring, F.lit(2), F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))
        return F.zip_with(ring, ends, lambda a, b: F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")))

    rows = features.select("feature_id", "crs", F.posexplode(polygons).alias("part", "rings"))
    rows = rows.select("feature_id", "crs", "part", F.inline(F.flatten(F.transform("rings", edges))))
    for end in ("1", "2"):
        rows = G.with_wgs84(rows, "crs", f"x{end}", f"y{end}").withColumns({f"x{end}": F.col("lon"), f"y{end}": F.col("lat")}).select(
            "feature_id", "crs", "part", "x1", "y1", "x2", "y2")
    return rows.drop("crs")


def _cells(low: Column, high: Column, size: Column) -> Column:
    return F.sequence(F.floor(low / size), F.floor(high / size))


def sites_inside(sites: DataFrame, edges: DataFrame) -> DataFrame:
    """(site_id, feature_id) for every site (site_id, lon, lat) in an area; ``edges`` is a written table."""
    box = edges.groupBy("feature_id").agg(
        F.min(F.least("x1", "x2")).alias("west"), F.max(F.greatest("x1", "x2")).alias("east"),
        F.min(F.least("y1", "y2")).alias("south"), F.max(F.greatest("y1", "y2")).alias("north"))
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"), F.lit(1e-9))
    level = F.ceil(F.log2(extent / CELLS_ACROSS)).cast("int")
    size = F.pow(F.lit(2.0), F.col("level"))
    box = box.withColumn("level", level)
    covered = box.select("*", F.explode(_cells(F.col("west"), F.col("east"), size)).alias("column")).select(
        "*", F.explode(_cells(F.col("south"), F.col("north"), size)).alias("row"))

    # A few dozen levels at most, since each doubles the size of the cells.
    levels = F.array(*[F.lit(r["level"]) for r in box.select("level").distinct().collect()]).cast("array<int>")
    placed = sites.select("*", F.explode(levels).alias("level")).withColumns({"column": F.floor(F.col("lon") / size), "row": F.floor(F.col("lat") / size)})
    near = placed.join(covered, ["level", "column", "row"]).where(
        F.col("lon").between(F.col("west"), F.col("east")) & F.col("lat").between(F.col("south"), F.col("north")))
    near = near.select("site_id", "lon", "lat", "feature_id", "row")

    strips = edges.join(broadcast_if_small(box.select("feature_id", "level")), "feature_id").select(
        "feature_id", "part", "x1", "y1", "x2", "y2",
        F.explode(_cells(F.least("y1", "y2"), F.greatest("y1", "y2"), size)).alias("row"))
    passes = (F.col("y1") > F.col("lat")) != (F.col("y2") > F.col("lat"))
    crossing = F.col("x1") + (F.col("lat") - F.col("y1")) / (F.col("y2") - F.col("y1")) * (F.col("x2") - F.col("x1"))
    crossed = near.join(strips, ["feature_id", "row"]).where(passes).where(F.col("lon") < F.when(passes, crossing))
    return crossed.groupBy("site_id", "feature_id", "part").agg(F.count(F.lit(1)).alias("n")).where("n % 2 = 1").select(
        "site_id", "feature_id").distinct()


def count_sites(features: DataFrame, path: str) -> DataFrame:
    """Per area: the sites in it, the files they come from and their population; edges are written under ``path``."""
    usable = usable_features(features)
    areas = usable.where(F.col("__geom.type").isin("Polygon", "MultiPolygon"))
    edges = materialize(area_edges(areas), f"{path}/edges")
    points = usable.where(F.col("__geom.type") == "Point").select(
        F.col("feature_id").alias("site_id"), F.col("file_id").alias("site_file"), "pop", "crs",
        F.col("__geom.point")[0].alias("x"), F.col("__geom.point")[1].alias("y"))
    sites = materialize(G.with_wgs84(points, "crs", "x", "y").select("site_id", "site_file", "pop", "lon", "lat"), f"{path}/sites")
    inside = sites_inside(sites.select("site_id", "lon", "lat"), edges).join(sites.select("site_id", "site_file", "pop"), "site_id")
    # Files are counted in two steps, so an area with very many sites is summed where they are read.
    by_file = inside.groupBy("feature_id", "site_file").agg(F.count(F.lit(1)).alias("n"), F.sum("pop").alias("pop"))
    found = by_file.groupBy("feature_id").agg(F.sum("n").alias("n_sites"), F.count(F.lit(1)).alias("n_files"), F.sum("pop").alias("pop"))
    zero = F.lit(0).cast("bigint")
    return areas.select("feature_id", "file_id", "layer").join(found, "feature_id", "left").select(
        "feature_id", "file_id", "layer", F.coalesce("n_sites", zero).alias("n_sites"), F.coalesce("n_files", zero).alias("n_files"), "pop")


def points_in_areas(spark: SparkSession, base: str) -> DataFrame:
    """The sites, such as schools or wells, in each area of any vector file, whatever their coordinate systems."""
    return count_sites(Lake(spark, base).geo_features, run_dir(spark, "points_in_areas"))
