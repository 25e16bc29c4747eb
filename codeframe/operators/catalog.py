"""The lake catalog: one current version per path, merged idempotently from listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.session import finished_folders

VERSION_COLUMNS = ("path", "file_id", "bytes", "created_at", "modified_at")


def latest_versions(listing: DataFrame) -> DataFrame:
    """One row per distinct path: its current version (latest modified_at, then larger file_id)."""
    return listing.groupBy("path").agg(
        F.max_by(F.struct("file_id", "bytes", "modified_at"),
                 F.struct("modified_at", "file_id")).alias("cur"),
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min("created_at").alias("first_created"),
    ).select("path", "cur.file_id", "cur.bytes", "cur.modified_at", "versions", "first_created")


def merge_versions(known: DataFrame | None, listing: DataFrame) -> DataFrame:
    """Known versions plus a new listing, one row per file_id (a re-listed file keeps
    its latest modification).  Applying the same listing twice changes nothing."""
    rows = listing.select(*VERSION_COLUMNS)
    if known is not None:
        rows = known.select(*VERSION_COLUMNS).unionByName(rows)
    return rows.groupBy("file_id").agg(
        F.max_by(F.struct(*[c for c in VERSION_COLUMNS if c != "file_id"]),
                 F.col("modified_at")).alias("v")
    ).select("v.path", "file_id", "v.bytes", "v.created_at", "v.modified_at")


class CatalogTable:
    """A catalog kept as a Parquet table of known versions at ``path``.

    Each merge writes a new snapshot folder and never rewrites the one it reads,
    so a merge interrupted half way leaves the previous snapshot intact and can
    simply be run again.  Opening a path continues from its latest complete snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        done = [n for n in finished_folders(spark, self.path) if n.startswith("snapshot=")]
        self._generation = int(done[-1].partition("=")[2]) if done else 0

    def _snapshot(self, n: int) -> str:
        return f"{self.path}/snapshot={n:08d}"

    def versions(self) -> DataFrame | None:
        if self._generation == 0:
            return None
        return self.spark.read.parquet(self._snapshot(self._generation))

    def merge(self, listing: DataFrame) -> "CatalogTable":
        merged = merge_versions(self.versions(), listing)
        nxt = self._generation + 1
        merged.write.mode("overwrite").parquet(self._snapshot(nxt))
        self._generation = nxt
        return self

    def current(self) -> DataFrame:
        v = self.versions()
        if v is None:
            raise ValueError("the catalog is empty")
        return latest_versions(v)
