"""Session settings and the shared work folder used for checkpoints and outputs."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
# Bytes of code up to which the JVM compiles a method; larger ones are interpreted row by row.
COMPILED_BYTES = 8_000

# Settings that suit the jobs of this library on any cluster size: adaptive
# execution re-plans joins and coalesces small shuffle partitions at run time,
# and splits skewed join partitions (one survey file may hold a large share of
# all records).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    METHOD_LIMIT: str(COMPILED_BYTES),
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def compiled_steps(spark: SparkSession) -> Iterator[None]:
    """Let jobs started in this context run steps over many columns as several methods that the JVM compiles.

    Spark otherwise fuses such a step into one method too large for that.  The session's own limit is restored afterwards.
    """
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, str(min(int(before), COMPILED_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Outputs of jobs that write files default to sub-folders of it, and lineage
    is cut by writing tables there.  The folder must be visible to all
    executors.  Only a session in local mode, where everything runs in one
    process, gets a temporary folder if none is set.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="codeframe-")
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return value


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; errors of the store are raised, not taken for absence."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` whose write was completed, in order."""
    if not is_folder(spark, path):
        return []
    fs, hadoop_path = _file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()]
    return sorted(n for n in names if fs.exists(_file_system(spark, f"{path}/{n}/_SUCCESS")[1]))


def create_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        fs.create(hadoop_path).close()


def move_folder(spark: SparkSession, source: str, target: str, replaced: str) -> None:
    """Rename a folder.  What lies at ``target`` already is not deleted but moved into the folder ``replaced``."""
    fs, source_path = _file_system(spark, source)
    _, target_path = _file_system(spark, target)
    if fs.exists(target_path):
        _, old_path = _file_system(spark, posixpath.join(replaced, uuid.uuid4().hex))
        fs.mkdirs(old_path.getParent())
        if not fs.rename(target_path, old_path):
            raise OSError(f"cannot move {target} to {old_path}")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` inside the work folder."""
    return posixpath.join(work_dir(spark), "codeframe", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a small intermediate table in the shared checkpoint folder and
    return it with its lineage cut, so plans built on it stay small and a lost
    executor does not recompute it from the source tables."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint(eager=True)
