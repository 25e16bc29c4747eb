"""Headers compared: a re-uploaded file with its previous version, and the files of a pool with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeframe.functions.formats import classify_format
from codeframe.operators.variables import Variables, broadcast_if_small, non_finite_to_null, q
from codeframe.sources.lake import Lake

COMPARED = ("label", "storage_type", "display_format", "measure")
LISTS = ("missing_codes", "missing_ranges", "value_labels")


def version_pairs(files: DataFrame, headers: DataFrame) -> DataFrame:
    """(path, old_file_id, new_file_id): the two last versions with a header of every path that has two."""
    order = Window.partitionBy("path").orderBy(F.desc("modified_at"), F.desc("file_id"))
    known = files.join(headers.select("file_id").distinct(), "file_id", "left_semi")
    newest = known.withColumn("nth", F.row_number().over(order)).where("nth <= 2")
    return newest.groupBy("path").agg(F.max(F.when(F.col("nth") == 2, F.col("file_id"))).alias("old_file_id"),
                                      F.max(F.when(F.col("nth") == 1, F.col("file_id"))).alias("new_file_id")).where(
        "old_file_id is not null")


def declaration(headers: DataFrame) -> DataFrame:
    """(file_id, name, declared): what must stay equal for a variable to count as the same, lists in a fixed order.

    Of variables that repeat a name the first counts.
    """
    rows = headers.select("file_id", "name", "position", F.struct(
        *COMPARED, *[F.array_sort(F.coalesce(c, F.array().cast(dict(headers.dtypes)[c]))).alias(c) for c in LISTS]).alias("declared"))
    return rows.groupBy("file_id", "name").agg(F.min_by("declared", "position").alias("declared"))


def valid_counts(records: DataFrame) -> DataFrame:
    """(file_id, name, n_valid): non-null values of every column, NaN and infinities taken as null."""
    names = list(Variables.of(records).kinds)
    types = dict(records.dtypes)
    counts = records.groupBy("file_id").agg(*[
        F.count(non_finite_to_null(q(n)) if types[n] in ("double", "float") else q(n)).alias(n) for n in names])
    return counts.select("file_id", F.inline(F.array(*[F.struct(F.lit(n).alias("name"), q(n).alias("n_valid")) for n in names])))


def compare_versions(lake: Lake) -> DataFrame:
    """See ``reupload_changes``; only the records of files with two versions are read."""
    pairs = version_pairs(lake.lake_files, lake.var_headers)
    versions = pairs.select("path", F.inline(F.array(
        F.struct(F.col("old_file_id").alias("file_id"), F.lit(False).alias("new")),
        F.struct(F.col("new_file_id").alias("file_id"), F.lit(True).alias("new")))))
    versions = broadcast_if_small(versions, bound=lake.lake_files)
    counts = valid_counts(lake.survey_records.join(versions, "file_id", "left_semi"))
    rows = declaration(lake.var_headers).join(versions, "file_id").join(counts, ["file_id", "name"], "left").withColumn(
        "n_valid", F.coalesce("n_valid", F.lit(0).cast("bigint")))

    def version(column: str, new: bool) -> Column:
        return F.max_by(F.when(F.col("new") == new, F.col(column)), F.when(F.col("new") == new, 1))

    both = rows.groupBy("path", "name").agg(
        F.bool_or(~F.col("new")).alias("before"), F.bool_or("new").alias("after"), version("declared", False).alias("old"),
        version("declared", True).alias("now"), version("n_valid", False).alias("old_valid"), version("n_valid", True).alias("new_valid"))
    change = (F.when(~F.col("before"), "added").when(~F.col("after"), "removed")
              .when(F.col("old").eqNullSafe(F.col("now")), "same").otherwise("changed"))
    return both.join(pairs, "path").select("path", "name", "old_file_id", "new_file_id", change.alias("change"), "old_valid", "new_valid")


def reupload_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every variable of every re-uploaded survey file: added, removed, changed or the same as in the version before."""
    return compare_versions(Lake(spark, base))


def pooling_conflicts(headers: DataFrame) -> DataFrame:
    """Per variable name: how many files declare it, its types, and the codes whose labels or missing status disagree.

    Headers are turned into an index from (variable, code) to its labels and the files that declare it missing, so a
    variable that every file declares is spread over its codes, and only codes in conflict are brought together.
    """
    files = headers.select("name", "file_id").distinct().groupBy("name").agg(F.count(F.lit(1)).alias("n_files"))
    formats = headers.select("name", classify_format(F.col("storage_type")).alias("f")).distinct().groupBy("name").agg(
        F.array_sort(F.collect_list("f")).alias("formats"))
    entry = headers.select("name", F.explode("value_labels").alias("e"))
    label = F.lower(F.trim("e.label"))
    labels = entry.select("name", F.col("e.code").alias("code"), label.alias("label")).where("code is not null and label <> ''")
    unlike = labels.groupBy("name", "code").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a <> b")
    codes = headers.select("name", "file_id", F.explode("missing_codes").alias("code")).where("code is not null").distinct()
    some = codes.groupBy("name", "code").agg(F.count(F.lit(1)).alias("n")).join(
        broadcast_if_small(files), "name").where("n < n_files")

    def listed(conflicts: DataFrame, name: str) -> DataFrame:
        return conflicts.groupBy("name").agg(F.array_sort(F.collect_list("code")).alias(name))

    out = files.join(formats, "name").join(listed(unlike, "label_conflicts"), "name", "left").join(
        listed(some, "missing_conflicts"), "name", "left")
    none = F.array().cast("array<string>")
    out = out.withColumns({c: F.coalesce(c, none) for c in ("label_conflicts", "missing_conflicts")})
    return out.withColumn("poolable", (F.size("formats") == 1) & (F.size("label_conflicts") == 0) & (F.size("missing_conflicts") == 0))


def pooling_check(spark: SparkSession, base: str) -> DataFrame:
    """Variables whose type, labels or missing codes disagree between survey files, before the files are pooled."""
    return pooling_conflicts(Lake(spark, base).var_headers)
