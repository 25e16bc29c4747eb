"""From raw documents to packed training windows.

The stages run in order, and each works on all that the one before it kept, written as Parquet in between:
quality rules, near-duplicate removal, redaction of personal data, mixing of sources, packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.llm import mixing, packing, pii, quality, simhash
from codeframe.llm.tables import materialize, one_row_per_id, read_table


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    judged = quality.judge(docs.select(others, "text")).select("others", "judged.kept", F.col("judged.clean_text").alias("text"))
    kept = materialize(judged, "judged").where("kept")
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*[new.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id."""
    found = simhash.near_duplicates(docs)
    others = materialize(found.where("doc_id <> component_id").select("doc_id").distinct(), "duplicates")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = pii.personal_spans(docs).where(F.size("spans") > 0).select("doc_id", F.col("spans").alias("personal_spans"))
    found = materialize(found.dropDuplicates(["doc_id"]), "redactions")
    marked = docs.join(found, "doc_id", "left")
    text = F.when(F.col("personal_spans").isNull(), F.col("text")).otherwise(pii.redact(F.col("text"), F.col("personal_spans")))
    marked = marked.withColumn("text", text)
    return marked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks, block by block."""
    sized = docs.select("doc_id", "source", mixing.count_tokens(F.col("text")).cast("long").alias("tokens"))
    plan = mixing.mix(materialize(one_row_per_id(sized, "doc_id", "source", "tokens"), "documents"))
    plan = materialize(plan.select("doc_id", F.col("block").alias("mix_block"), F.col("position").alias("mix_position")), "plan")
    ordered = docs.join(plan, "doc_id").repartition("mix_block").sortWithinPartitions("mix_block", "mix_position")
    return ordered.select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training windows, filled in the order the documents are stored in."""
    stored = {"file": F.col("_metadata.file_path"), "row": F.col("_metadata.row_index")}
    pieces = materialize(packing.token_pieces(docs, packing.tokenizer_definition(), order=stored), "pieces")
    return packing.pack(pieces, order=list(stored))


STAGES = [
    ("quality rules", clean_lines),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix_by_source),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
