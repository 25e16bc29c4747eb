"""Near-duplicate documents by SimHash fingerprints and a byte-position inverted index.

A fingerprint is eight bytes.  Two fingerprints that differ in at most d bits share at
least 8 - d bytes at equal positions.  The index files every distinct fingerprint under
pairs of byte blocks, chosen so that any pair within d bits meets at least once; for the
pairs that meet, shared positional bytes are tallied, those below the guaranteed minimum
are dropped, and the rest is verified bit by bit.

A posting that very many fingerprints share is not paired up.  Its fingerprints are filed
under every value within d/2 bits instead: two of them are within d bits exactly if they
share such a value, so one link to the smallest fingerprint of each value connects the same
groups with work in proportion to the number of fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.llm.components import connected_components
from codeframe.llm.tables import materialize, read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
LONG_POSTING = 64
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: lower-cased words between ASCII blanks, all shingles of ``shingle_words``
    words (the whole sequence if shorter), one vote per shingle and bit; without words 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    votes = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(bits)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``doc_id`` and ``bits`` (the fingerprint as a signed long); a null text counts as empty."""

    def hashed(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, bits long")


def byte_blocks(max_bits: int) -> list[int]:
    """Masks of max_bits + 2 blocks of neighbouring bytes; max_bits changed bits leave two of them whole."""
    n = max_bits + 2
    edges = [8 * i // n for i in range(n + 1)]
    return [sum(0xFF << (8 * b) for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def shared_bytes(a: Column, b: Column) -> Column:
    """How many of the eight byte positions hold equal bytes."""
    differ = a.bitwiseXOR(b)
    return sum(F.when(differ.bitwiseAND(F.lit(_signed(0xFF << (8 * i)))) == 0, 1).otherwise(0) for i in range(8))


def fingerprint_links(bits: DataFrame, max_bits: int = MAX_BITS, long_posting: int = LONG_POSTING) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect the same groups as all pairs
    within ``max_bits`` differing bits (0, 2 or 4)."""
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    keys = [x | y for x, y in combinations(byte_blocks(max_bits), 2)]
    entry = F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(_signed(k))) for k in keys]))
    postings = bits.select("bits", entry.alias("blocks", "value"))
    long = materialize(postings.groupBy("blocks", "value").count().where(F.col("count") > long_posting)
                       .select("blocks", "value"), "long_postings")
    short = postings.join(long, ["blocks", "value"], "left_anti")
    near = ((F.col("x.bits") < F.col("y.bits")) & (shared_bytes(F.col("x.bits"), F.col("y.bits")) >= 8 - max_bits)
            & (F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_bits))
    same = (F.col("x.blocks") == F.col("y.blocks")) & (F.col("x.value") == F.col("y.value"))
    pairs = short.alias("x").join(short.alias("y"), same & near).select(
        F.col("x.bits").alias("a"), F.col("y.bits").alias("b"))
    flips = [0]
    for _ in range(max_bits // 2):
        flips = sorted({f ^ g for f in flips for g in [0, *(1 << i for i in range(64))]})
    crowded = postings.join(long, ["blocks", "value"], "left_semi").select("bits").distinct()
    around = crowded.select("bits", F.explode(F.transform(
        F.array(*[F.lit(_signed(f)) for f in flips]), lambda f: f.bitwiseXOR(F.col("bits")))).alias("point"))
    around = materialize(around, "points")
    first = around.groupBy("point").agg(F.min("bits").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = materialize(first.select("point", "first"), "first_points")
    stars = around.join(first, "point").where("bits <> first").select(F.col("first").alias("a"), F.col("bits").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns ``doc_id``, ``bits`` and ``component_id``, the smallest doc_id reachable over links.

    Equal fingerprints are one node, so groups of copies of any size cost one row.  A null text counts as
    empty, rows that repeat a doc_id are linked by their ids, and an empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, key, text, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "nodes")
    groups = connected_components(fingerprint_links(nodes.select("bits"), max_bits), "a", "b")
    labelled = nodes.join(groups, F.col("bits") == F.col("id"), "left").select(
        "bits", "first_doc", F.coalesce("component", "bits").alias("group"))
    labelled = materialize(labelled, "groups")
    firsts = materialize(labelled.groupBy("group").agg(F.min("first_doc").alias("component_id")), "firsts")
    found = materialize(labelled.join(firsts, "group").select("bits", "component_id"), "components")
    return prints.join(found, "bits").select("doc_id", "bits", "component_id")


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
