"""Repeated passages by content-defined chunking.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash of the last 16 bytes has its top
bits clear.  Edges depend on nearby bytes only, so text before a passage does not change the chunks inside it.
Chunks are compared by digest over the whole corpus; neighbouring chunks that other documents also
hold are joined to passages, and short ones are left alone.  Which copy stays is decided for every chunk by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeframe.llm.tables import materialize, read_table

CUT_BITS = 5
MIN_BYTES = 12
MAX_BYTES = 256
MIN_PASSAGE_WORDS = 25
SEED = 11

GEAR = np.random.default_rng(SEED).integers(0, 1 << 16, 256, dtype=np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash (h = 2 * h + gear[byte]) at every byte, by doubling the span it covers."""
    h = GEAR[data]
    for span in (1, 2, 4, 8):
        h[span:] += h[:-span] << np.uint16(span)
    return h


def cut_points(data: np.ndarray, cut_bits: int = CUT_BITS, min_bytes: int = MIN_BYTES, max_bytes: int = MAX_BYTES) -> list[int]:
    """Ends of the chunks of a byte text; the last is its length."""
    ends, start = [], 0
    for end in (np.flatnonzero(gear_hashes(data) < (1 << (16 - cut_bits))) + 1).tolist() if len(data) else []:
        while end - start > max_bytes:
            start += max_bytes
            ends.append(start)
        if end - start >= min_bytes:
            ends.append(end)
            start = end
    while start < len(data):
        start = min(start + max_bytes, len(data))
        ends.append(start)
    return ends


CHUNKS = "doc_id long, start int, finish int, words int, digest long"


def chunk_documents(docs: DataFrame) -> DataFrame:
    """The chunks of every text (doc_id, text): byte positions, words begun, and a 64-bit digest."""

    def cut(batches):
        names = [c.split()[0] for c in CHUNKS.split(", ")]
        for batch in batches:
            columns = [[] for _ in names]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                raw = text.as_py() or b""
                if not raw:
                    continue
                data = np.frombuffer(raw, np.uint8)
                ends = np.array(cut_points(data))
                starts = np.concatenate([[0], ends[:-1]])
                blank = (data == 32) | ((data >= 9) & (data <= 13))
                begun = np.cumsum(~blank & np.concatenate([[True], blank[:-1]]))
                words = np.diff(begun[ends - 1], prepend=0)
                digest = [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                for column, values in zip(columns, (np.full(len(ends), doc_id), starts, ends, words,
                                                    np.array(digest, np.uint64).view(np.int64))):
                    column.append(values)
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c) if c else [], t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(cut, CHUNKS)


def repeated_passages(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Runs of chunks that other documents hold too, of at least ``min_words`` words, split by where each part stays.

    Columns doc_id, start and finish (bytes of the UTF-8 text), words, first_doc_id (the smallest doc_id that
    holds the part's chunks) and kept (these are their first copies).  Removing the parts that are not kept leaves the
    first copy of every chunk.  Null and empty texts have no chunks; repeats within one document alone don't count.
    """
    chunks = materialize(chunk_documents(docs), "chunks")
    shared = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
    shared = materialize(shared.where("first_doc_id <> last").drop("last"), "shared_chunks")
    found = chunks.join(shared, "digest").distinct()
    again = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy("start")) > 1
    found = found.withColumn("kept", (F.col("doc_id") == F.col("first_doc_id")) & ~again)
    order = Window.partitionBy("doc_id").orderBy("start")
    apart = F.coalesce(F.lag("finish").over(order) != F.col("start"), F.lit(True))
    turns = apart | (F.lag("first_doc_id").over(order) != F.col("first_doc_id")) | (F.lag("kept").over(order) != F.col("kept"))
    parts = found.withColumns({"apart": apart.cast("int"), "turns": turns.cast("int")})
    parts = parts.withColumns({"run": F.sum("apart").over(order), "part": F.sum("turns").over(order)})
    parts = parts.withColumn("run_words", F.sum("words").over(Window.partitionBy("doc_id", "run")))
    return parts.where(F.col("run_words") >= min_words).groupBy("doc_id", "part").agg(
        F.min("start").alias("start"), F.max("finish").alias("finish"), F.sum("words").alias("words"),
        F.min("first_doc_id").alias("first_doc_id"), F.every("kept").alias("kept")).drop("part")


def shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every passage that several documents share."""
    return repeated_passages(read_table(spark, base, "documents"))
