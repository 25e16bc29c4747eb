"""Packing tokenized documents into training windows by the sum-of-squares rule.

Every document becomes whole windows and one shorter piece.  Pieces are placed online:
each goes to the fill level where the sum of squared counts of partly filled windows
ends up smallest.  The counts live in one array indexed by fill level, so placing a
piece is one vectorised look at that array.  Each task packs its own share of pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.llm.tables import materialize, read_table

WINDOW = 4096
END_ID = 2
PIECES_PER_TASK = 50_000
CACHED_WORDS = 1_000_000
CACHED_WORD_BYTES = 64
TOKENIZER_FILE = "word_bpe_49k.json"


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class WordIds(dict):
    """Token ids of words (little-endian unsigned 32-bit integers), tokenized when first asked for.

    Words are tokenized one by one: the tokenizer's own thread pool costs more than it gives inside a Spark task.
    At most ``CACHED_WORDS`` words are remembered at a time, and long ones, which hardly repeat, not at all.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in b",." and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= CACHED_WORD_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _known_words(definition: str) -> WordIds:
    """Words seen so far, kept from task to task while a Python worker lives."""
    return WordIds(_tokenizer(definition))


class WordTokens:
    """Token ids of texts, looked up word by word.

    The tokenizer ignores case, drops white space and never joins across it, nor from a letter to a mark, so the
    ids of a text are those of its words in turn; words repeat, and a look-up is far cheaper than
    tokenizing again.
    """

    def __init__(self, definition: str):
        self.known = _known_words(definition)

    def ids(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if b"<|" not in text:  # names of special tokens are told by their case
            text = text.lower()
        return b"".join(map(self.known.__getitem__, text.split()))


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, definition: str, window: int = WINDOW, end_id: int = END_ID,
                 order: dict[str, Column] | None = None) -> DataFrame:
    """Cut every document's ids (and the closing id) into pieces of at most ``window``.  A null text is empty.

    ``order`` names columns that each piece takes over from its document, for ``pack`` to go by.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        words = WordTokens(definition)
        for batch in batches:
            rows, of = [], []
            for i, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()))):
                ids = words.ids(text.as_py() or b"") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
                    of.append(i)
            columns = zip(*rows) if rows else [[]] * 5
            taken = [c.take(pa.array(of, pa.int64())) for c in batch.columns[2:]]
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns], *taken],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *batch.schema.names[2:]])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"),
                       *[c.alias(name) for name, c in (order or {}).items()])
    return rows.mapInArrow(cut, ", ".join([PIECES, *[f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[2:]]]))


class FillLevels:
    """Open windows by fill level, and the rule that picks the level for the next piece."""

    def __init__(self, window: int, first_window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[int]] = {}
        self.next = first_window

    def place(self, length: int) -> tuple[int, int]:
        """The window for a piece, and the piece's offset in it."""
        counts, window = self.counts, self.window
        level = 0
        if length < window:
            # Moving a window from level h to h + length changes the sum of squares by
            # 2 * (counts[h + length] - counts[h]) + 2; full and empty windows don't count.
            change = 2 * (counts[length:window + 1] - counts[:window + 1 - length]) + 2
            change[0] = 2 * counts[length] + 1
            change[-1] = 1 - 2 * counts[window - length]
            change[1:][counts[1:window + 1 - length] == 0] = np.iinfo(np.int64).max
            level = len(change) - 1 - int(change[::-1].argmin())
        if level:
            sequence = self.open[level].pop()
            counts[level] -= 1
        else:
            sequence, self.next = self.next, self.next + 1
        filled = level + length
        if filled < window:
            counts[filled] += 1
            self.open.setdefault(filled, []).append(sequence)
        return sequence, level


def pack(pieces: DataFrame, window: int = WINDOW, pieces_per_task: int = PIECES_PER_TASK, order: Sequence[str] = ()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (columns of ``token_pieces``).

    ``pieces`` is read more than once and should be a written table.  Each task places a contiguous range of pieces in the
    order of the columns ``order``, so texts set apart there stay apart; without any, pieces are dealt by hash.  They are
    sorted in either case, so a task that runs again places them alike.
    """
    tasks = max(1, -(-pieces.count() // pieces_per_task))

    def placed(batches):
        levels = FillLevels(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            spots = [levels.place(n) for n in batch.column("length").to_pylist()]
            columns = zip(*spots) if spots else [[], []]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *[pa.array(c, pa.int64()) for c in columns]],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    keys = [*order, "doc_id", "start"]
    if order:
        dealt = pieces.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
    else:
        dealt = pieces.repartition(tasks, *keys).sortWithinPartitions(F.xxhash64(*keys), *keys)
    return dealt.mapInArrow(placed, PIECES + ", sequence_id long, offset long")


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file as text, which travels to the tasks; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens in windows of 4096 with little padding."""
    docs = read_table(spark, base, "documents")
    return pack(materialize(token_pieces(docs, tokenizer_definition()), "pieces"))
