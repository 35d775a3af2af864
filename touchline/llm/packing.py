"""Packing of documents into training sequences by the sum-of-squares rule.

A document's tokens, with a separator after them, fill whole sequences first.
The rest goes into one of the partly filled sequences: the array of fill levels
holds how many there are of each fill, and the level is taken for which the sum
of squares of these numbers ends lowest.  That keeps fills of every size at hand
and leaves few gaps.  Each task packs the documents it reads, as they come;
documents never move.  What is partly filled at the end is joined end to end and
cut at the sequence length, so a task pads one sequence at most.  Rests that never
fit each other are joined like that too, as soon as a task holds many of them.

Defined results: a NULL or empty text gives the separator alone.  Repeated rows
are packed each.  Only `doc_id` and `text` are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import chunks, in_small_parts, read_table, release_memory, texts_as_bytes
from touchline.llm.tokens import BYTE_LEVEL, ByteIds, tokenizer_file

CAPACITY = 1024
SEPARATOR = 0
CHUNK = 500_000  # bytes of text tokenised at a time
HELD = 20_000  # partly filled sequences that a task keeps open
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_FIELDS = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]


class Packer:
    """Packs pieces (doc_id, start, doc_tokens, ids) with 4 bytes an id."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.levels = np.zeros(capacity + 1, dtype=np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, width = len(ids) // 4, 4 * self.capacity
        whole = total // self.capacity * self.capacity
        for at in range(0, 4 * whole, width):
            self._close([(doc_id, at // 4, total, ids[at : at + width])])
        if whole < total:
            self._place((doc_id, whole, total, ids[4 * whole :]), total - whole)

    def _place(self, piece: tuple, size: int) -> None:
        # the change of the sum of squares, halved, when a sequence leaves each level
        change = self.levels[size:] - self.levels[: self.capacity + 1 - size] + 1.0
        change[1:][self.levels[1 : self.capacity + 1 - size] == 0] = np.inf
        change[0] = self.levels[size] + 0.5  # a new sequence leaves no level
        if change[-1] < np.inf and len(change) > 1:
            change[-1] -= 0.5  # a full one enters none
        level = len(change) - 1 - int(change[::-1].argmin())
        window = [piece]
        if level:
            self.levels[level] -= 1
            window = self.open[level].pop() + window
        if level + size == self.capacity:
            self._close(window)
        else:
            self.levels[level + size] += 1
            self.open.setdefault(level + size, []).append(window)
            if not level and self.levels.sum() > HELD:
                self.finish()

    def _close(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in window:
            self.done.append((doc_id, start, len(ids) // 4, total, self.next_sequence, offset, ids))
            offset += len(ids) // 4
        self.next_sequence += 1

    def finish(self) -> None:
        """Join what is partly filled, cutting pieces at the sequence length."""
        window, room = [], self.capacity
        for level in sorted(self.open, reverse=True):
            for doc_id, start, total, ids in (p for w in self.open[level] for p in w):
                while ids:
                    part, ids = ids[: 4 * room], ids[4 * room :]
                    window.append((doc_id, start, total, part))
                    start, room = start + len(part) // 4, room - len(part) // 4
                    if not room:
                        self._close(window)
                        window, room = [], self.capacity
        if window:
            self._close(window)
        self.open.clear()
        self.levels[:] = 0

    def take(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        columns = zip(*rows) if rows else [[] for _ in _FIELDS]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _FIELDS)], [n for n, _ in _FIELDS])


def pack(docs: DataFrame, path: str, capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """One row per piece of a document: where it starts in its document, its
    sequence and place there, and its ids as little-endian 32-bit numbers."""

    def fill(batches):
        tokenizer = ByteIds(path)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        end = np.array([separator], dtype="<u4").tobytes()
        for b in batches:
            raw, doc_ids = texts_as_bytes(b.column("text")), b.column("doc_id").to_pylist()
            for lo, hi in chunks(raw, CHUNK):
                for doc_id, text in zip(doc_ids[lo:hi], raw[lo:hi]):
                    packer.add(doc_id, tokenizer.ids(text.decode()) + end)
                yield packer.take()
            del b, raw
            release_memory()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(in_small_parts(fill), SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document stands in the packed sequences."""
    pieces = pack(read_table(spark, folder, "documents"), tokenizer_file(BYTE_LEVEL))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
