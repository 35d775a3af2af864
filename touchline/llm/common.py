"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import shared_root

CHUNK_BYTES = 2_000_000
ROWS_AT_ONCE = 1_000

#: What a Python worker keeps from task to task.  Workers are reused by later
#: jobs; operators that need none of it empty it, to have the memory.
WORKER_CACHES: dict = {}


def release_memory() -> None:
    """Give memory that a worker no longer uses back to the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def empty_caches() -> None:
    if WORKER_CACHES:
        WORKER_CACHES.clear()
        gc.collect()
        release_memory()


def in_small_parts(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """`work` as a function for mapInArrow that sees few rows at a time and, at the
    end of its task, gives back the memory that the idle worker would keep."""

    def run(batches):
        yield from work(b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE))
        release_memory()

    return run


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """Store `df` in the cluster's shared checkpoint folder and cut its lineage.

    Used for narrow intermediate tables that several later jobs read; a lost
    executor costs nothing, because every executor can read the files.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text of an Arrow column, b"" where it is NULL."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs [start, end) of whole texts of about `limit` bytes, so that memory
    follows the limit (or one very long text), not the Arrow batch."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """Remainder that assigns a document to a fold: crc32 of the id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def bounded_sample(docs: DataFrame, rows: int) -> DataFrame:
    """About `rows` rows of `docs`, the same ones on every run.

    Chosen by a hash of id and text length, after one metadata-only count.
    """
    total = docs.count()
    if total <= rows:
        return docs
    share = int(rows / total * (1 << 30))
    return docs.filter(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30)) < share)


def keep_rows(docs: DataFrame, wanted: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows of `docs`, all columns unchanged, for which `wanted` says True."""

    def keep(batches):
        empty_caches()
        for b in batches:
            yield b.filter(pa.array(wanted(b), pa.bool_()))

    return docs.mapInArrow(in_small_parts(keep), docs.schema)
