"""Nearest neighbours by inner product, as a block matrix join.

Queries and candidates are dealt into blocks, and every pair of blocks is one
tile.  A tile multiplies the vectors as 8-bit whole numbers, which bounds each
inner product from above and below.  Pairs whose upper bound reaches the scores
already sure are computed again from the original numbers, and a heap for each
query keeps the best.  The bounds hold for every vector, so nothing is missed.

Vectors stream through a task: it holds one block of queries and a slice of
candidates at a time.

Defined results: vectors that are NULL, zero, or hold a NULL or a number that
isn't finite take no part, as do rows without a vec_id; shorter vectors count as
if filled with zeros.  Rows that repeat an id and a vector count once, and rows
with the query's own id are never its result.  Equal scores go to the smaller
vec_id.  An empty table gives an empty result.  Only `vec_id` and `embedding`
are read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import in_small_parts, materialise, read_table

TOP = 20
QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 32_768
CANDIDATE_BLOCKS = 32  # at least, so that small tables too are spread over tasks
PRODUCTS_TOGETHER = 1 << 21
EXACT_WIDTH = 1_024  # so many products of 8-bit numbers add up exactly in 32-bit floats


class Vectors:
    """Vectors beside their 8-bit form, with what bounds the difference."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.scale = np.abs(values).max(axis=1, initial=0) / 127
        self.small = np.rint(values / self.scale[:, None]).astype(np.int8)
        near = self.small * self.scale[:, None]
        self.error, self.near_norm, self.norm = (np.linalg.norm(x, axis=1) for x in (values - near, near, values))

    def __getitem__(self, part: slice) -> Vectors:
        out = object.__new__(Vectors)
        out.__dict__ = {name: x[part] for name, x in self.__dict__.items()}
        return out


def bounds(a: Vectors, b: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner products of all of `a` with all of `b`."""
    product = np.zeros((len(a.ids), len(b.ids)))
    for at in range(0, a.small.shape[1], EXACT_WIDTH):
        part = slice(at, at + EXACT_WIDTH)
        product += a.small[:, part].astype(np.float32) @ b.small[:, part].astype(np.float32).T
    product *= a.scale[:, None] * b.scale
    error = np.outer(a.error, b.norm) + np.outer(a.near_norm, b.error) + 1e-9 * np.outer(a.norm, b.norm)
    return product - error, product + error


class Heaps:
    """The best matches of each query so far."""

    def __init__(self, queries: Vectors, top: int):
        self.queries, self.top = queries, top
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.least = np.full(len(queries.ids), -np.inf)

    def add(self, candidates: Vectors) -> None:
        low, high = bounds(self.queries, candidates)
        other = self.queries.ids[:, None] != candidates.ids
        low[~other] = -np.inf
        sure = self.least
        if low.shape[1] > self.top:
            sure = np.maximum(sure, np.partition(low, -self.top, axis=1)[:, -self.top])
        query, candidate = np.nonzero(~(high < sure[:, None]) & other)  # also where a bound is no number
        for at in range(0, len(query), PRODUCTS_TOGETHER // 64):
            q, c = query[at : at + PRODUCTS_TOGETHER // 64], candidate[at : at + PRODUCTS_TOGETHER // 64]
            scores = (self.queries.values[q] * candidates.values[c]).sum(axis=1)
            for i, score, vec_id in zip(q.tolist(), scores.tolist(), candidates.ids[c].tolist()):
                heap = self.heaps[i]
                if len(heap) < self.top:
                    heapq.heappush(heap, (score, -vec_id))
                elif (score, -vec_id) > heap[0]:
                    heapq.heapreplace(heap, (score, -vec_id))
        self.least = np.array([h[0][0] if len(h) == self.top else -np.inf for h in self.heaps])

    def rows(self) -> pa.RecordBatch:
        found = [(int(q), -i, s) for q, heap in zip(self.queries.ids, self.heaps) for s, i in heap]
        columns = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The rows cut wherever the tile or the kind of row changes."""
    for b in batches:
        tile, kind = (b.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "is_query"))
        edges = np.flatnonzero(np.r_[True, (tile[1:] != tile[:-1]) | (kind[1:] != kind[:-1])]) if len(tile) else []
        for start, end in zip(edges, [*edges[1:], len(tile)]):
            yield int(tile[start]), bool(kind[start]), b.slice(start, end - start)


def _tiles(rows: DataFrame, width: int, top: int) -> DataFrame:
    """The best matches within each tile; its queries come before its candidates."""

    def multiply(batches):
        current, asked, heaps = None, [], None
        for tile, is_query, b in _runs(batches):
            if tile != current:
                if heaps:
                    yield heaps.rows()
                current, asked, heaps = tile, [], None
            vectors = Vectors(b.column("vec_id").to_numpy(), _matrix(b.column("embedding"), width))
            if is_query:
                asked.append(vectors)
                continue
            if asked:
                heaps = Heaps(Vectors(np.concatenate([a.ids for a in asked]), np.concatenate([a.values for a in asked])), top)
                asked = []
            if heaps:
                step = max(1, PRODUCTS_TOGETHER // len(heaps.heaps))
                for at in range(0, len(vectors.ids), step):
                    heaps.add(vectors[at : at + step])
        if heaps:
            yield heaps.rows()

    return rows.mapInArrow(in_small_parts(multiply), "query_id long, vec_id long, score double")


def usable(table: DataFrame) -> DataFrame:
    """vec_id and vector, as doubles, of the rows that take part."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole & F.exists("embedding", lambda x: x != 0))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").distinct()


def nearest(table: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """query_id, rank, vec_id and score of the `top` nearest rows for each row of
    `table` (vec_id, embedding) for which the column `is_query` is true."""
    vectors = materialise(usable(table))
    rows, asked, width = vectors.agg(F.count("*"), F.count_if(is_query), F.max(F.size("embedding"))).first()
    query_blocks = asked // QUERY_BLOCK + 1
    candidate_blocks = max(CANDIDATE_BLOCKS, rows // CANDIDATE_BLOCK + 1)
    dealt = F.xxhash64("vec_id", "embedding")
    q, c = F.pmod(dealt, F.lit(query_blocks)), F.pmod(dealt, F.lit(candidate_blocks))

    def in_tiles(side: DataFrame, tiles: Column, kind: bool) -> DataFrame:
        return side.select(F.explode(tiles).alias("tile"), F.lit(kind).alias("is_query"), "vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    # tile number: query block * candidate blocks + candidate block
    asking = in_tiles(vectors.filter(is_query), F.sequence(q * candidate_blocks, (q + 1) * candidate_blocks - 1), True)
    asked_of = in_tiles(vectors, F.sequence(c, c + (query_blocks - 1) * candidate_blocks, F.lit(candidate_blocks)), False)
    together = asking.union(asked_of).repartition(query_blocks * candidate_blocks, "tile").sortWithinPartitions("tile", F.desc("is_query"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = _tiles(together, width or 1, top).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.select("query_id", "rank", "vec_id", "score")


def neighbouring_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
