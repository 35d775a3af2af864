"""Exact top-k search by inner product with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it.  Sorted by
that key, runs of vectors form annuli around the pivots.  By the triangle
inequality a query at distance D from a pivot is at least max(0, D - outer,
inner - D) away from anything in an annulus, which bounds the inner products it
can find there.  Each query first searches the annuli with the highest bounds;
the k-th score found decides which others it still has to open.  Pruning never
changes a result: an annulus is skipped only if its bound is below that score.

Components are turned into integers, floor(scale * x), and scores are integer.

Defined results: vectors that are NULL or hold a NULL or a number that isn't
finite take no part, as do rows without a vec_id; shorter vectors count as if
filled with zeros.  Rows that repeat an id and a vector count once, and rows with
the query's own id are never its result.  Ties go to the smaller vec_id.
Components and scores beyond 64 bits count as the greatest or least 64-bit number.
An empty table gives an empty result.  Only `vec_id` and `embedding` are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import materialise, read_table

SCALE = 1024
TOP = 10
PIVOTS = 64
PIVOT_SAMPLE = 4096
ANNULUS = 512
FIRST_ANNULI = 4
QUERIES_TOGETHER = 256
GREATEST = (1 << 63) - 1


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """Rows of 64-bit integers, stored as binary, as a matrix of doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int64).reshape(-1, width).astype(np.float64)


def integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of `a` with all rows of `b`."""
    x, y = a.astype(np.float64), b.astype(np.float64)
    near = x @ y.T
    largest = np.linalg.norm(x, axis=1).max(initial=0) * np.linalg.norm(y, axis=1).max(initial=0)
    if largest < 1 << 53:  # every partial sum is exact in doubles
        return near.astype(np.int64)
    fits = np.abs(near) < (1 << 63) * (1 - 1e-9)
    # 64-bit sums wrap around on the way, but end right where the result fits
    return np.where(fits, a @ b.T, np.where(near > 0, GREATEST, -GREATEST))


def quantised(table: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """vec_id and vector of the rows that take part, and the vectors' length."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole)
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1

    def pack(batches):
        for b in batches:
            lists = b.column("embedding")
            sizes = np.diff(lists.offsets.to_numpy())
            out = np.zeros((len(lists), width), dtype=np.int64)
            values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            large = np.abs(values) >= 1 << 63
            whole = np.where(large, 0, values).astype(np.int64)
            whole[large] = np.where(values[large] > 0, GREATEST, -GREATEST)
            out[np.arange(width) < sizes[:, None]] = whole
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), pa.array([r.tobytes() for r in out], pa.binary())], ["vec_id", "vector"])

    chosen = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return chosen.mapInArrow(pack, "vec_id long, vector binary").distinct(), width


def _pivots(vectors: DataFrame, rows: int, width: int) -> np.ndarray:
    """Vectors far from each other, out of a sample of bounded size."""
    share = min(1.0, PIVOT_SAMPLE / max(1, rows))
    sample = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("vector").distinct().orderBy("vector").limit(2 * PIVOT_SAMPLE).toArrow()
    points = _vectors(sample.column("vector"), width)
    chosen = [0]
    gap = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < min(PIVOTS, len(points)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def build_index(vectors: DataFrame, pivots: np.ndarray, rows: int, width: int) -> DataFrame:
    """One row per annulus: its pivot, inner and outer radius, greatest squared
    norm, and its vectors in order of vec_id."""

    def place(batches):
        for b in batches:
            away = _distances(_vectors(b.column("vector"), width), pivots)
            near = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(near.astype(np.int32)), pa.array(away[np.arange(len(near)), near]), b.column("vec_id"), b.column("vector")], ["pivot", "radius", "vec_id", "vector"])

    def gather(batches):
        held = None
        for b in batches:
            held = pa.Table.from_batches([b]) if held is None else pa.concat_tables([held, pa.Table.from_batches([b])])
            while held.num_rows > ANNULUS:
                size = ring(held)
                yield pack(held.slice(0, size))
                held = held.slice(size)
        while held is not None and held.num_rows:
            size = ring(held)
            yield pack(held.slice(0, size))
            held = held.slice(size)

    def ring(rows: pa.Table) -> int:
        pivot = rows.column("pivot").slice(0, ANNULUS).to_numpy()
        return int((pivot == pivot[0]).sum())

    def pack(rows: pa.Table) -> pa.RecordBatch:
        radius, rows = rows.column("radius").to_numpy(), rows.sort_by("vec_id")
        ids, packed = rows.column("vec_id").to_numpy(), b"".join(rows.column("vector").to_pylist())
        norm = float((np.frombuffer(packed, np.int64).reshape(-1, width).astype(np.float64) ** 2).sum(axis=1).max())
        return pa.RecordBatch.from_pydict({"pivot": pa.array([rows.column("pivot")[0].as_py()], pa.int32()), "inner_radius": [radius[0]], "outer_radius": [radius[-1]], "norm": [norm], "ids": pa.array([ids.tobytes()], pa.binary()), "vectors": pa.array([packed], pa.binary())})

    keyed = vectors.mapInArrow(place, "pivot int, radius double, vec_id long, vector binary")
    order = ["pivot", "radius", "vec_id"]
    sorted_ = materialise(keyed).repartitionByRange(max(1, rows // 10_000), *order).sortWithinPartitions(*order)
    annuli = sorted_.mapInArrow(gather, "pivot int, inner_radius double, outer_radius double, norm double, ids binary, vectors binary")
    return materialise(annuli.withColumn("annulus", F.monotonically_increasing_id()))


def _search(pairs: DataFrame, index: DataFrame, queries: DataFrame, packs: int, top: int, width: int) -> DataFrame:
    """Best candidates of each query in each of its annuli.  Queries that open the
    same annulus go together, a bounded number at a time."""

    # One row holds a whole annulus and up to a few hundred queries, so rows go to
    # Python in small batches, not in Arrow batches of thousands.
    @F.udf("array<struct<query_id: long, vec_id: long, score: long>>", useArrow=False)
    def score(ids, vectors, asked):
        ids = np.frombuffer(ids, np.int64)
        own = np.array([q["query_id"] for q in asked])
        points = np.frombuffer(vectors, np.int64).reshape(-1, width)
        wanted = np.frombuffer(b"".join(q["query"] for q in asked), np.int64).reshape(-1, width)
        scores = integer_products(wanted, points)
        allowed = own[:, None] != ids
        # ids are sorted, so a stable sort leaves ties in order of vec_id
        best = np.argsort(np.where(allowed, -scores, np.iinfo(np.int64).max), axis=1, kind="stable")[:, :top]
        row = np.arange(len(own))[:, None]
        good = allowed[row, best]
        return list(zip(np.broadcast_to(own[:, None], best.shape)[good].tolist(), ids[best][good].tolist(), scores[row, best][good].tolist()))

    asked = pairs.join(queries.select("query_id", "query"), "query_id").groupBy("annulus", F.pmod(F.hash("query_id"), F.lit(packs)).alias("pack")).agg(F.collect_list(F.struct("query_id", "query")).alias("asked"))
    return asked.join(index.select("annulus", "ids", "vectors"), "annulus").select(F.inline(score("ids", "vectors", "asked")))


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def top_by_inner_product(table: DataFrame, is_query, top: int = TOP, scale: int = SCALE) -> DataFrame:
    """query_id, rank, vec_id and score of the `top` best rows for each row of
    `table` (vec_id, embedding) for which the column `is_query` is true."""
    chosen, width = quantised(table, scale)
    vectors = materialise(chosen)
    rows = vectors.count()
    if not rows:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    pivots = _pivots(vectors, rows, width)
    index = build_index(vectors, pivots, rows, width)

    def from_pivots(batches):
        for b in batches:
            x = _vectors(b.column("vector"), width)
            away = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(pivots), pa.array(_distances(x, pivots).ravel()))
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), b.column("vector"), away, pa.array((x**2).sum(axis=1))], ["query_id", "query", "away", "query_norm"])

    queries = materialise(vectors.filter(is_query).mapInArrow(from_pivots, "query_id long, query binary, away array<double>, query_norm double"))
    packs = max(1, queries.count() // QUERIES_TOGETHER)
    gap = F.greatest(F.lit(0.0), F.col("distance") - F.col("outer_radius"), F.col("inner_radius") - F.col("distance"))
    slack = 1 + 1e-9 * (F.col("query_norm") + F.col("norm"))  # rounding of the distances
    bound = (F.col("query_norm") + F.col("norm") - gap * gap) / 2 + slack
    rings = index.select("annulus", "pivot", "inner_radius", "outer_radius", "norm")
    bounds = queries.select("query_id", "query_norm", F.posexplode("away").alias("pivot", "distance")).join(rings, "pivot").select("query_id", "annulus", bound.alias("bound"))
    order = Window.partitionBy("query_id").orderBy(F.desc("bound"), "annulus")
    first = bounds.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= FIRST_ANNULI)
    found = materialise(_search(first.select("query_id", "annulus"), index, queries, packs, top, width))

    reached = _best(found, top).groupBy("query_id").agg(F.when(F.count("*") == top, F.min("score")).alias("reached"))
    open_ = bounds.join(reached, "query_id", "left").filter("reached is null or bound >= reached")
    rest = open_.join(first.select("query_id", "annulus"), ["query_id", "annulus"], "left_anti")
    more = _search(rest.select("query_id", "annulus"), index, queries, packs, top, width)
    return _best(found.union(more), top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_by_inner_product(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
