"""Balanced shards by histogram sort.

Rows are laid out in the order of a 64-bit key and cut into shards of equal
bytes.  To find the cuts, the bytes below evenly spaced candidate keys are
counted over all partitions at once; each cut then lies between two neighbouring
candidates, and the next round places new candidates only there, until the bytes
left between two of them are within the tolerance.  Only these counts reach the
driver.  After that the rows move once, to their places.

The upper half of the key comes from the text and the lower half from the id, so
equal texts lie side by side and mostly share a shard, while a text that very
many documents hold can still be cut.

Defined results: a NULL text has no bytes, size 1 and the checksum of an empty
text.  Rows with NULL ids and repeated rows are placed like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import materialise, read_table

SHARDS = 8
TOLERANCE = 0.0005
PROBE_BITS = 12
ROWS_TOGETHER = 50_000


def splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which the shards after the first begin.  `rows` has columns
    `key` (not negative) and `size`."""
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return []
    cuts = [total * k / shards for k in range(1, shards)]
    # per cut: lowest key of the range it lies in, and the bytes before that range
    ranges = dict.fromkeys(range(len(cuts)), (0, 0))
    shift, found = 63, {}
    while ranges:
        step = min(PROBE_BITS, shift)
        lows = sorted({low >> shift for low, _ in ranges.values()})
        shift -= step
        cell = F.shiftright("key", shift)
        part = rows.filter(F.shiftright("key", shift + step).isin(lows)).groupBy(cell.alias("cell")).agg(F.sum("size").alias("bytes"))
        counts = sorted((r["cell"], r["bytes"]) for r in part.collect())
        for k, (low, before) in list(ranges.items()):
            inside = [(c, n) for c, n in counts if c >> step == low >> (shift + step)]
            for c, n in inside:
                if before + n >= cuts[k]:
                    break
                before += n
            if n <= tolerance * total / shards or not shift:
                nearer = c if cuts[k] - before <= before + n - cuts[k] else c + 1
                found[k] = nearer << shift
                del ranges[k]
            else:
                ranges[k] = (c << shift, before)
    return [found[k] for k in range(len(cuts))]


def shard(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """`rows`, with columns `key` and `size` among others, plus `shard` and
    `slot`, a row's gapless number within its shard."""
    number = sum((F.when(F.col("key") >= s, 1).otherwise(0) for s in splitters(rows, shards, tolerance)), F.lit(0))
    # a shard is numbered in parts of bounded size, each after the ones before it
    parts = max(1, rows.count() // (shards * ROWS_TOGETHER))
    placed = rows.withColumn("shard", number.cast("int")).withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("key")
    numbered = placed.withColumn("turn", F.row_number().over(within))
    return numbered.join(first, ["shard", "part"]).withColumn("slot", F.col("first") + F.col("turn") - 1).drop("first", "turn", "part")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    low = F.lit((1 << 32) - 1)
    key = F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit((1 << 31) - 1)), 32).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(low))
    docs = read_table(spark, folder, "documents")
    rows = materialise(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), key.alias("key")))
    return shard(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
