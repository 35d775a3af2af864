"""Merge the lake's many small files into few large ones.

Every landing adds files of its own, and reading the whole lake slows down with their
number.  Merging writes the rows of parts with small files anew, apart by model and in
order of batches, so that a reader of one batch skips nearly all of the rest by the
files' statistics.  One log entry then puts the merged parts in the place of the old
ones.  The old files stay, for readers that began before, and so do batches that
landed meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.store import TableStore
from touchline.session import fresh_folder
from touchline.sources.tables import read_table

FILE_BYTES = 64 << 20


def data_files(store: TableStore, paths: list[str]) -> DataFrame:
    """model, part, file, bytes: the lake's files below ``paths``, once for each model
    whose rows they hold.  ``part`` is the path a file belongs to."""
    files = store.read_staged("lake_docs", *paths).select("model", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
    part = F.regexp_extract("file", r"/lake_docs/([0-9a-f]{32})/", 1)
    return files.groupBy("model", "file", "bytes").agg(F.count("*").alias("n_docs")).withColumn("part", part)


def _write_merged(store: TableStore, rows: DataFrame, size: int, file_bytes: int) -> str:
    """Write rows to files of at least ``file_bytes`` (or a single one); returns their
    location.  Rows shrink when they are stored together, so the result is measured,
    and written again to fewer files if they came out too small."""
    n = max(1, size // file_bytes)
    while True:
        # the digest splits a batch that is larger than a file
        placed = rows.repartitionByRange(n, "id_file", F.xxhash64("document")).sortWithinPartitions("id_file")
        path = store.stage("lake_docs", placed, folders=False)
        size = data_files(store, [path]).agg(F.sum("bytes")).first()[0]
        if n == 1 or size >= n * file_bytes:
            return path
        n = max(1, int(0.9 * size / file_bytes))


def merge_small_files(store: TableStore, file_bytes: int = FILE_BYTES) -> int:
    """Merge the parts of the lake whose files are smaller than ``file_bytes`` on
    average; returns how many parts were merged, 0 if no model has two such files."""
    own = {p.rsplit("/", 1)[-1]: p for p in store.paths("lake_docs") if p.startswith(f"{store.root}/")}
    if not own:
        return 0
    # one row for each part and model, as many as the log has entries
    found = data_files(store, list(own.values())).groupBy("part", "model").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")).collect()
    small = {r["part"] for r in found if r["bytes"] < r["files"] * file_bytes}
    files, sizes = {}, {}
    for r in found:
        if r["part"] in small:
            files[r["model"]] = files.get(r["model"], 0) + r["files"]
            sizes[r["model"]] = sizes.get(r["model"], 0) + r["bytes"]
    if max(files.values(), default=0) < 2:
        return 0
    old = [own[part] for part in sorted(small)]
    rows = store.read_staged("lake_docs", *old)
    merged = [_write_merged(store, rows.filter(F.col("model").eqNullSafe(F.lit(model))), size, file_bytes) for model, size in sizes.items()]
    store.exchange("lake_docs", old, merged)
    return len(old)


def compact_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lake of ``folder`` with each batch in files of its own, merge them, and
    return each model's batches, rows and number of files before and after."""
    store = TableStore(spark, fresh_folder(spark, "compaction"))
    store.init_empty(["lake_docs"])
    store.commit(appended={"lake_docs": read_table(spark, folder, "lake_docs").hint("rebalance", "model", "id_file")})
    before = data_files(store, store.paths("lake_docs")).groupBy("model").agg(F.count("*").alias("files_before"))
    merge_small_files(store)
    after = data_files(store, store.paths("lake_docs")).groupBy("model").agg(F.count("*").alias("files_after"))
    held = store.read("lake_docs").groupBy("model").agg(F.count_distinct("id_file").alias("n_batches"), F.count("*").alias("n_docs"))
    for files in (before, after):
        files = files.withColumnRenamed("model", "of_model")
        held = held.join(files, F.col("model").eqNullSafe(F.col("of_model"))).drop("of_model")
    return held.select("model", "n_batches", "n_docs", "files_before", "files_after")
