"""Land workbook and terms files continuously, one lake batch per file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators import lake as lk
from touchline.plans.store import TableStore
from touchline.sources import csv_files, workbooks

BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"
# A file counts as new however old it is next to those that came before it.
ANY_AGE = "36500d"


def batch_id(*parts_of_state: Column) -> Column:
    """A UUID-shaped batch id derived from what identifies a state of a file, such
    as path and modification time, so a repeated run gives its files the same ids."""
    h = F.sha2(F.concat_ws("|", *[c.cast("string") for c in parts_of_state]), 256)
    parts = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat_ws("-", *[F.substring(h, a, n) for a, n in parts])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def file_batches(files: DataFrame, started: dt.datetime) -> DataFrame:
    """Per file of a micro-batch: file_name, batch id and a load time that
    grows one microsecond per file in file-name order from ``started``.  The
    window covers only the micro-batch's file list."""
    ids = files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        batch_id(F.col("path"), F.col("modificationTime")).alias("id_file"),
    )
    ranked = ids.withColumn("_rank", F.row_number().over(Window.orderBy("file_name")) - 1)
    stamp = F.timestamp_add("MICROSECOND", F.col("_rank"), F.lit(started))
    return ranked.select("file_name", "id_file", stamp.alias("timestamp_inserted"))


def _start(files: DataFrame, apply, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = files.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def land_workbook_stream(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    checkpoint: str,
    name: str = "land_workbooks",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``folder`` for workbooks; every new file becomes its own LEAGUE
    batch in the store's lake, exactly once."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", "*.xlsx").option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(folder)

    def apply(batch: DataFrame, epoch: int) -> None:
        if epoch <= store.applied_epoch(name, checkpoint):
            return
        listed = batch.select("path", "modificationTime")
        stamps = file_batches(listed, _now())
        rows = workbooks.scan_listed(listed).join(stamps, "file_name")
        docs = lk.league_documents(rows, F.col("id_file"), F.col("timestamp_inserted"))
        store.commit(appended={"lake_docs": docs}, note=store.epoch_note(name, epoch, checkpoint))

    return _start(files, apply, checkpoint, available_now)


def land_terms_stream(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    checkpoint: str,
    name: str = "land_terms",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``folder`` for terms CSV files; every new file becomes its own
    INVEST batch, exactly once.  The stream tracks the files; each
    micro-batch reads its files with the CSV reader."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", "*.csv").option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(folder).select("path", "modificationTime")

    def apply(batch: DataFrame, epoch: int) -> None:
        if epoch <= store.applied_epoch(name, checkpoint):
            return
        # The file list of one micro-batch is metadata bounded by the trigger.
        paths = [r["path"] for r in batch.select("path").collect()]
        if not paths:
            return
        stamps = file_batches(batch, _now())
        rows = csv_files.scan_csv(spark, paths).join(stamps, "file_name")
        docs = lk.terms_documents(rows, F.col("id_file"), F.col("timestamp_inserted"))
        store.commit(appended={"lake_docs": docs}, note=store.epoch_note(name, epoch, checkpoint))

    return _start(files, apply, checkpoint, available_now)
