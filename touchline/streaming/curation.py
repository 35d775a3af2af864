"""Curate lake batches continuously as they arrive.

Each micro-batch holds whole lake batches (one file per batch).  They are
validated and applied in (load time, id_file) order to the store's match and
terms tables with the one-pass replay, and optionally the league tables of
the seasons those batches touch are recomputed; all changed tables are
switched in with one log entry that also records the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.operators import merge as mg
from touchline.operators import standings as st
from touchline.plans.rebuild import apply_matches
from touchline.plans.store import TableStore
from touchline.schemas import LAKE
from touchline.streaming.landing import ANY_AGE


def apply_lake_batches(store: TableStore, batch: DataFrame, with_standings: bool) -> dict[str, dict[str, DataFrame]]:
    """What to commit after applying the lake batches in ``batch`` (lazy; nothing
    is written here)."""
    matches, _, _ = apply_matches(store, batch)
    terms = mg.replay_terms(batch, state=store.read("sponsor_terms", extra=mg.origins(mg.TERMS_VALUES)))
    seasons = {"league_matches": matches} if matches is not None else {}
    if with_standings and seasons:
        seasons["standings"] = st.standings(matches)
    return {"seasons": seasons, "replaced": {"sponsor_terms": terms}}


def curate_lake_stream(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    checkpoint: str,
    name: str = "curate_lake",
    with_standings: bool = False,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream lake batch files from ``folder`` into the store's curated
    tables, each batch applied exactly once."""
    reader = spark.readStream.schema(LAKE).format("parquet").option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lake = reader.load(folder)

    def apply(batch: DataFrame, epoch: int) -> None:
        if epoch <= store.applied_epoch(name, checkpoint):
            return
        # Materialise the micro-batch once; validation, the replay and the
        # standings all read it.
        batch = batch.persist()
        try:
            tables = apply_lake_batches(store, batch, with_standings)
            store.commit(**tables, note=store.epoch_note(name, epoch, checkpoint))
        finally:
            batch.unpersist()

    writer = lake.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def curated_result(store: TableStore) -> DataFrame:
    return st.with_winner(store.read("league_matches"))


__all__ = ["apply_lake_batches", "curate_lake_stream", "curated_result"]
