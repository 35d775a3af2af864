"""Curation: the newest batch of each model is validated and merged into the
curated tables, both tables committed together or neither.

Validation runs as one small aggregate job per model before anything is
written; only its counts reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import lake as lk
from touchline.operators import merge as mg
from touchline.operators.standings import with_winner
from touchline.plans.store import TableStore
from touchline.schemas import INVEST, LEAGUE, MATCH_KEY, SCORES
from touchline.session import fresh_folder
from touchline.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

TARGETS = {LEAGUE: "league_matches", INVEST: "sponsor_terms"}
REPORT_SCHEMA = "model string, id_file string, outcome string, rows_updated bigint, rows_inserted bigint"


def open_store(spark: SparkSession, folder: str, root: str | None = None) -> TableStore:
    """A store over the tables in ``folder``: the first version points at
    them (nothing is copied); later versions live below ``root``, a fresh
    shared folder when None."""
    store = TableStore(spark, root or fresh_folder(spark, "store"))
    store.init({name: [table_path(folder, name)] for name in ["lake_docs", "league_matches", "sponsor_terms"]}, empty=("saves",))
    return store


def _plan_model(store: TableStore, lake: DataFrame, model: str, null_safe: bool) -> dict:
    """Find and validate the model's newest batch and build its merge
    lazily; nothing is written here."""
    newest = lk.latest_batch(lake.filter(F.col("model") == F.lit(model))).collect()
    if not newest:
        return {"model": model, "id_file": None, "good": None, "merged": None}
    id_file = newest[0]["id_file"]
    batch = lake.filter((F.col("model") == F.lit(model)) & (F.col("id_file") == F.lit(id_file)))
    docs = mg.parsed_batch(batch, model)
    if model == LEAGUE:
        status = mg.league_status_of(docs, null_safe)
        keys, values = MATCH_KEY, SCORES
    else:
        status = mg.terms_status_of(docs)
        keys, values = mg.TERMS_KEY, mg.TERMS_VALUES
    rows = docs.filter("ok").select("id_file", "timestamp_inserted", *keys, *values)
    checked = status.collect()
    good = bool(checked) and bool(checked[0]["good"])
    if checked and not good:
        c = checked[0]
        log.warning(
            "%s batch %s rejected: %d unparseable documents, %d NULL seasons, %d repeated keys",
            model, id_file, c["n_rejects"], c["null_seasons"], c["dup_keys"],
        )
    merged = None
    if good:  # only the seasons of the batch are read and written again
        seasons = [r["season"] for r in rows.select("season").distinct().collect()] if model == LEAGUE else None
        merged = mg.upsert(store.read(TARGETS[model], seasons), rows, keys, values, null_safe=null_safe).withColumn("_batch", F.lit(id_file))
    return {"model": model, "id_file": id_file, "good": good, "merged": merged}


def process_lake(store: TableStore, models: tuple[str, ...] = (LEAGUE, INVEST), null_safe: bool = False) -> DataFrame:
    """Curate the newest batch of each model against the store's current
    tables and commit all changed tables with one switch, or none when any
    batch is bad.

    Returns one row per model: model, id_file, outcome ('none', 'failed' or
    'merged'), rows_updated and rows_inserted.
    """
    lake = store.read("lake_docs")
    plans = [_plan_model(store, lake, m, null_safe) for m in models]
    failed = any(p["good"] is False for p in plans)
    if failed:
        log.warning("curation failed; neither curated table was changed")
    tallies: dict[str, tuple[int, int]] = {}
    if not failed:
        merged = {p["model"]: p["merged"] for p in plans if p["merged"] is not None}
        if merged:
            store.commit(
                replaced={TARGETS[m]: df for m, df in merged.items() if m != LEAGUE},
                seasons={TARGETS[m]: df for m, df in merged.items() if m == LEAGUE},
                note={"curated": {p["model"]: p["id_file"] for p in plans}},
            )
            for p in plans:
                if p["merged"] is None:
                    continue
                # rows written by earlier merges carry other batches' marks
                t = mg.merge_counts(store.read(TARGETS[p["model"]], extra=mg.MERGE_MARKS).filter(F.col("_batch") == p["id_file"])).collect()[0]
                tallies[p["model"]] = (int(t["rows_updated"]), int(t["rows_inserted"]))
    rows = []
    for p in plans:
        outcome = "none" if p["id_file"] is None else ("failed" if failed else "merged")
        upd, ins = tallies.get(p["model"], (0, 0)) if outcome == "merged" else (0, 0)
        rows.append((p["model"], p["id_file"], outcome, upd, ins))
    return store.spark.createDataFrame(rows, REPORT_SCHEMA)


def curated_matches(store: TableStore) -> DataFrame:
    return with_winner(store.read("league_matches"))


def preview(lake: DataFrame, stored: DataFrame) -> DataFrame:
    """Dry run of the newest LEAGUE batch against the stored matches: per
    parsed row, 'update' when a stored row with its key would change,
    'same' when stored rows with its key would not, else 'insert'; and
    ``batch_ok``.  Nothing is written."""
    batch = lk.newest_batch_rows(lake, LEAGUE)
    status = mg.league_batch_status(batch).select("id_file", F.col("good").alias("batch_ok"))
    rows = mg.league_rows(batch).join(status, "id_file").withColumn("_uid", F.monotonically_increasing_id())
    stored_keys = stored.filter(mg._all_not_null(MATCH_KEY)).select(*MATCH_KEY, *[F.col(c).alias("s_" + c) for c in SCORES], F.lit(1).alias("_hit"))
    j = rows.join(stored_keys, MATCH_KEY, "left")
    change = F.lit(False)
    for c in SCORES:
        change = change | (F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col("s_" + c)))
    per_row = j.groupBy("_uid", *MATCH_KEY, "batch_ok").agg(
        F.max("_hit").alias("hit"),
        F.max(F.when(F.col("_hit") == 1, change.cast("int"))).alias("chg"),
    )
    action = F.when(F.col("hit").isNull(), "insert").when(F.col("chg") == 1, "update").otherwise("same")
    return per_row.select(*MATCH_KEY, action.alias("action"), "batch_ok")


# ------------------------------------------------------------ jobs


def curate_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest LEAGUE batch into the match table and return the
    table after the run (unchanged when the batch is bad or missing)."""
    store = open_store(spark, folder)
    process_lake(store, (LEAGUE,))
    return curated_matches(store)


def curate_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest INVEST batch into the terms table."""
    store = open_store(spark, folder)
    process_lake(store, (INVEST,))
    return store.read("sponsor_terms")


def upsert_matches_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """As ``curate_matches`` with keys compared NULL-safely, so rerunning the
    curation on the same lake changes nothing."""
    store = open_store(spark, folder)
    process_lake(store, (LEAGUE,), null_safe=True)
    return curated_matches(store)


def process_lake_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the newest LEAGUE and INVEST batches together."""
    return process_lake(open_store(spark, folder))


def curation_preview(spark: SparkSession, folder: str) -> DataFrame:
    return preview(read_table(spark, folder, "lake_docs"), read_table(spark, folder, "league_matches"))
