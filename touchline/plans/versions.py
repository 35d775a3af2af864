"""Every version of each season's match table while lake batches arrive.

A batch that arrives, late or not, can add matches to a season and change scores.
Each season it alters gets a new version.  Versions are kept as changes: the rows a
batch added or altered, with the number of the version they belong to, so a landing
writes nothing for other seasons and any version can be read back.

One pass takes in any number of batches: running maxima over each match's
batches, in order of arrival, tell what the table held after every one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import recovery as rc
from touchline.operators.merge import materialised
from touchline.plans.store import TableStore
from touchline.schemas import LEAGUE, MATCH_KEY, SCORES
from touchline.session import fresh_folder
from touchline.sources.tables import read_table

TABLES = ["applied_batches", "match_changes", "match_sources", "season_versions"]
_SCORE = "struct<at: struct<timestamp_inserted: timestamp, id_file: string>, home: int, away: int>"
_STATE = f"_half {_SCORE}, _final {_SCORE}"


def _history(said: DataFrame, state: DataFrame) -> DataFrame:
    """For each match and arriving batch, the scores before and after it."""
    before = state.select(*MATCH_KEY, F.lit(0).alias("turn"), F.lit(None).cast("string").alias("id_file"), F.col("_half").alias("half"), F.col("_final").alias("final"))
    rows = before.unionByName(said.select(*MATCH_KEY, F.lit(1).alias("turn"), "id_file", rc.dated("half").alias("half"), rc.dated("final").alias("final")))
    order = Window.partitionBy(*MATCH_KEY).orderBy("turn", "id_file")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    now = rows.select(*MATCH_KEY, "turn", "id_file", *[F.max(c).over(upto).alias(c) for c in ("half", "final")])
    return now.select(
        "*",
        *[F.lag(c).over(order).alias(f"old_{c}") for c in ("half", "final")],
        (F.row_number().over(order) == 1).alias("added"),
        F.lead("turn").over(order).isNull().alias("last"),
    )


def _season_log(changes: DataFrame, times: DataFrame, log: DataFrame) -> DataFrame:
    """One row for each season and batch that changed it, numbered on from the log."""
    gained = F.col("final").isNotNull().cast("int") - F.col("old_final").isNotNull().cast("int")
    new = changes.groupBy("season", "id_file").agg(F.count_if("added").alias("rows_added"), F.count_if(~F.col("added")).alias("rows_changed"), F.sum(gained).alias("gained"))
    past = log.groupBy("season").agg(F.max(F.struct("version", "n_rows", "n_scored")).alias("past"), F.max(F.struct("timestamp_inserted", F.col("id_file").alias("batch"))).alias("past_newest"))
    rows = new.join(times.select("id_file", "timestamp_inserted"), "id_file").withColumn("batch", F.col("id_file")).join(past, "season", "left")
    order = Window.partitionBy("season").orderBy("id_file")
    upto, earlier = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.max(F.struct("timestamp_inserted", "batch")).over(earlier), F.col("past_newest"))
    return rows.select(
        "season",
        (F.row_number().over(order) + F.coalesce("past.version", F.lit(0))).cast("long").alias("version"),
        "id_file",
        F.coalesce(newest > F.struct("timestamp_inserted", "batch"), F.lit(False)).alias("late"),
        "rows_added",
        "rows_changed",
        (F.sum("rows_added").over(upto) + F.coalesce("past.n_rows", F.lit(0))).alias("n_rows"),
        (F.sum("gained").over(upto) + F.coalesce("past.n_scored", F.lit(0))).alias("n_scored"),
        "timestamp_inserted",
    )


def take_in(store: TableStore, lake: DataFrame) -> int:
    """Take in the LEAGUE batches of ``lake`` that the store hasn't seen, in order of
    their ids; returns how many.  All tables change with one switch."""
    league = lake.filter(F.col("model") == LEAGUE)
    batches = league.select("model", "id_file").distinct()
    pending = materialised(batches.join(store.read("applied_batches"), ["model", "id_file"], "left_anti"))
    n = pending.count()
    if not n:
        return 0
    said = materialised(rc.evidence(league.join(pending, ["model", "id_file"], "left_semi")))
    seasons = [r["season"] for r in said.select("season").distinct().collect()]
    history = materialised(_history(said, store.read("match_sources", seasons, extra=_STATE)))

    def scores(pair: str):
        return F.struct(f"{pair}.home", f"{pair}.away")

    same = scores("half").eqNullSafe(scores("old_half")) & scores("final").eqNullSafe(scores("old_final"))
    changes = history.filter((F.col("turn") == 1) & (F.col("added") | ~same))
    times = said.select("id_file", "timestamp_inserted").distinct()
    log = materialised(_season_log(changes, times, store.read("season_versions", seasons)))
    numbered = changes.join(log.select("season", "id_file", "version"), ["season", "id_file"])
    current = history.filter("last").select(*MATCH_KEY, F.col("half").alias("_half"), F.col("final").alias("_final"))
    store.commit(
        appended={
            "applied_batches": pending,
            "season_versions": log,
            "match_changes": numbered.select(*MATCH_KEY, *rc.score_columns("half", "final"), "version"),
        },
        seasons={"match_sources": current} if seasons else None,
    )
    return n


def season_at(store: TableStore, season: str, version: int) -> DataFrame:
    """The matches of a season as one of its versions held them."""
    rows = store.read("match_changes", [season]).filter(F.col("version") <= version)
    newest = rows.groupBy(*MATCH_KEY).agg(F.max(F.struct("version", *SCORES)).alias("row"))
    return newest.select(*MATCH_KEY, *[f"row.{c}" for c in SCORES])


def season_versions(spark: SparkSession, folder: str) -> DataFrame:
    """What each arriving batch of the lake changed, season by season."""
    store = TableStore(spark, fresh_folder(spark, "versions"))
    store.init_empty(TABLES)
    take_in(store, read_table(spark, folder, "lake_docs"))
    return store.read("season_versions").drop("timestamp_inserted")
