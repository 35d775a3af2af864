"""The lake's history: full replays, point-in-time tables, corrections,
reschedules and drift between the curated table and a replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import merge as mg
from touchline.operators.lake import batch_sizes
from touchline.operators.standings import with_winner
from touchline.schemas import INVEST, LEAGUE, MATCH_KEY, SCORES


def replay_matches(lake: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """The match table a replay of every LEAGUE batch (optionally only those
    loaded at or before ``until``) leaves behind, with winner."""
    return with_winner(mg.replay_league(loaded_by(lake, until)).select(*MATCH_KEY, *SCORES))


def loaded_by(lake: DataFrame, until: dt.datetime | None) -> DataFrame:
    """The rows of whole batches whose load time, the greatest of their rows, is at
    or before ``until``."""
    if until is None:
        return lake
    late = lake.filter(F.col("timestamp_inserted") > F.lit(until)).select("model", "id_file").distinct()
    return lake.join(late, ["model", "id_file"], "left_anti")


def replay_terms(lake: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    return mg.replay_terms(loaded_by(lake, until)).select(*mg.TERMS_KEY, *mg.TERMS_VALUES)


def curated_drift(curated_with_winner: DataFrame, replayed: DataFrame) -> DataFrame:
    """Rows present a different number of times in the curated table and in
    a replay (multisets of whole rows, NULL equal to NULL), in one shuffle."""
    cols = MATCH_KEY + SCORES + ["winner"]
    both = curated_with_winner.select(*cols, F.lit(1).alias("_src")).unionByName(replayed.select(*cols, F.lit(2).alias("_src")))
    g = both.groupBy(*cols).agg(
        F.count_if(F.col("_src") == 1).alias("n_curated"),
        F.count_if(F.col("_src") == 2).alias("n_replayed"),
    )
    return g.filter(F.col("n_curated") != F.col("n_replayed"))


def _with_batch_times(per_batch: DataFrame, lake: DataFrame, model: str) -> DataFrame:
    """Add each batch's load time: the greatest of all its rows, also of those
    that don't parse.  Joined after rows are reduced, so no document moves."""
    times = batch_sizes(lake.filter(F.col("model") == F.lit(model))).select("id_file", "timestamp_inserted")
    return per_batch.join(times, "id_file")


def score_corrections(lake: DataFrame) -> DataFrame:
    """Full-time scores that a later batch changed, with old and new values.

    Per batch, the fully non-NULL keys held by exactly one parsed document
    with both final scores are compared with the previous batch (in load
    order) that held the key.
    """
    rows = mg.league_rows(lake).filter(mg._all_not_null(MATCH_KEY))
    scored = F.col("final_score_home").isNotNull() & F.col("final_score_away").isNotNull()
    rows = rows.filter(scored)
    counts = rows.groupBy("id_file", *MATCH_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("final_score_home").alias("new_home"),
        F.first("final_score_away").alias("new_away"),
    )
    single = _with_batch_times(counts.filter(F.col("_n") == 1), lake, LEAGUE)
    w = Window.partitionBy(*MATCH_KEY).orderBy("timestamp_inserted", "id_file")
    prev = single.select(
        *MATCH_KEY,
        "id_file",
        "timestamp_inserted",
        F.lag("new_home").over(w).alias("old_home"),
        F.lag("new_away").over(w).alias("old_away"),
        F.lag("id_file").over(w).alias("_prev"),
        "new_home",
        "new_away",
    )
    changed = F.col("_prev").isNotNull() & ((F.col("old_home") != F.col("new_home")) | (F.col("old_away") != F.col("new_away")))
    return prev.filter(changed).select(*MATCH_KEY, "id_file", "timestamp_inserted", "old_home", "old_away", "new_home", "new_away")


def terms_changes(lake: DataFrame) -> DataFrame:
    """Changes of each team's amounts between consecutive INVEST batches that
    hold the team exactly once."""
    rows = mg.terms_rows(lake).filter(F.col("team").isNotNull())
    counts = rows.groupBy("id_file", "team").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("profit").alias("new_profit"),
        F.first("investment").alias("new_investment"),
    )
    single = _with_batch_times(counts.filter(F.col("_n") == 1), lake, INVEST)
    w = Window.partitionBy("team").orderBy("timestamp_inserted", "id_file")
    prev = single.select(
        "team",
        "id_file",
        "timestamp_inserted",
        F.lag("new_profit").over(w).alias("old_profit"),
        F.lag("new_investment").over(w).alias("old_investment"),
        F.lag("id_file").over(w).alias("_prev"),
        "new_profit",
        "new_investment",
    )
    same = F.col("old_profit").eqNullSafe(F.col("new_profit")) & F.col("old_investment").eqNullSafe(F.col("new_investment"))
    return prev.filter(F.col("_prev").isNotNull() & ~same).select(
        "team", "id_file", "timestamp_inserted", "old_profit", "new_profit", "old_investment", "new_investment"
    )


def rescheduled_matches(lake: DataFrame) -> DataFrame:
    """Fixtures seen on more than one date across all batches, with the date
    the newest batch carrying the fixture gives.  Dates are reduced per batch
    first, so each fixture's group holds one row per batch."""
    fixture = ["season", "home_team", "away_team"]
    rows = mg.league_rows(lake).filter(mg._all_not_null(MATCH_KEY))
    per_batch = rows.groupBy(*fixture, "id_file").agg(
        F.collect_set("match_date").alias("dates"),
        F.max("match_date").alias("batch_last"),
    )
    per_fixture = _with_batch_times(per_batch, lake, LEAGUE).groupBy(*fixture).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("dates"),
        F.max_by("batch_last", F.struct("timestamp_inserted", "id_file")).alias("last_date"),
    )
    return per_fixture.filter(F.size("dates") > 1)
