"""Season-level match analyses over the curated match table."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.cleaning import winner
from touchline.operators.standings import team_views
from touchline.schemas import MATCH_KEY, SCORES
from touchline.session import fresh_folder

NEVER = 2**31 - 1  # a day after all dates


def scored():
    """Rows with both full-time scores."""
    return F.col("final_score_home").isNotNull() & F.col("final_score_away").isNotNull()


def season_summary(matches: DataFrame) -> DataFrame:
    """Per season: rows, scored rows, distinct teams, goals, outcome shares
    and date range, in one scan and one shuffle.

    Each match is expanded into its two team views; match-level measures are
    taken from the home view only so every match counts once, while the
    distinct-team count sees both sides.
    """
    w = winner(F.col("final_score_home"), F.col("final_score_away"))
    base = matches.select(
        "season",
        "match_date",
        scored().alias("scored"),
        (F.col("final_score_home") + F.col("final_score_away")).alias("goals"),
        w.alias("winner"),
        F.inline(F.array(F.struct(F.lit(True).alias("first"), F.col("home_team").alias("team")), F.struct(F.lit(False).alias("first"), F.col("away_team").alias("team")))),
    )
    first = F.col("first")
    agg = base.groupBy("season").agg(
        F.count_if(first).alias("n_rows"),
        F.count_if(first & F.col("scored")).alias("n_scored"),
        F.count_distinct("team").alias("n_teams"),
        F.coalesce(F.sum(F.when(first & F.col("scored"), F.col("goals"))), F.lit(0)).cast("long").alias("goals"),
        F.count_if(first & (F.col("winner") == "HOME")).alias("n_home"),
        F.count_if(first & (F.col("winner") == "DRAW")).alias("n_draw"),
        F.count_if(first & (F.col("winner") == "AWAY")).alias("n_away"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )
    n = F.col("n_scored")

    def share(c):
        return F.when(n > 0, F.col(c) / n)

    return agg.select(
        "season",
        "n_rows",
        "n_scored",
        "n_teams",
        "goals",
        share("goals").alias("goals_per_match"),
        share("n_home").alias("home_share"),
        share("n_draw").alias("draw_share"),
        share("n_away").alias("away_share"),
        "first_date",
        "last_date",
    )


def scoreline_frequencies(matches: DataFrame) -> DataFrame:
    """How often each full-time scoreline occurs per season, and its share
    of the season's scored matches (a window over the small aggregate)."""
    counts = matches.filter(scored()).groupBy("season", "final_score_home", "final_score_away").agg(F.count(F.lit(1)).alias("n_matches"))
    total = F.sum("n_matches").over(Window.partitionBy("season"))
    return counts.withColumn("share", F.col("n_matches") / total)


def head_to_head(matches: DataFrame) -> DataFrame:
    """Every pair of teams' meetings in a season over both venues; the pair
    is ordered by name so both venues fall in one group."""
    rows = matches.filter(scored() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull() & (F.col("home_team") != F.col("away_team")))
    a_home = F.col("home_team") < F.col("away_team")
    ga = F.when(a_home, F.col("final_score_home")).otherwise(F.col("final_score_away"))
    gb = F.when(a_home, F.col("final_score_away")).otherwise(F.col("final_score_home"))
    pairs = rows.select(
        "season",
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        ga.alias("ga"),
        gb.alias("gb"),
    )
    return pairs.groupBy("season", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("ga") > F.col("gb")).alias("wins_a"),
        F.count_if(F.col("ga") < F.col("gb")).alias("wins_b"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("long").alias("goals_a"),
        F.sum("gb").cast("long").alias("goals_b"),
    )


def recent_form(matches: DataFrame, last_k: int = 5) -> DataFrame:
    """Each team's last ``last_k`` scored matches of every season as a W/D/L
    string (oldest first) and points.

    ``row_number`` + filter is planned as a group limit that runs before the
    shuffle, so at most ``last_k`` rows per team leave each map task however
    many matches a team has.
    """
    rows = matches.filter(scored() & F.col("match_date").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    order = [F.col(c) for c in ["match_date", "home_team", "away_team", "final_score_home", "final_score_away"]]
    views = rows.select(
        "season",
        F.struct(*order).alias("o"),
        F.inline(
            F.array(
                F.struct(F.col("home_team").alias("team"), winner(F.col("final_score_home"), F.col("final_score_away")).alias("w"), F.lit("HOME").alias("me")),
                F.struct(F.col("away_team").alias("team"), winner(F.col("final_score_home"), F.col("final_score_away")).alias("w"), F.lit("AWAY").alias("me")),
            )
        ),
    )
    letter = F.when(F.col("w") == "DRAW", "D").when(F.col("w") == F.col("me"), "W").otherwise("L")
    views = views.withColumn("letter", letter)
    w = Window.partitionBy("season", "team").orderBy(F.desc("o"))
    last = views.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= last_k)
    agg = last.groupBy("season", "team").agg(F.array_sort(F.collect_list(F.struct("o", "letter"))).alias("seq"))
    form = F.array_join(F.transform("seq", lambda x: x["letter"]), "")
    pts = F.aggregate("seq", F.lit(0), lambda acc, x: acc + F.when(x["letter"] == "W", 3).when(x["letter"] == "D", 1).otherwise(0))
    return agg.select(
        "season",
        "team",
        form.alias("form"),
        pts.cast("int").alias("form_points"),
        F.element_at("seq", -1)["o"]["match_date"].alias("last_date"),
    )


def pending_matches(matches: DataFrame, cutoff: dt.date) -> DataFrame:
    """Dated matches before ``cutoff`` still missing a full-time score."""
    d = F.lit(cutoff)
    rows = matches.filter(F.col("match_date").isNotNull() & (F.col("match_date") < d) & (F.col("final_score_home").isNull() | F.col("final_score_away").isNull()))
    return rows.select("season", "match_date", "home_team", "away_team", F.datediff(d, F.col("match_date")).alias("days_overdue"))


def null_key_duplicates(matches: DataFrame) -> DataFrame:
    """Rows with a NULL key part stored more than once (grouping treats NULL
    as equal to NULL)."""
    null_key = F.lit(False)
    for c in MATCH_KEY:
        null_key = null_key | F.col(c).isNull()
    cols = MATCH_KEY + SCORES
    g = matches.filter(null_key).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
    return g.filter(F.col("n_copies") > 1)


def _teams_above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``above``, how many of the rows before each one, within its season and
    partition, hold on its date.  Only their number on each date is kept in memory."""
    season, days, change = None, np.empty(0, "int64"), np.empty(0, "int64")
    for batch in batches:
        names = batch.column("season").to_pylist()
        since = batch.column("match_date").cast(pa.int32()).to_numpy().astype("int64")
        until = batch.column("until").cast(pa.int32()).fill_null(NEVER).to_numpy().astype("int64")
        above = np.empty(len(names), "int64")
        at = 0
        for name, run in itertools.groupby(names):
            stop = at + sum(1 for _ in run)
            if name != season:
                season, days, change = name, np.empty(0, "int64"), np.empty(0, "int64")
            known, days = days, np.union1d(days, np.concatenate([since[at:stop], until[at:stop]]))
            kept, change = change, np.zeros(len(days), "int64")
            change[np.searchsorted(days, known)] = kept
            first, last = np.searchsorted(days, since[at:stop]), np.searchsorted(days, until[at:stop])
            for i in range(0, stop - at, 256):
                a, b = first[i : i + 256], last[i : i + 256]
                holds = (a <= a[:, None]) & (b > a[:, None])
                above[at + i : at + i + len(a)] = np.cumsum(change)[a] + np.tril(holds, -1).sum(axis=1)
                change += np.bincount(a, minlength=len(days)) - np.bincount(b, minlength=len(days))
            at = stop
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above)], names=[*batch.schema.names, "above"])


def standings_by_date(matches: DataFrame) -> DataFrame:
    """Each team's cumulative points, games and goal difference after every
    date it played, with its league position on that date.

    A team's totals hold until it plays again.  The rows are sorted by season, points
    and team over all tasks.  A team's position on a date then follows from how many
    rows before its own hold on that date: those of the same task are counted there,
    and those of earlier tasks by their number for each task and date.
    """
    rows = matches.filter(scored() & F.col("match_date").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    pts = F.when(F.col("result") == "W", 3).when(F.col("result") == "D", 1).otherwise(0)
    views = team_views(rows).select("season", "team", "match_date", pts.alias("pts"), (F.col("goals_for") - F.col("goals_against")).alias("gd"))
    daily = views.repartition("season", "team").groupBy("season", "team", "match_date").agg(
        F.sum("pts").alias("d_points"),
        F.count(F.lit(1)).alias("d_played"),
        F.sum("gd").alias("d_gd"),
    )
    by_date = Window.partitionBy("season", "team").orderBy("match_date")
    run = by_date.rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.select(
        "season",
        "team",
        "match_date",
        F.sum("d_points").over(run).alias("points"),
        F.sum("d_played").over(run).alias("played"),
        F.sum("d_gd").over(run).alias("goal_difference"),
        F.lead("match_date").over(by_date).alias("until"),
    )
    order = ["season", F.desc("points"), "team"]
    parts = cum.repartitionByRange(*order).sortWithinPartitions(*order, "match_date").withColumn("part", F.spark_partition_id())
    path = fresh_folder(matches.sparkSession, "standings-by-date")
    schema = T.StructType([*parts.schema.fields, T.StructField("above", T.LongType())])
    parts.mapInArrow(_teams_above, schema).write.parquet(path)
    placed = matches.sparkSession.read.schema(schema).parquet(path)

    ends = F.array(F.struct(F.col("match_date").alias("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))
    changes = placed.select("season", "part", F.inline(ends)).filter("day is not null").groupBy("season", "part", "day").agg(F.sum("n").alias("n"))
    days = changes.select("season", "day").distinct()
    grid = changes.select("season", "part").distinct().join(days, "season").join(changes, ["season", "part", "day"], "left")
    holding = grid.withColumn("n", F.sum("n").over(Window.partitionBy("season", "part").orderBy("day")))
    earlier = F.sum("n").over(Window.partitionBy("season", "day").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = holding.select("season", "part", F.col("day").alias("match_date"), F.coalesce(earlier, F.lit(0)).alias("before"))
    # a row for each task and date of a season, however many teams there are
    out = placed.join(F.broadcast(before), ["season", "part", "match_date"])
    return out.select("season", "team", "match_date", "points", "played", "goal_difference", (F.col("before") + F.col("above") + 1).alias("position"))
