"""Goals valued at the sponsorship terms in force on the day they were scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import lake as lk
from touchline.operators.recovery import rebuilt_matches
from touchline.schemas import INVEST

AMOUNT = "decimal(38,2)"


def _utc_day(time: Column) -> Column:
    """The UTC date of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def daily_terms(lake: DataFrame) -> DataFrame:
    """The profit per goal that each team had at the end of each UTC day on which a
    batch set it.  A batch sets it if it names the team once, with a profit."""
    named = lk.parse_terms(lake).filter("team is not null").groupBy("id_file", "team").agg(F.count("*").alias("n"), F.max("profit").alias("profit"))
    times = lk.batch_sizes(lake.filter(F.col("model") == INVEST)).select("id_file", "timestamp_inserted")
    sets = named.filter("n = 1 and profit is not null").join(times, "id_file")
    last = F.max_by("profit", lk.batch_order()).alias("profit")
    return sets.groupBy("team", _utc_day(F.col("timestamp_inserted")).alias("day")).agg(last)


def dated_earnings(lake: DataFrame) -> DataFrame:
    """Per season and team, what its goals earned at the terms of the day before each
    match, and what they would earn at the newest terms.

    Goals and terms are both summed up by day first.  The window over a team then
    holds a few rows for each day of the calendar, however large the lake is.
    """
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("final_score_home").alias("goals")),
        F.struct(F.col("away_team").alias("team"), F.col("final_score_away").alias("goals")),
    )
    scored = rebuilt_matches(lake).filter("final_score_home is not null and final_score_away is not null")
    goals = scored.select("season", F.col("match_date").alias("day"), F.inline(sides)).groupBy("season", "team", "day").agg(F.sum("goals").alias("goals"))
    both = goals.unionByName(daily_terms(lake), allowMissingColumns=True)
    # On a day with both, the match comes first: new terms hold from the next day on.
    by_day = Window.partitionBy("team").orderBy("day", F.col("goals").isNull())
    before = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ever = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    priced = both.select(
        "season", "team", "goals", F.last("profit", ignorenulls=True).over(before).alias("price"), F.last("profit", ignorenulls=True).over(ever).alias("newest")
    ).filter("goals is not null")
    known = F.col("price").isNotNull()

    def worth(price: str) -> Column:
        return F.sum(F.when(known, F.col("goals").cast("decimal(19,0)") * F.col(price))).cast(AMOUNT)

    out = priced.groupBy("season", "team").agg(
        F.sum(F.when(known, F.col("goals"))).alias("goals"),
        F.coalesce(F.sum(F.when(~known, F.col("goals"))), F.lit(0)).alias("unpriced_goals"),
        worth("price").alias("earned"),
        worth("newest").alias("earned_at_newest"),
    )
    return out.filter("goals is not null")
