"""Sponsorship returns and the investment picks built on them.

Positions are computed among all teams of a season before the terms are
joined, so teams without terms still take up league positions.  The terms
table is a per-team dimension; the join is left to the optimizer, which
broadcasts it only while its measured size is under the broadcast threshold
and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.leagues import ranked

from touchline.functions.cleaning import season_start_year

PICK_COLUMNS = ["team", "season", "season_rank", "investment", "total_profit", "net_profit"]
TOP_RANK = 7


def _one_row_per_team(terms: DataFrame) -> DataFrame:
    """The terms of each named team; of a team listed several times the lowest
    investment counts, then the lowest profit, NULL last."""
    order = F.struct(F.col("investment").isNull(), "investment", F.col("profit").isNull(), "profit")
    first = terms.filter(F.col("team").isNotNull()).groupBy("team").agg(F.min(order).alias("first"))
    return first.select("team", "first.investment", "first.profit")


PROFIT_LEVEL = 10_000  # profits within this span are ordered together


def investment_returns(positions: DataFrame, terms: DataFrame) -> DataFrame:
    """Per season and sponsored team: position, goals, gross and net profit
    and ``rn``, the profit position among the season's sponsored teams (NULL
    net profit first, then team name)."""
    placed = positions.select(
        "season",
        "team",
        "season_rank",
        F.col("goals_favor").cast("long").alias("total_score"),
    )
    joined = placed.join(_one_row_per_team(terms), "team")
    total_profit = (F.col("total_score").cast("decimal(20,0)") * F.col("profit")).cast("decimal(38,2)")
    with_profit = joined.select(
        "team",
        "season",
        "season_rank",
        "total_score",
        "investment",
        "profit",
        total_profit.alias("total_profit"),
    ).withColumn("net_profit", (F.col("total_profit") - F.col("investment")).cast("decimal(38,2)"))
    # NULL profits come first, so they stand on a level above all others
    level = F.coalesce(F.floor(F.col("net_profit") / PROFIT_LEVEL), F.lit((1 << 63) - 1))
    out = ranked(with_profit, ["season"], level, [F.desc_nulls_first("net_profit"), F.asc("team")], "rn")
    return out.select("rn", "team", "season", "season_rank", "total_score", "investment", "profit", "total_profit", "net_profit")


def _first_per_season(df: DataFrame, *order: Column) -> DataFrame:
    # row_number + filter is planned as a per-partition group limit before the
    # shuffle, so each season ships at most one candidate per map task.
    w = Window.partitionBy("season").orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def best_investment(returns: DataFrame, max_rank: int = TOP_RANK) -> DataFrame:
    """The pick as the analysis query makes it: the season's most profitable
    sponsored team (``rn = 1``), kept only if it finished in the top
    ``max_rank``; no runner-up is promoted."""
    eligible = returns.filter((F.col("season_rank") <= max_rank) & (F.col("rn") == 1))
    picked = _first_per_season(eligible, F.asc_nulls_last("investment"), F.desc_nulls_first("net_profit"), F.asc("team"))
    return picked.select(*PICK_COLUMNS).orderBy("season", "season_rank")


def best_investment_eligible(returns: DataFrame, max_rank: int = TOP_RANK) -> DataFrame:
    """The pick as the analysis describes it: among the top ``max_rank``,
    the highest net profit (NULL last, then team name)."""
    eligible = returns.filter(F.col("season_rank") <= max_rank)
    return _first_per_season(eligible, F.desc_nulls_last("net_profit"), F.asc("team")).select(*PICK_COLUMNS)


def cheapest_top7(returns: DataFrame, max_rank: int = TOP_RANK) -> DataFrame:
    """Among the top ``max_rank``, the cheapest sponsorship, then the highest
    net profit (NULL first), then team name."""
    eligible = returns.filter(F.col("season_rank") <= max_rank)
    picked = _first_per_season(eligible, F.asc_nulls_last("investment"), F.desc_nulls_first("net_profit"), F.asc("team"))
    return picked.select(*PICK_COLUMNS)


def pick_method_gap(coded: DataFrame, described: DataFrame) -> DataFrame:
    """Seasons side by side: the coded pick and the described pick."""
    d = described.select("season", F.col("team").alias("described_team"))
    c = coded.select("season", F.col("team").alias("coded_team"))
    out = d.join(c, "season", "left")
    differs = F.col("coded_team").isNull() | (F.col("coded_team") != F.col("described_team"))
    return out.select("season", "coded_team", "described_team", differs.alias("differs"))


def team_summary(picks: DataFrame, returns: DataFrame, last_n: int = 5) -> DataFrame:
    """Per picked team over the ``last_n`` greatest season names among the
    returns: times picked, titles, peak and mean net profit."""
    # The season list is a top-N report over distinct seasons: bounded by N.
    recent = returns.select("season").distinct().orderBy(F.desc("season")).limit(last_n)
    in_window = picks.join(recent, "season", "left_semi")
    return in_window.groupBy("team").agg(
        F.count(F.lit(1)).alias("times_picked"),
        F.count_if(F.col("season_rank") == 1).alias("titles"),
        F.max("net_profit").alias("peak_net_profit"),
        F.avg(F.col("net_profit").cast("double")).alias("mean_net_profit"),
    )


def rank_streaks(returns: DataFrame, max_rank: int = 4) -> DataFrame:
    """Runs of consecutive season years in which a sponsored team finished
    in the top ``max_rank`` (gaps and islands: year minus dense rank is
    constant along a run)."""
    rows = returns.filter(F.col("season_rank") <= max_rank).withColumn("year", season_start_year(F.col("season")))
    rows = rows.filter(F.col("year").isNotNull())
    w = Window.partitionBy("team").orderBy("year")
    grouped = rows.withColumn("island", F.col("year") - F.dense_rank().over(w))
    return grouped.groupBy("team", "island").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("year").alias("seasons"),
        F.avg(F.col("net_profit").cast("double")).alias("mean_net_profit"),
    ).drop("island")


def break_even_goals(returns: DataFrame) -> DataFrame:
    """Goals needed for the sponsorship to pay for itself, and the surplus.

    ``goals_needed`` is the least whole g >= 0 with g x profit >= investment,
    computed in whole cents with integer arithmetic so no rounding can move
    it across a boundary.
    """
    rows = returns.filter((F.col("profit") > 0) & F.col("investment").isNotNull())
    cents = rows.select(
        "season",
        "team",
        "total_score",
        (F.col("investment") * 100).cast("decimal(38,0)").alias("inv_c"),
        (F.col("profit") * 100).cast("decimal(38,0)").alias("prof_c"),
    )
    needed = F.expr("CASE WHEN inv_c <= 0 THEN 0 ELSE CAST((inv_c + prof_c - 1) div prof_c AS BIGINT) END")
    out = cents.withColumn("goals_needed", needed)
    surplus = F.col("total_score") - F.col("goals_needed")
    return out.select(
        "season",
        "team",
        "total_score",
        "goals_needed",
        surplus.alias("surplus_goals"),
        (surplus >= 0).alias("covered"),
    )


def sponsor_backtest(returns: DataFrame, picks: DataFrame) -> DataFrame:
    """What came of sponsoring each season's team that was the pick of the season
    before, beside the best choice in hindsight."""
    best = returns.groupBy("season").agg(F.max("net_profit").alias("best_profit"))
    turns = best.withColumn("before", F.lag("season").over(Window.orderBy("season")))  # one row per season
    advised = picks.select(F.col("season").alias("before"), "team", F.col("net_profit").alias("expected_profit"))
    outcome = returns.select("season", "team", "season_rank", F.col("net_profit").alias("actual_profit"))
    out = turns.join(advised, "before").join(outcome, ["season", "team"], "left")
    shortfall = (F.col("best_profit") - F.col("actual_profit")).cast("decimal(38,2)").alias("shortfall")
    return out.select("season", "team", "expected_profit", "season_rank", "actual_profit", "best_profit", shortfall)
