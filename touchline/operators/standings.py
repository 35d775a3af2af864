"""League tables.

A match counts once for its home team and once for its away team.  Rather
than aggregating the match table twice and joining the two sides (two scans
and a join), every match is turned into its two team views with ``inline``
and aggregated once per (season, team), keeping per-side sums where a side's
total must stay NULL on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.cleaning import winner
from touchline.operators.leagues import ranked
from touchline.schemas import STANDINGS_COLUMNS

POINTS = {"win": 3, "draw": 1, "loss": 0}


def with_winner(matches: DataFrame) -> DataFrame:
    """Every stored row plus its outcome from the full-time score."""
    return matches.withColumn("winner", winner(F.col("final_score_home"), F.col("final_score_away")))


def team_views(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per side, from that team's point of view.

    Columns: season, team, side ('home'/'away'), match_date, result
    ('W'/'D'/'L', NULL when unscored), goals_for, goals_against and the
    opponent.  A NULL team is kept here; callers drop it where it counts for
    nobody.
    """
    w = winner(F.col("final_score_home"), F.col("final_score_away"))
    home_result = F.when(w == "HOME", "W").when(w == "DRAW", "D").when(w == "AWAY", "L")
    away_result = F.when(w == "AWAY", "W").when(w == "DRAW", "D").when(w == "HOME", "L")
    home = F.struct(
        F.col("home_team").alias("team"),
        F.lit("home").alias("side"),
        home_result.alias("result"),
        F.col("final_score_home").alias("goals_for"),
        F.col("final_score_away").alias("goals_against"),
        F.col("away_team").alias("opponent"),
    )
    away = F.struct(
        F.col("away_team").alias("team"),
        F.lit("away").alias("side"),
        away_result.alias("result"),
        F.col("final_score_away").alias("goals_for"),
        F.col("final_score_home").alias("goals_against"),
        F.col("home_team").alias("opponent"),
    )
    return matches.select("season", "match_date", F.inline(F.array(home, away)))


def _points(result: Column, points: dict = POINTS) -> Column:
    return F.when(result == "W", points["win"]).when(result == "D", points["draw"]).otherwise(points["loss"])


def side_records(matches: DataFrame, points: dict = POINTS) -> DataFrame:
    """Per season, team and side where the team appears: points, wins,
    draws, losses, dated games and goal sums (NULL if all are NULL)."""
    views = team_views(matches).filter(F.col("team").isNotNull())
    return views.groupBy("season", "team", "side").agg(
        F.sum(_points(F.col("result"), points)).alias("points"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.count("match_date").alias("games"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )


def win_ratio(wins: str, games: str) -> Column:
    """100 x wins / games rounded half up to 2 places, computed exactly in
    integer arithmetic (23 wins in 160 games give 14.38); NULL without games."""
    w, g = f"CAST(`{wins}` AS BIGINT)", f"CAST(`{games}` AS BIGINT)"
    hundredths = F.expr(f"CASE WHEN {g} > 0 THEN (20000 * {w} + {g}) div (2 * {g}) END")
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def standings(matches: DataFrame, points: dict = POINTS) -> DataFrame:
    """The league table of every season.

    One row per season and team seen at least once on each side.  Goal totals
    are the home sum plus the away sum, so a side with only NULL scores makes
    the total NULL; points, results and games add up normally.
    """
    views = team_views(matches).filter(F.col("team").isNotNull())
    is_home = F.col("side") == "home"
    is_away = F.col("side") == "away"
    agg = views.groupBy("season", "team").agg(
        F.count_if(is_home).alias("n_home"),
        F.count_if(is_away).alias("n_away"),
        F.sum(_points(F.col("result"), points)).alias("total_points"),
        F.count("match_date").alias("games_played"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.sum(F.when(is_home, F.col("goals_for"))).alias("gf_home"),
        F.sum(F.when(is_away, F.col("goals_for"))).alias("gf_away"),
        F.sum(F.when(is_home, F.col("goals_against"))).alias("ga_home"),
        F.sum(F.when(is_away, F.col("goals_against"))).alias("ga_away"),
    )
    both = agg.filter((F.col("n_home") > 0) & (F.col("n_away") > 0))
    return both.select(
        "season",
        "team",
        F.col("total_points").cast("int").alias("total_points"),
        F.col("games_played").cast("int").alias("games_played"),
        (F.col("ga_home") + F.col("ga_away")).cast("int").alias("goals_against"),
        F.col("draws").cast("int").alias("draws"),
        F.col("wins").cast("int").alias("wins"),
        F.col("losses").cast("int").alias("losses"),
        (F.col("gf_home") + F.col("gf_away")).cast("int").alias("goals_favor"),
        win_ratio("wins", "games_played").alias("win_ratio"),
    )


def filter_season(table: DataFrame, season: str) -> DataFrame:
    """Rows of the season a user typed: surrounding white space is removed,
    a blank name is an error, and the name is compared as a bound value."""
    wanted = (season or "").strip()
    if not wanted:
        raise ValueError("no season was given")
    return table.filter(F.col("season") == F.lit(wanted))


def season_table(matches: DataFrame, season: str) -> DataFrame:
    """One season's league table.  The season filter is applied to the
    matches before aggregation so only that season is scanned and shuffled."""
    wanted = (season or "").strip()
    if not wanted:
        raise ValueError("no season was given")
    return standings(matches.filter(F.col("season") == F.lit(wanted)))


def league_positions(table: DataFrame) -> DataFrame:
    """Standings plus ``season_rank``: position by points, then team name in
    binary order; 1..n per season without gaps or ties."""
    return ranked(table, ["season"], F.col("total_points"), [F.asc("team")], "season_rank")


def head_to_head_positions(matches: DataFrame, positions: DataFrame) -> DataFrame:
    """League positions with teams level on points separated by the points, then
    the goal difference, of the scored matches among all teams level with them,
    next to the points-and-name position."""
    side = {s: positions.select(F.col("season").alias(f"{s}_season"), F.col("team").alias(f"{s}_name"), F.col("total_points").alias(f"{s}_points")) for s in ("home", "away")}
    margin = F.col("final_score_home") - F.col("final_score_away")
    games = matches.filter(F.col("home_team") != F.col("away_team")).select("season", "home_team", "away_team", margin.alias("margin")).filter("margin is not null")
    # season names compare NULL-safely, as they group in the league tables
    for s, named in side.items():
        games = games.join(named, F.col("season").eqNullSafe(F.col(f"{s}_season")) & (F.col(f"{s}_team") == F.col(f"{s}_name")))
    level = games.filter("home_points = away_points")
    sides = level.select(F.col("season").alias("_season"), F.inline(F.array(F.struct(F.col("home_team").alias("_team"), "margin"), F.struct(F.col("away_team").alias("_team"), (-F.col("margin")).alias("margin")))))
    tally = sides.groupBy("_season", "_team").agg(
        F.sum(F.when(F.col("margin") > 0, 3).when(F.col("margin") == 0, 1).otherwise(0)).alias("h2h_points"),
        F.sum("margin").alias("h2h_goal_difference"),
    )
    joined = positions.join(tally, F.col("season").eqNullSafe(F.col("_season")) & (F.col("team") == F.col("_team")), "left")
    counted = joined.select("season", "team", "total_points", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("h2h_points", "h2h_goal_difference")], "season_rank")
    placed = ranked(counted, ["season"], F.col("total_points"), [F.desc("h2h_points"), F.desc("h2h_goal_difference"), F.asc("team")], "position")
    return placed.select("season", "team", "total_points", "h2h_points", "h2h_goal_difference", "position", "season_rank")


def home_away_split(matches: DataFrame, points: dict = POINTS) -> DataFrame:
    """Each team's season record split into its home and away parts."""
    rec = side_records(matches, points)
    return rec.select(
        "season",
        "team",
        "side",
        F.col("points").cast("long"),
        "wins",
        "draws",
        "losses",
        "games",
        F.col("goals_for").cast("long"),
        F.col("goals_against").cast("long"),
    )


def season_champions(positions: DataFrame) -> DataFrame:
    """Champion and runner-up of each season with the points margin."""
    top = positions.filter(F.col("season_rank") <= 2)
    agg = top.groupBy("season").agg(
        F.max(F.when(F.col("season_rank") == 1, F.col("team"))).alias("champion"),
        F.max(F.when(F.col("season_rank") == 1, F.col("total_points"))).alias("champion_points"),
        F.max(F.when(F.col("season_rank") == 2, F.col("team"))).alias("runner_up"),
        F.max(F.when(F.col("season_rank") == 2, F.col("total_points"))).alias("runner_up_points"),
    )
    margin = F.col("champion_points") - F.col("runner_up_points")
    return agg.select(
        "season",
        "champion",
        F.col("champion_points").cast("int"),
        "runner_up",
        F.col("runner_up_points").cast("int"),
        margin.cast("int").alias("margin"),
        (margin == 0).alias("tied"),
    )


def all_time_table(positions: DataFrame) -> DataFrame:
    """Every team's record over all seasons (the same name in different
    leagues counts as one team)."""
    sums = ["total_points", "games_played", "wins", "draws", "losses", "goals_favor", "goals_against"]
    return positions.groupBy("team").agg(
        F.count(F.lit(1)).alias("seasons"),
        *[F.sum(c).cast("long").alias(c) for c in sums],
        F.count_if(F.col("season_rank") == 1).alias("titles"),
        F.min("season_rank").alias("best_rank"),
    )


def points_ties(table: DataFrame) -> DataFrame:
    """Groups of two or more teams level on points in a season.  A group is
    bounded by the number of teams in one season's table."""
    g = table.groupBy("season", "total_points").agg(
        F.array_sort(F.collect_list("team")).alias("teams"),
        F.count(F.lit(1)).alias("n_teams"),
    )
    return g.filter(F.col("n_teams") >= 2)


def standings_anomalies(table: DataFrame) -> DataFrame:
    """League-table rows whose figures disagree because of undated, unscored
    or unnamed matches."""
    checks = [
        ("record_mismatch", (F.col("wins") + F.col("draws") + F.col("losses")) != F.col("games_played")),
        ("ratio_over_100", F.col("win_ratio") > 100),
        ("no_games", F.col("games_played") == 0),
        ("goals_null", F.col("goals_favor").isNull() | F.col("goals_against").isNull()),
    ]
    flags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    out = table.select("season", "team", flags.alias("anomalies"), "wins", "draws", "losses", "games_played", "win_ratio")
    return out.filter(F.size("anomalies") > 0)


__all__ = [
    "with_winner",
    "team_views",
    "side_records",
    "standings",
    "season_table",
    "filter_season",
    "league_positions",
    "home_away_split",
    "season_champions",
    "all_time_table",
    "points_ties",
    "standings_anomalies",
    "STANDINGS_COLUMNS",
]


def goal_difference_table(positions: DataFrame) -> DataFrame:
    """Positions under the usual tie-break - points, then goal difference,
    then goals scored (NULL last), then name - next to the points-and-name
    positions the picks use, flagging teams whose position moves."""
    gd = F.col("goals_favor") - F.col("goals_against")
    level = [F.desc_nulls_last("goal_difference"), F.desc_nulls_last("goals_favor"), F.asc("team")]
    out = ranked(positions.withColumn("goal_difference", gd), ["season"], F.col("total_points"), level, "position")
    return out.select(
        "season",
        "team",
        "total_points",
        F.col("goal_difference").cast("int").alias("goal_difference"),
        "goals_favor",
        "position",
        F.col("season_rank").alias("name_position"),
        (F.col("position") != F.col("season_rank")).alias("moved"),
    )
