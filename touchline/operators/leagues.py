"""The separate leagues within a season, and positions without a task per season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.merge import materialised


def ranked(table: DataFrame, groups: list[str], level: Column, order: list[Column], name: str) -> DataFrame:
    """``table`` with positions 1, 2, ... within each group, by falling ``level`` (NULL
    last) and then by ``order``.

    Rows per level are counted first; running sums over these few counts tell how
    many rows stand above each level.  So only rows on the same level are ordered
    together, and a group of any size is spread over tasks.
    """
    leveled = table.withColumn("_level", level)
    counts = leveled.groupBy(*groups, "_level").agg(F.count("*").alias("_rows"))
    above = Window.partitionBy(*groups).orderBy(F.desc_nulls_last("_level")).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(c).alias(f"_of_{c}") for c in [*groups, "_level"]], F.coalesce(F.sum("_rows").over(above), F.lit(0)).alias("_above"))
    same = F.lit(True)
    for c in [*groups, "_level"]:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    among = F.row_number().over(Window.partitionBy(*groups, "_level").orderBy(*order))
    return leveled.join(starts, same).select(*table.columns, (F.col("_above") + among).alias(name))


def linked_teams(matches: DataFrame) -> DataFrame:
    """season, team and league of every team that a match names, the league being the
    least name among all teams that a chain of matches links to it.

    Each round hangs the larger names next to a team on the smallest one near it,
    then does the same for the smaller ones, so even long chains end after few
    rounds.  Rounds pass on one row for each team or pair, never whole leagues.
    """
    pairs = matches.select("season", F.greatest("home_team", "away_team").alias("a"), F.least("home_team", "away_team").alias("b"))
    named = pairs.filter("a is not null").select("season", F.explode(F.array("a", "b")).alias("team")).distinct()
    both_named = matches.filter("home_team is not null and away_team is not null")
    links = materialised(both_named.select("season", F.greatest("home_team", "away_team").alias("a"), F.least("home_team", "away_team").alias("b")).filter("a != b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("season", "a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        around = links.unionByName(links.select("season", F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("season", "a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = around.join(least, ["season", "a"]).filter("b > a").select("season", F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b").distinct()
        least = up.groupBy("season", "a").agg(F.min("b").alias("low"))
        down = up.join(least, ["season", "a"]).select("season", F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialised(down.unionByName(least.select("season", "a", F.col("low").alias("b"))).filter("a != b").distinct())
    roots = links.select("season", F.col("a").alias("team"), F.col("b").alias("league"))
    return named.join(roots, ["season", "team"], "left").withColumn("league", F.coalesce("league", "team"))


def season_leagues(matches: DataFrame, table: DataFrame) -> DataFrame:
    """The league table rows of ``table`` with their league within the season, its size
    and their position in it."""
    placed = table.select("season", "team", "total_points").join(linked_teams(matches), ["season", "team"])
    sizes = placed.groupBy("season", "league").agg(F.count("*").alias("n_teams"))
    out = ranked(placed, ["season", "league"], F.col("total_points"), [F.asc("team")], "league_rank").join(sizes, ["season", "league"])
    return out.select("season", "team", "league", "n_teams", "total_points", "league_rank")
