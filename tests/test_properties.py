"""Properties of the league table over generated leagues (made-up teams)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.operators import standings as sd
from touchline.schemas import MATCHES

TEAMS = ["Alba", "Bruma", "Cumbre", "Duna", None]
score = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
match = st.tuples(
    st.sampled_from(["2020-21", "2021-22"]),
    st.one_of(st.none(), st.dates(min_value=dt.date(2020, 8, 1), max_value=dt.date(2022, 5, 1))),
    st.sampled_from(TEAMS),
    st.sampled_from(TEAMS),
    score,
    score,
    score,
    score,
)
leagues = st.lists(match, min_size=1, max_size=40)
SETTINGS = dict(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sorted(rows):
    return sorted(repr(tuple(r)) for r in rows)


def _two_sided(matches):
    """The table the long way: home and away aggregated apart and joined."""
    m = sd.with_winner(matches)
    pts_h = F.when(F.col("winner") == "HOME", 3).when(F.col("winner") == "DRAW", 1).otherwise(0)
    pts_a = F.when(F.col("winner") == "AWAY", 3).when(F.col("winner") == "DRAW", 1).otherwise(0)
    home = m.filter(F.col("home_team").isNotNull()).groupBy("season", F.col("home_team").alias("team")).agg(
        F.sum(pts_h).alias("p1"), F.count("match_date").alias("g1"), F.sum("final_score_home").alias("gf1"), F.sum("final_score_away").alias("ga1"),
        F.count_if(F.col("winner") == "HOME").alias("w1"), F.count_if(F.col("winner") == "DRAW").alias("d1"), F.count_if(F.col("winner") == "AWAY").alias("l1"),
    )
    away = m.filter(F.col("away_team").isNotNull()).groupBy("season", F.col("away_team").alias("team")).agg(
        F.sum(pts_a).alias("p2"), F.count("match_date").alias("g2"), F.sum("final_score_away").alias("gf2"), F.sum("final_score_home").alias("ga2"),
        F.count_if(F.col("winner") == "AWAY").alias("w2"), F.count_if(F.col("winner") == "DRAW").alias("d2"), F.count_if(F.col("winner") == "HOME").alias("l2"),
    )
    j = home.join(away, ["season", "team"])
    return j.select(
        "season", "team", (F.col("p1") + F.col("p2")).cast("int"), (F.col("g1") + F.col("g2")).cast("int"),
        (F.col("ga1") + F.col("ga2")).cast("int"), (F.col("d1") + F.col("d2")).cast("int"), (F.col("w1") + F.col("w2")).cast("int"),
        (F.col("l1") + F.col("l2")).cast("int"), (F.col("gf1") + F.col("gf2")).cast("int"),
    )


@settings(**SETTINGS)
@given(leagues)
def test_single_scan_table_equals_two_sided_join(spark, rows):
    matches = spark.createDataFrame(rows, MATCHES)
    table = sd.standings(matches).drop("win_ratio")
    assert _sorted(table.collect()) == _sorted(_two_sided(matches).collect())


@settings(**SETTINGS)
@given(leagues)
def test_table_ignores_row_order_and_partitioning(spark, rows):
    a = sd.standings(spark.createDataFrame(rows, MATCHES))
    b = sd.standings(spark.createDataFrame(list(reversed(rows)), MATCHES).repartition(3))
    assert _sorted(a.collect()) == _sorted(b.collect())


@settings(**SETTINGS)
@given(leagues)
def test_points_are_three_per_win_and_one_per_draw(spark, rows):
    for r in sd.standings(spark.createDataFrame(rows, MATCHES)).collect():
        assert r.total_points == 3 * r.wins + r.draws
    positions = sd.league_positions(sd.standings(spark.createDataFrame(rows, MATCHES))).collect()
    by_season = {}
    for r in positions:
        by_season.setdefault(r.season, []).append(r.season_rank)
    for ranks in by_season.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
