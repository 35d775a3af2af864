"""Leagues within a season, positions, forecasts and sponsorship reports, with
answers worked out by hand or by plain Python."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from touchline.operators import investment as inv
from touchline.operators import leagues as lg
from touchline.operators import standings as st
from touchline.schemas import MATCHES, TERMS

DAY = dt.date(2020, 9, 1)


def games(*rows, season="2020-21"):
    return [(season, DAY, home, away, None, None, h, a) for home, away, h, a in rows]


def test_positions_equal_a_plain_sort(spark):
    draw = random.Random(6)
    rows = [(g, f"t{i:03}", draw.choice([None, *range(8)]), draw.randint(0, 3)) for g in ("x", "y", None) for i in range(120)]
    table = spark.createDataFrame(rows, "season string, team string, points int, goals int").repartition(5)
    found = lg.ranked(table, ["season"], F.col("points"), [F.desc("goals"), F.asc("team")], "place")
    want = []
    for g in ("x", "y", None):
        own = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2] is None, -(r[2] or 0), -r[3], r[1]))
        want += [(*r, i) for i, r in enumerate(own, 1)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_leagues_are_chains_of_matches(spark):
    names = [f"n{i:03}" for i in range(200)]
    random.Random(1).shuffle(names)
    chain = [(a, b, None, None) for a, b in zip(names, names[1:])]  # unscored, and one long chain
    rows = games(*chain, ("A", "B", 1, 0), ("B", "A", 1, 1), ("C", None, 1, 0), (None, "C", 2, 0), ("D", "D", 1, 1)) + games(("A", names[0], 1, 0), season="2021-22")
    found = {(r["season"], r["team"]): r["league"] for r in lg.linked_teams(spark.createDataFrame(rows, MATCHES)).collect()}
    assert {found["2020-21", n] for n in names} == {"n000"}
    assert [found["2020-21", t] for t in "ABCD"] == ["A", "A", "C", "D"]
    assert found["2021-22", names[0]] == "A" and len(found) == 206


def test_each_league_has_its_own_positions(spark):
    matches = spark.createDataFrame(games(("A", "B", 1, 0), ("B", "A", 1, 1), ("Y", "X", 2, 0), ("X", "Y", 0, 1)), MATCHES)
    found = lg.season_leagues(matches, st.standings(matches)).orderBy("team").collect()
    assert [tuple(r)[1:] for r in found] == [("A", "A", 2, 4, 1), ("B", "A", 2, 1, 2), ("X", "X", 2, 0, 2), ("Y", "X", 2, 6, 1)]


# Returns of three seasons: season, team, position, goals, investment, profit a goal.
RETURNS = [
    ("2018-19", "A", 1, 50, 100, 4), ("2018-19", "B", 9, 60, 100, 5), ("2018-19", "C", 3, 40, 20, 1),
    ("2019-20", "A", 2, 30, 100, 4), ("2019-20", "B", 4, 20, 100, 5), ("2019-20", "C", 7, 10, 20, 1),
    ("2020-21", "B", 1, 70, 100, 5), ("2020-21", "C", 8, 99, 20, 1),
]


def returns_of(spark):
    rows = [(s, t, p, g, Decimal(i), Decimal(e), Decimal(g * e), Decimal(g * e - i)) for s, t, p, g, i, e in RETURNS]
    df = spark.createDataFrame(rows, "season string, team string, season_rank long, total_score long, investment decimal(18,2), profit decimal(18,2), total_profit decimal(38,2), net_profit decimal(38,2)")
    return df.withColumn("rn", F.expr("row_number() over (partition by season order by net_profit desc)"))


def test_sponsorship_reports_by_hand(spark):
    returns = returns_of(spark)
    coded, described = inv.best_investment(returns, 7), inv.best_investment_eligible(returns, 7)
    # net profits: 2018-19 A 100, B 200, C 20; 2019-20 A 20, B 0, C -10; 2020-21 B 250, C 79
    assert [(r["season"], r["team"]) for r in coded.collect()] == [("2019-20", "A"), ("2020-21", "B")]
    assert {(r["season"], r["team"]) for r in described.collect()} == {("2018-19", "A"), ("2019-20", "A"), ("2020-21", "B")}
    assert {(r["season"], r["team"]) for r in inv.cheapest_top7(returns, 7).collect()} == {("2018-19", "C"), ("2019-20", "C"), ("2020-21", "B")}
    assert {tuple(r) for r in inv.pick_method_gap(coded, described).collect()} == {("2018-19", None, "A", True), ("2019-20", "A", "A", False), ("2020-21", "B", "B", False)}
    assert {tuple(r) for r in inv.team_summary(described, returns, 2).collect()} == {("A", 1, 0, Decimal(20), 20.0), ("B", 1, 1, Decimal(250), 250.0)}
    assert {tuple(r) for r in inv.break_even_goals(returns.filter("season = '2019-20'")).collect()} == {("2019-20", "A", 30, 25, 5, True), ("2019-20", "B", 20, 20, 0, True), ("2019-20", "C", 10, 20, -10, False)}
    backtest = {tuple(r) for r in inv.sponsor_backtest(returns, described).collect()}
    assert backtest == {("2019-20", "A", Decimal(100), 2, Decimal(20), Decimal(20), Decimal(0)), ("2020-21", "A", Decimal(20), None, None, Decimal(250), None)}


def test_home_and_away_records_by_hand(spark):
    matches = spark.createDataFrame(games(("A", "B", 2, 0), ("A", "B", 1, 1), ("B", "A", None, None)), MATCHES)
    found = {tuple(r)[1:] for r in st.home_away_split(matches).collect()}
    assert found == {("A", "home", 4, 1, 1, 0, 2, 3, 1), ("A", "away", 0, 0, 0, 0, 1, None, None), ("B", "home", 0, 0, 0, 0, 1, None, None), ("B", "away", 1, 0, 1, 1, 2, 1, 3)}


def test_profit_positions_put_unknown_profits_first(spark):
    positions = spark.createDataFrame([("s", t, i, g) for i, (t, g) in enumerate([("A", 3), ("B", None), ("C", 9000), ("D", 9000)], 1)], "season string, team string, season_rank long, goals_favor int")
    terms = spark.createDataFrame([(t, Decimal(10), Decimal(5)) for t in "ABCD"], TERMS)
    assert {r["team"]: r["rn"] for r in inv.investment_returns(positions, terms).collect()} == {"B": 1, "C": 2, "D": 3, "A": 4}
