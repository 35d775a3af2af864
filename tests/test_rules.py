"""Rules of parsing, standings, picks and merges on small hand-built rows.

All team names, dates and amounts below are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from touchline.functions import cleaning as C
from touchline.operators import history as hs
from touchline.operators import investment as inv
from touchline.operators import lake as lk
from touchline.operators import merge as mg
from touchline.operators import standings as st
from touchline.schemas import LAKE, MATCH_KEY, MATCHES, SCORES, TERMS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def league_doc(date="(Sat) 5 Sep 2020 (W36)", home="Union Sur (1)", away="Norte (2)", ht="1-0", ft="2-1", season="2020-21"):
    return json.dumps({"Date": date, "Team 1": home, "Team 2": away, "HT": ht, "FT": ft, "season": season})


def lake_df(spark, rows):
    return spark.createDataFrame(rows, LAKE)


def test_ascii_fold(spark):
    df = spark.createDataFrame([("Unión",), ("Łódź",), (None,), ("Atlético Norte",)], "s string")
    got = [r[0] for r in df.select(C.ascii_fold(F.col("s"))).collect()]
    assert got == ["Union", "odz", None, "Atletico Norte"]


def test_date_team_score_money_parsing(spark):
    df = spark.createDataFrame(
        [("(Sat) 5 Sep 2020 (W36)", "Union Sur (12)", "10-0", "$1,234.505 "),
         ("(Sat) 5 September 2020 (W36)", "Union Sur ()", None, "$2,500.0"),
         ("5 Sep 2020", "Saint-Remy (3)", "3", "(5.00)"),
         ("(Sat)  5 Sep  2020 (W36)", "Sur F.C. (1)", "2:1", "NA"),
         (None, "Union Sur", "-", None)],
        "d string, t string, s string, m string",
    )
    rows = df.select(
        C.parse_match_date(F.col("d")), C.parse_team(F.col("t")), C.score_field(F.col("s"), 1), C.score_field(F.col("s"), 2),
        C.score_fails(F.col("s")), C.parse_money(F.col("m")), C.money_fails(F.col("m")),
    ).collect()
    assert [r[0] for r in rows] == [dt.date(2020, 9, 5), dt.date(2020, 9, 5), None, dt.date(2020, 9, 5), None]
    assert [r[1] for r in rows] == ["Union Sur", "Union Sur", "Remy", None, None]
    assert [(r[2], r[3], r[4]) for r in rows] == [(10, 0, False), (None, None, False), (3, None, True), (None, None, True), (None, None, True)]
    assert [r[5] for r in rows] == [Decimal("1234.51"), Decimal("2500.00"), None, None, None]
    assert [r[6] for r in rows] == [False, False, True, True, False]


def test_rejects_partition_documents(spark):
    docs = [
        ("b1", league_doc(), T0, "LEAGUE"),
        ("b1", league_doc(date="(Sat) 5 Sep 2020"), T0, "LEAGUE"),
        ("b1", league_doc(date="(Sun) 31 Feb 2021 (W8)", ft="3-0 (awd)", season=None), T0, "LEAGUE"),
        ("b1", "[1, 2]", T0, "LEAGUE"),
        ("b2", json.dumps({"Team": "Norte ", "Investment required": "$100.00 ", "Profit per goal": "(5.00)"}), T0, "INVEST"),
        ("b2", json.dumps({"Team": " Sur\t", "Investment required": "$1,234.505 ", "Profit per goal": None}), T0, "INVEST"),
    ]
    lake = lake_df(spark, docs)
    rejects = {(r["document"], tuple(r["fields"])) for r in lk.parse_rejects(lake).collect()}
    assert (docs[1][1], ("Date",)) in rejects
    assert (docs[2][1], ("season", "Date", "FT")) in rejects
    assert ("[1, 2]", ("document",)) in rejects
    assert (docs[4][1], ("Profit per goal",)) in rejects
    matches = lk.parse_matches(lake).collect()
    terms = lk.parse_terms(lake).collect()
    assert len(matches) + len(terms) + len(rejects) == len(docs)
    assert terms[0]["team"] == "Sur\t" and terms[0]["investment"] == Decimal("1234.51") and terms[0]["profit"] is None


SEVEN = [
    ("2020-21", dt.date(2020, 9, 1), "A", "B", None, None, 2, 0),
    ("2020-21", dt.date(2020, 9, 8), "B", "A", None, None, 1, 1),
    ("2020-21", dt.date(2020, 9, 15), "A", "C", None, None, 3, 4),
    ("2020-21", dt.date(2020, 9, 22), "C", "A", None, None, 0, 1),
    ("2020-21", dt.date(2020, 9, 29), "B", "C", None, None, None, None),
    ("2020-21", None, "C", "B", None, None, 0, 2),
    ("2020-21", dt.date(2020, 10, 6), "D", "A", None, None, 0, 1),
]


def test_seven_match_league(spark):
    matches = spark.createDataFrame(SEVEN, MATCHES)
    table = {r["team"]: r for r in st.standings(matches).collect()}
    assert set(table) == {"A", "B", "C"}
    a, b, c = table["A"], table["B"], table["C"]
    assert (a.total_points, a.games_played, a.goals_against, a.draws, a.wins, a.losses, a.goals_favor, a.win_ratio) == (10, 5, 5, 1, 3, 1, 8, Decimal("60.00"))
    assert (b.total_points, b.games_played, b.goals_against, b.draws, b.wins, b.losses, b.goals_favor, b.win_ratio) == (4, 3, 3, 1, 1, 1, 3, Decimal("33.33"))
    assert (c.total_points, c.games_played, c.goals_against, c.draws, c.wins, c.losses, c.goals_favor, c.win_ratio) == (3, 3, 6, 0, 1, 2, 4, Decimal("33.33"))
    terms = spark.createDataFrame([("A", Decimal(10), Decimal(50)), ("B", Decimal(100), Decimal(280)), ("C", Decimal(50), Decimal(100))], TERMS)
    returns = inv.investment_returns(st.league_positions(st.standings(matches)), terms)
    assert {r["team"]: r["net_profit"] for r in returns.collect()} == {"A": Decimal(30), "B": Decimal(20), "C": Decimal(100)}
    assert [r["team"] for r in inv.best_investment(returns, 7).collect()] == ["C"]
    assert [r["team"] for r in inv.best_investment_eligible(returns, 7).collect()] == ["C"]
    assert inv.best_investment(returns, 2).count() == 0
    assert [r["team"] for r in inv.best_investment_eligible(returns, 2).collect()] == ["A"]


def test_win_ratio_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (0, 0), (2, 3), (1, 8)], "wins int, games int")
    got = [r[0] for r in df.select(st.win_ratio("wins", "games")).collect()]
    assert got == [Decimal("14.38"), None, Decimal("66.67"), Decimal("12.50")]


def _brute_force_replay(batches):
    """Apply batches one at a time, as the curation does, in plain Python."""
    table = []
    for rows, good in batches:
        if not good:
            continue
        for row in rows:
            key = row[:4]
            hits = [i for i, t in enumerate(table) if None not in key and t[:4] == key]
            if hits:
                for i in hits:
                    old = table[i]
                    table[i] = key + tuple(n if n is not None else o for n, o in zip(row[4:], old[4:]))
            else:
                table.append(row)
    return table


def test_replay_equals_batch_by_batch_upsert(spark):
    batches = [
        ("b1", T0, [league_doc(ft="1-0"), league_doc(away="Este (3)", ft=None), league_doc(date=None, away="Oeste (4)", ft="0-0")]),
        ("b2", T0 + dt.timedelta(hours=1), [league_doc(ft="2-0", ht=None), league_doc(away="Este (3)", ft="1-1"), league_doc(date=None, away="Oeste (4)", ft="0-0")]),
        ("b3", T0 + dt.timedelta(hours=2), [league_doc(ft="5-5"), league_doc(ft="2:1", away="Este (3)")]),
        ("b4", T0 + dt.timedelta(hours=3), [league_doc(ft="3-0"), league_doc(ft="4-0")]),
        ("b5", T0 + dt.timedelta(hours=4), [league_doc(ft="2-2", ht="1-1"), league_doc(date=None, away="Oeste (4)", ft="1-0")]),
    ]
    docs = [(b, doc, ts, "LEAGUE") for b, ts, ds in batches for doc in ds]
    lake = lake_df(spark, docs)
    replayed = hs.replay_matches(lake).drop("winner")
    status = {r["id_file"]: r["good"] for r in mg.league_batch_status(lake).collect()}
    assert status == {"b1": True, "b2": True, "b3": False, "b4": False, "b5": True}
    parsed = {}
    for r in mg.league_rows(lake).collect():
        parsed.setdefault(r["id_file"], []).append(tuple(r[c] for c in MATCH_KEY + SCORES))
    expected = _brute_force_replay([(parsed[b], status[b]) for b, _, _ in batches])
    got = [tuple(r) for r in replayed.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert len(got) == 5
    assert sum(1 for r in got if r[1] is None) == 3


def test_upsert_keeps_stored_values_and_inserts_null_keys(spark):
    stored = spark.createDataFrame([("2020-21", dt.date(2020, 9, 1), "A", "B", 1, 0, 1, 0)], MATCHES)
    updates = spark.createDataFrame(
        [("2020-21", dt.date(2020, 9, 1), "A", "B", None, None, None, 2), ("2020-21", None, "A", "B", 0, 0, 0, 0)], MATCHES
    )
    merged = mg.upsert(stored, updates, MATCH_KEY, SCORES)
    rows = merged.select(*MATCH_KEY, *SCORES).collect()
    undated = [tuple(r)[4:] for r in rows if r["match_date"] is None]
    dated = [tuple(r)[4:] for r in rows if r["match_date"] is not None]
    assert undated == [(0, 0, 0, 0)]
    assert dated == [(1, 0, 1, 2)]
    counts = mg.merge_counts(merged).collect()[0]
    assert (counts["rows_updated"], counts["rows_inserted"]) == (1, 1)
    again = mg.upsert(stored, updates, MATCH_KEY, SCORES, null_safe=True)
    twice = mg.upsert(again.select(*MATCH_KEY, *SCORES), updates, MATCH_KEY, SCORES, null_safe=True)
    assert sorted(map(repr, again.select(*MATCH_KEY, *SCORES).collect())) == sorted(map(repr, twice.select(*MATCH_KEY, *SCORES).collect()))


@pytest.mark.parametrize("k", [4])
def test_rank_streaks_gaps_and_islands(spark, k):
    rows = [(1, "A", s, r, 10, Decimal(1), Decimal(1), Decimal(10), Decimal(v) if v is not None else None)
            for s, r, v in [("2001-02", 1, 5), ("2002-03", 3, None), ("2003-04", 9, 7), ("2004-05", 2, 1), ("bad", 1, 1)]]
    df = spark.createDataFrame(rows, "rn long, team string, season string, season_rank long, total_score long, investment decimal(18,2), profit decimal(18,2), total_profit decimal(38,2), net_profit decimal(38,2)")
    got = sorted(tuple(r) for r in inv.rank_streaks(df, k).collect())
    assert got == [("A", "2001-02", "2002-03", 2, 5.0), ("A", "2004-05", "2004-05", 1, 1.0)]


def test_expand_counts_spreads_large_groups_exactly(spark):
    groups = spark.createDataFrame([("x", 5), ("y", 1), ("z", 4)], "k string, n long")
    out = mg.expand_counts(groups, chunk=2)
    got = sorted(r["k"] for r in out.collect())
    assert got == ["x"] * 5 + ["y"] + ["z"] * 4


def test_duplicate_landings_compare_exact_multisets(spark):
    from touchline.operators import audit as au

    t = dt.datetime(2024, 1, 1)
    day = dt.timedelta(days=1)
    rows = [
        ("a", "x", t, "LEAGUE"), ("a", "y", t, "LEAGUE"),
        ("b", "y", t + day, "LEAGUE"), ("b", "x", t + day, "LEAGUE"),
        ("c", "x", t + 2 * day, "LEAGUE"), ("c", "x", t + 2 * day, "LEAGUE"),
        ("d", "x", t + 3 * day, "INVEST"), ("d", "y", t + 3 * day, "INVEST"),
        ("e", "y", t + 4 * day, None), ("e", "x", t + 4 * day, None),
    ]
    got = [tuple(r) for r in au.duplicate_landings(spark.createDataFrame(rows, LAKE)).collect()]
    assert got == [("b", "LEAGUE", t + day, "a", 2)]


def test_team_listed_twice_counts_once(spark):
    matches = spark.createDataFrame(SEVEN, MATCHES)
    terms = spark.createDataFrame([("A", Decimal(10), None), ("A", None, Decimal(50)), ("A", Decimal(10), Decimal(50))], TERMS)
    rows = inv.investment_returns(st.league_positions(st.standings(matches)), terms).collect()
    assert [(r["team"], r["investment"], r["profit"], r["net_profit"]) for r in rows] == [("A", Decimal(50), Decimal(10), Decimal(30))]


def test_level_teams_are_separated_by_their_own_matches(spark):
    # A and B end level on 3 points; B won by more when they met
    games = [("A", "B", 1, 0), ("B", "A", 3, 0), ("A", "C", 0, 1), ("C", "A", 2, 0), ("B", "C", 0, 1), ("C", "B", 1, 0)]
    matches = spark.createDataFrame([("2020-21", dt.date(2020, 9, i + 1), h, a, None, None, x, y) for i, (h, a, x, y) in enumerate(games)], MATCHES)
    rows = st.head_to_head_positions(matches, st.league_positions(st.standings(matches))).collect()
    found = {r["team"]: tuple(r)[2:] for r in rows}
    assert found == {"C": (12, 0, 0, 1, 1), "B": (3, 3, 2, 2, 3), "A": (3, 3, -2, 3, 2)}


def test_a_batch_has_one_load_time(spark):
    later = T0 + dt.timedelta(hours=2)
    between = T0 + dt.timedelta(hours=1)

    def terms(team, amount):
        return json.dumps({"Team": team, "Investment required": amount, "Profit per goal": "1"})

    # batch b1 has two row times; the greater one puts it after b2
    lake = lake_df(spark, [("b1", terms("Norte", "5"), T0, "INVEST"), ("b1", terms("Sur", "5"), later, "INVEST"), ("b2", terms("Norte", "7"), between, "INVEST")])
    changes = [(r["id_file"], r["old_investment"], r["new_investment"]) for r in hs.terms_changes(lake).collect()]
    assert changes == [("b1", Decimal(7), Decimal(5))]
    kept = {r["team"]: r["investment"] for r in hs.replay_terms(lake).collect()}
    assert kept == {"Norte": Decimal(5), "Sur": Decimal(5)}
