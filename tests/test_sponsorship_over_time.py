"""Goals at dated terms, sponsor portfolios and the merged lake.  All lake documents
and amounts are made up for the tests."""

import datetime as dt
import itertools
import json
import random
from decimal import Decimal

import numpy as np

from touchline.operators import earnings as ea
from touchline.operators import portfolio as pf
from touchline.plans import compaction as cp
from touchline.schemas import LAKE


def at(day, hour=0):
    return dt.datetime(2020, 9, day, hour, tzinfo=dt.timezone.utc)


def match(day, home, away, ft):
    return json.dumps({"Date": f"(Sat) {day} Sep 2020 (W36)", "Team 1": f"{home} (1)", "Team 2": f"{away} (2)", "FT": ft, "season": "2020-21"})


def terms(team, profit):
    return json.dumps({"Team": team, "Investment required": "$1", "Profit per goal": profit})


def test_goals_are_priced_at_the_terms_before_the_match_day(spark):
    played = [match(5, "Norte", "Sur", "2-1"), match(6, "Sur", "Norte", "4-3"), match(9, "Norte", "Sur", "5-0"), match(10, "Norte", "Este", None), match(9, "Este", "Oeste", "1-1")]
    batches = {
        "a": (at(5, 0), [terms("Norte", "$10.50")]),  # at midnight: too late for the 5th
        "b": (at(6, 9), [terms("Norte", "$20"), terms("Sur", "$7"), terms("Sur", "$8"), terms("Este", None)]),  # Sur twice, Este without a profit
        "d": (at(8, 9), [terms("Norte", "$30"), terms("Sur", "$1")]),
        "c": (at(8, 9), [terms("Norte", "$99")]),  # as late as d, but before it by name
        "e": (at(20), [terms("Norte", "$2")]),
    }
    rows = [("m", d, at(30), "LEAGUE") for d in played] + [(b, d, t, "INVEST") for b, (t, docs) in batches.items() for d in docs]
    found = {tuple(r) for r in ea.dated_earnings(spark.createDataFrame(rows, LAKE)).collect()}
    norte = ("2020-21", "Norte", 3 + 5, 2, 3 * Decimal("10.5") + 5 * 30, Decimal(8 * 2))
    assert found == {norte, ("2020-21", "Sur", 0, 5, Decimal(0), Decimal(0))}


def best_by_trial(cost, profit, budget):
    sets = itertools.product([False, True], repeat=len(cost))
    return max(profit[list(s)].sum() for s in sets if cost[list(s)].sum() <= budget)


def test_portfolios_are_within_one_per_cent_of_the_best():
    draw = np.random.default_rng(5)
    for case in range(150):
        n = int(draw.integers(1, 12))
        cost = draw.integers(0 if case % 3 else 30, 100, n)
        profit = draw.integers(1, 100, n) * 1.0 if case % 2 else cost + draw.random(n)
        taken = pf.best_set(cost, profit, 100)
        assert cost[taken].sum() <= 100 and profit[taken].sum() >= 0.99 * best_by_trial(cost, profit, 100)


def test_large_and_small_deals_share_a_budget():
    # 0.2 % of the budget left over by the dearest deal is filled with tiny ones
    cost = np.array([998, 600, 399] + [1] * 3)
    profit = np.array([900.0, 640.0, 250.0] + [1.0] * 3)
    assert pf.best_set(cost, profit, 1000)[[0, 3, 4, 5]].sum() == 3


def test_portfolio_of_each_season(spark):
    draw = random.Random(3)
    rows = [(s, f"t{i:02}", Decimal(draw.randint(0, 60)), Decimal(draw.randint(-20, 90))) for s in ("x", "y") for i in range(14)]
    rows += [("x", "unranked", Decimal(1), Decimal(999)), ("x", "dear", Decimal(101), Decimal(999)), ("x", "unknown", None, None), ("z", "loss", Decimal(1), Decimal(-1))]
    returns = spark.createDataFrame(rows, "season string, team string, investment decimal(18,2), net_profit decimal(38,2)")
    leagues = spark.createDataFrame([(s, t, 8 if t == "unranked" else 7) for s, t, _, _ in rows], "season string, team string, league_rank long")
    found = pf.sponsor_portfolio(returns, leagues, Decimal(100), 7).collect()
    assert {r["season"] for r in found} == {"x", "y"}
    for r in found:
        own = {t: (c, p) for s, t, c, p in rows if s == r["season"] and t.startswith("t") and p > 0}
        cost, profit = (np.array([float(v[i]) for v in own.values()]) for i in (0, 1))
        assert r["n_candidates"] == len(own) and r["teams"] == sorted(set(r["teams"]))
        assert r["total_investment"] == sum(own[t][0] for t in r["teams"]) <= 100
        assert r["total_net_profit"] == sum(own[t][1] for t in r["teams"]) >= 0.99 * best_by_trial(cost, profit, 100)


def land(store, name, n, model="LEAGUE"):
    rows = [(name, f'{{"n":"{name} {i} é\\u00e9"}}', at(1, 3) + dt.timedelta(microseconds=i), model) for i in range(n)]
    store.commit(appended={"lake_docs": store.spark.createDataFrame(rows + rows[:1], LAKE)})


def contents(store):
    return sorted(map(tuple, store.read("lake_docs").collect()), key=repr)


def files(store):
    return {(r["model"], r["file"]) for r in cp.data_files(store, store.paths("lake_docs")).collect()}
