"""Team strengths against a plain solution of their equations."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from touchline.operators.strength import team_strength
from touchline.schemas import MATCHES

DAY = dt.date(2020, 9, 1)


def row(home, away, h, a, season="s"):
    return season, DAY, home, away, None, None, h, a


def solved(rows):
    """Newton's method on whole matrices."""
    teams = sorted({t for r in rows for t in r[2:4]})
    met, wins = np.zeros((len(teams), len(teams))), np.ones(len(teams))
    for r in rows:
        i, j = teams.index(r[2]), teams.index(r[3])
        met[i, j] += 1
        met[j, i] += 1
        won = (np.sign(r[6] - r[7]) + 1) / 2
        wins[i] += won
        wins[j] += 1 - won
    x = np.zeros(len(teams))
    for _ in range(200):
        p = 1 / (1 + np.exp(x[None, :] - x[:, None]))
        own = 1 / (1 + np.exp(-x))
        weight = met * p * (1 - p)
        step = np.linalg.solve(np.diag(weight.sum(1) + 2 * own * (1 - own)) - weight, wins - 2 * own - (met * p).sum(1))
        x += step * min(1, 1 / np.abs(step).max()) if step.any() else 0
    return dict(zip(teams, np.exp(x)))


def two_leagues(draw):
    """Two strong and weak groups, linked by a single match."""
    groups = [[f"{g}{i}" for i in range(9)] for g in "ab"]
    rows = [row(h, a, draw.randint(0, 3), draw.randint(0, 3)) for g in groups for h in g for a in g if h != a for _ in range(3)]
    return rows + [row("a0", "b0", 5, 0)]


def chain(draw):
    return [row(f"c{i:02}", f"c{i + 1:02}", 1, 0) for i in range(8) for _ in range(2)]


@pytest.mark.parametrize("make", [two_leagues, chain])
def test_strengths_solve_their_equations(spark, make):
    rows = make(random.Random(2))
    found = {r["team"]: r["strength"] for r in team_strength(spark.createDataFrame(rows, MATCHES)).collect()}
    want = solved(rows)
    assert found.keys() == want.keys()
    assert max(abs(math.log(found[t] / want[t])) for t in want) < 1e-3


def test_parts_of_a_season_agree_with_the_whole(spark):
    rows = two_leagues(random.Random(3)) + [row("b0", "a1", 1, 1, season="t")]
    whole, parts = ({tuple(r)[:4]: r["strength"] for r in team_strength(spark.createDataFrame(rows, MATCHES), size).collect()} for size in (len(rows), 150))
    assert whole.keys() == parts.keys()
    assert max(abs(math.log(whole[t] / parts[t])) for t in whole) < 1e-3


def test_seasons_of_one_part_need_no_job_for_each_step(spark):
    matches = spark.createDataFrame(two_leagues(random.Random(4)), MATCHES)
    spark.sparkContext.setJobGroup("one part", "")
    try:
        assert team_strength(matches).count() == 18
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("one part")) < 15


def test_only_scored_matches_between_two_teams_count(spark):
    odd = [row("A", None, 1, 0), row("A", "A", 1, 0), row("A", "C", None, 1), row(None, None, 1, 1)]
    rows = [row("A", "B", 1, 0), row("A", "B", 2, 2), *odd, row("B", "A", 3, 0, season="t")]
    found = {tuple(r)[:4] for r in team_strength(spark.createDataFrame(rows, MATCHES)).collect()}
    assert found == {("s", "A", 2, 4), ("s", "B", 2, 1), ("t", "A", 1, 0), ("t", "B", 1, 3)}
    assert team_strength(spark.createDataFrame(odd, MATCHES)).count() == 0
