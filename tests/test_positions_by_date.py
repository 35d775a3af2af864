"""League positions by date against a plain count, over several tasks."""

import datetime as dt
import random

import pyarrow as pa

from touchline.operators.seasons import _teams_above, standings_by_date
from touchline.schemas import MATCHES

DAY = dt.date(2020, 9, 1)


def counted(rows):
    """Positions by comparing each team with all others on each date it played."""
    totals = {}
    for season, date, home, away, _, _, h, a in sorted(rows, key=lambda r: r[1]):
        for team, points in ((home, 3 * (h > a) + (h == a)), (away, 3 * (a > h) + (h == a))):
            past = totals.setdefault((season, team), {})
            past[date] = past.get(date, max(past.values(), default=0)) + points
    found = set()
    for (season, team), past in totals.items():
        for date in past:
            now = sorted((-max(p for d, p in other.items() if d <= date), name) for (s, name), other in totals.items() if s == season and min(other) <= date)
            found.add((season, team, date, past[date], 1 + now.index((-past[date], team))))
    return found


def test_positions_count_all_teams_of_the_season(spark):
    draw = random.Random(5)
    rows = []
    for season, teams in (("a", 40), ("b", 3), ("c", 25)):
        for _ in range(teams * 6):
            home, away = draw.sample(range(teams), 2)
            rows.append((season, DAY + dt.timedelta(draw.randrange(60)), f"t{home}", f"t{away}", None, None, draw.randrange(3), draw.randrange(3)))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", False)  # keeps the small parts apart
    try:
        found = standings_by_date(spark.createDataFrame(rows, MATCHES)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(found) == len({r[:3] for r in found})
    assert {(r.season, r.team, r.match_date, r.points, r.position) for r in found} == counted(rows)


def test_rows_above_are_counted_without_a_row_for_each_team_and_date():
    days = [DAY + dt.timedelta(n) for n in range(700)]
    batch = pa.RecordBatch.from_pydict({"season": ["s"] * 700, "match_date": days, "until": pa.array([None] * 700, pa.date32())})
    found = list(_teams_above(iter([batch.slice(0, 300), batch.slice(300)])))
    assert [len(b) for b in found] == [300, 400]
    assert [n for b in found for n in b.column("above").to_pylist()] == list(range(700))
