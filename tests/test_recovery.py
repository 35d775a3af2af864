"""Repaired documents, tables rebuilt from all readable ones, and season versions.

The lake documents below are made up for the tests, with faults on purpose.
"""

import datetime as dt
import itertools
import json

import pytest

from touchline.operators import lake as lk
from touchline.operators import recovery as rc
from touchline.plans import rebuild, versions
from touchline.schemas import LAKE

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
GOOD = "(Sat) 5 Sep 2020 (W36)"


def doc(date=GOOD, ft="2-1", ht=None, home="Norte", away="Sur", season="2020-21", **more):
    return json.dumps({"Date": date, "Team 1": f"{home} (1)", "Team 2": f"{away} (2)", "HT": ht, "FT": ft, "season": season, **more})


def lake_of(spark, batches):
    """Batches as {id: (hour, documents)}."""
    rows = [(b, d, T0 + dt.timedelta(hours=h), "LEAGUE") for b, (h, docs) in batches.items() for d in docs]
    return spark.createDataFrame(rows, LAKE)


@pytest.mark.parametrize(
    "cell, want",
    [
        ({"date": "(Sat) 5 Sep 2020"}, (dt.date(2020, 9, 5), None, None, 2, 1)),
        ({"date": "(Sat)  5  Sep 2020 "}, None),  # reads as it is
        ({"date": "(Sat) 5 Sep 2020 (W36)\n"}, "rejected"),  # the week is no part of a date
        ({"date": "(Sat) 5 Sep 2020\n"}, None),
        ({"date": "(Sun) 31 Feb 2021 (W8)"}, "rejected"),
        ({"ft": "2:1"}, (dt.date(2020, 9, 5), None, None, 2, 1)),
        ({"ft": " 3 - 0 (awd) "}, (dt.date(2020, 9, 5), None, None, 3, 0)),
        ({"ft": "-", "ht": "NA"}, (dt.date(2020, 9, 5), None, None, None, None)),
        ({"ft": "3"}, "rejected"),
        ({"ft": "2:1", "ht": "3"}, "rejected"),
        ({"ft": "2:1", "season": None}, "rejected"),
    ],
)
def test_which_documents_can_be_repaired(spark, cell, want):
    lake = lake_of(spark, {"b": (0, [doc(**cell)])})
    found = [tuple(r)[2:3] + tuple(r)[5:9] for r in rc.repaired(lake).collect()]
    assert found == ([want] if isinstance(want, tuple) else [])
    assert lk.parse_matches(lake).count() == (want is None)


BATCHES = {
    "c": (1, [doc(ft="1-0", ht="0-0"), doc(ft="2-0", home="Este"), doc(ft=None, home="Oeste")]),
    "a": (3, [doc(ft="3"), doc(ft=None, home="Este"), doc(ft="2:2", home="Oeste"), doc(ft="0-3", home="Oeste")]),
    "d": (2, [doc(ft="4-4"), doc(ft="2-0", home="Este"), doc(date=None)]),
    "b": (4, [doc(ft=None, ht="1-1"), doc(ft="1-1", season="2021-22")]),
}


def table_by_hand(ids):
    """The rebuilt table after some of the batches: (season, home) -> scores."""
    said = {
        "c": {("2020-21", "Norte"): ((0, 0), (1, 0)), ("2020-21", "Este"): (None, (2, 0)), ("2020-21", "Oeste"): (None, None)},
        "a": {("2020-21", "Este"): (None, None), ("2020-21", "Oeste"): (None, (2, 2))},
        "d": {("2020-21", "Norte"): (None, (4, 4)), ("2020-21", "Este"): (None, (2, 0))},
        "b": {("2020-21", "Norte"): ((1, 1), None), ("2021-22", "Norte"): (None, (1, 1))},
    }
    table = {}
    for b in sorted(ids, key=lambda b: BATCHES[b][0]):
        for match, (half, final) in said[b].items():
            old = table.get(match, (None, None))
            table[match] = (half or old[0], final or old[1])
    return table


def as_table(df):
    pair = lambda a, b: None if a is None else (a, b)
    return {(r["season"], r["home_team"]): (pair(r["half_score_home"], r["half_score_away"]), pair(r["final_score_home"], r["final_score_away"])) for r in df.collect()}


def test_rebuilt_table_takes_each_score_from_its_newest_batch(spark):
    found = rc.rebuilt_matches(lake_of(spark, BATCHES))
    assert as_table(found) == table_by_hand(BATCHES)
    norte = found.filter("home_team = 'Norte' and season = '2020-21'").first()
    assert (norte["half_id_file"], norte["final_id_file"], norte["first_id_file"], norte["winner"]) == ("b", "d", "c", "DRAW")


def test_home_attendance_by_hand(spark):
    crowd = lambda n, **more: doc(Attendance=n, **more)
    lake = lake_of(spark, {
        "a": (1, [crowd("1,000"), crowd("500", date="(Sun) 6 Sep 2020 (W36)"), crowd("9", ft="3", home="Este")]),
        "b": (2, [crowd(" 2,000 "), crowd("1,500"), crowd("-", date="(Sun) 6 Sep 2020 (W36)"), crowd("7x", home="Oeste")]),
    })
    assert [tuple(r) for r in rc.home_attendance(lake).collect()] == [("2020-21", "Norte", 2, 2500, 1250.0, 2000)]


def test_repair_reads_the_lake_for_rejects_once(spark, data_dir, monkeypatch):
    calls, parse = [], rebuild.lk.parse_rejects
    monkeypatch.setattr(rebuild.lk, "parse_rejects", lambda lake: calls.append(1) or parse(lake))
    rebuild.repair_rejects(spark, f"{data_dir}/sf0.001")
    assert len(calls) == 1
