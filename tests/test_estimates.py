"""Approximate statistics stay within their stated error; the goal forecast
beats last season's goals on held-out data; name audits follow the name
pattern.  Team names in the hand-built rows are made up for the tests."""

from pyspark.sql import functions as F

from touchline.operators import names as nm
from touchline.operators.standings import standings
from touchline.plans import reports


def test_approx_lake_cardinality_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {(r.model, r.season): r.approx_distinct_docs for r in reports.approx_lake_cardinality(spark, folder).collect()}
    lake = spark.read.parquet(f"{folder}/lake_docs.parquet")
    season = F.when(F.col("model") == "LEAGUE", F.get_json_object("document", "$.season"))
    exact = lake.groupBy("model", season.alias("season")).agg(F.count_distinct("document").alias("n")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r.model, r.season)] - r.n) <= 0.05 * r.n


def test_approx_goal_quantiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.season: r for r in reports.approx_goal_quantiles(spark, folder).collect()}
    m = spark.read.parquet(f"{folder}/league_matches.parquet").filter("final_score_home IS NOT NULL AND final_score_away IS NOT NULL")
    goals = m.select("season", (F.col("final_score_home") + F.col("final_score_away")).alias("g"))
    by_season = {}
    for r in goals.collect():
        by_season.setdefault(r.season, []).append(r.g)
    for season, values in by_season.items():
        values.sort()
        n = len(values)
        row = got[season]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank of v lies within 1% of n of the exact rank q*n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_forecast_beats_last_season_on_held_out_season(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    predicted = reports.forecast_season_goals(spark, folder)
    table = standings(spark.read.parquet(f"{folder}/league_matches.parquet"))
    actual = table.filter("season = '2022-23'").select("team", F.col("goals_favor").alias("actual"))
    last = table.filter("season = '2021-22'").select("team", F.col("goals_favor").alias("last"))
    j = predicted.join(actual, "team").join(last, "team", "left").fillna(0, ["last"])
    r = j.agg(F.avg(F.abs(F.col("predicted_goals") - F.col("actual"))).alias("mae"), F.avg(F.abs(F.col("last") - F.col("actual"))).alias("base")).first()
    assert r.mae <= 0.95 * r.base


def test_team_name_audit_examples(spark):
    rows = spark.createDataFrame(
        [("Atlético Norte (1)", "Saint-Remy (3)"), ("Sur F.C. (1)", "Atlético Norte ()"), ("Atlético Norte", None)],
        "team_1 string, team_2 string",
    )
    got = {r.raw_name: (r.folded_name, r.parsed_name, r.n_cells, r.mangled) for r in nm.team_name_audit(rows).collect()}
    assert got == {
        "Atlético Norte": ("Atletico Norte", "Atletico Norte", 3, False),
        "Saint-Remy": ("Saint-Remy", "Remy", 1, True),
        "Sur F.C.": ("Sur F.C.", None, 1, True),
    }


def test_terms_coverage_finds_spelling_candidates(spark):
    matches = spark.createDataFrame([("Union Sur", "Norte"), ("Este", "Union Sur")], "home_team string, away_team string")
    terms = spark.createDataFrame([("Unión Sur",), ("Norte",), ("Oeste",)], "team string")
    got = sorted(tuple(r) for r in nm.terms_coverage(matches, terms).collect())
    assert got == [("Este", "matches_only", None), ("Oeste", "terms_only", None), ("Union Sur", "matches_only", "Unión Sur"), ("Unión Sur", "terms_only", "Union Sur")]
