"""Read-only reports over the curated tables and the lake.

Each job takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import audit as au
from touchline.operators import earnings as ea
from touchline.operators import forecast as fc
from touchline.operators import names as nm
from touchline.operators import portfolio as pf
from touchline.operators import history as hs
from touchline.operators import investment as inv
from touchline.operators import lake as lk
from touchline.operators import leagues as lg
from touchline.operators import recovery as rc
from touchline.operators import seasons as sn
from touchline.operators import standings as st
from touchline.operators import strength as sg
from touchline.operators.merge import materialised
from touchline.sources.tables import read_table

# Parameters of the standard reports.
TYPED_SEASON = " 2023-24 "
TOP_RANK = 7
STREAK_RANK = 4
RECENT_SEASONS = 5
BUDGET = Decimal(1_000_000)
FORECAST_SEASON, FORECAST_DAY = "2022-23", "2022-11-01"


def _matches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "league_matches")


def _terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sponsor_terms")


def _lake(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_docs")


# ------------------------------------------------------------ league tables


def match_winner(spark: SparkSession, folder: str) -> DataFrame:
    return st.with_winner(_matches(spark, folder))


def standings(spark: SparkSession, folder: str) -> DataFrame:
    return st.standings(_matches(spark, folder))


def season_table(spark: SparkSession, folder: str, season: str = TYPED_SEASON) -> DataFrame:
    return st.season_table(_matches(spark, folder), season)


def league_positions(spark: SparkSession, folder: str) -> DataFrame:
    return st.league_positions(standings(spark, folder))


def head_to_head_tiebreak_table(spark: SparkSession, folder: str) -> DataFrame:
    return st.head_to_head_positions(_matches(spark, folder), league_positions(spark, folder))


def home_away_split(spark: SparkSession, folder: str) -> DataFrame:
    return st.home_away_split(_matches(spark, folder))


def season_champions(spark: SparkSession, folder: str) -> DataFrame:
    return st.season_champions(league_positions(spark, folder))


def all_time_table(spark: SparkSession, folder: str) -> DataFrame:
    return st.all_time_table(league_positions(spark, folder))


def points_ties(spark: SparkSession, folder: str) -> DataFrame:
    return st.points_ties(standings(spark, folder))


def standings_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return st.standings_anomalies(standings(spark, folder))


# ------------------------------------------------------------ investment


def investment_returns(spark: SparkSession, folder: str) -> DataFrame:
    return inv.investment_returns(league_positions(spark, folder), _terms(spark, folder))


def best_investment(spark: SparkSession, folder: str) -> DataFrame:
    return inv.best_investment(investment_returns(spark, folder), TOP_RANK)


def best_investment_eligible(spark: SparkSession, folder: str) -> DataFrame:
    return inv.best_investment_eligible(investment_returns(spark, folder), TOP_RANK)


def cheapest_top7(spark: SparkSession, folder: str) -> DataFrame:
    return inv.cheapest_top7(investment_returns(spark, folder), TOP_RANK)


def pick_method_gap(spark: SparkSession, folder: str) -> DataFrame:
    returns = materialised(investment_returns(spark, folder))  # read twice below
    return inv.pick_method_gap(inv.best_investment(returns, TOP_RANK), inv.best_investment_eligible(returns, TOP_RANK))


def team_summary(spark: SparkSession, folder: str) -> DataFrame:
    returns = materialised(investment_returns(spark, folder))  # read twice below
    return inv.team_summary(inv.best_investment(returns, TOP_RANK), returns, RECENT_SEASONS)


def rank_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return inv.rank_streaks(investment_returns(spark, folder), STREAK_RANK)


def break_even_goals(spark: SparkSession, folder: str) -> DataFrame:
    return inv.break_even_goals(investment_returns(spark, folder))


# ------------------------------------------------------------ lake


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    return lk.latest_batch(_lake(spark, folder))


def parse_matches(spark: SparkSession, folder: str) -> DataFrame:
    return lk.parse_matches(_lake(spark, folder))


def parse_terms(spark: SparkSession, folder: str) -> DataFrame:
    return lk.parse_terms(_lake(spark, folder))


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return lk.parse_rejects(_lake(spark, folder))


# ------------------------------------------------------------ seasons

PENDING_CUTOFF = dt.date(2024, 4, 10)
AS_OF = dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
FORM_LENGTH = 5


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sn.season_summary(_matches(spark, folder))


def scoreline_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return sn.scoreline_frequencies(_matches(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return sn.head_to_head(_matches(spark, folder))


def recent_form(spark: SparkSession, folder: str) -> DataFrame:
    return sn.recent_form(_matches(spark, folder), FORM_LENGTH)


def pending_matches(spark: SparkSession, folder: str) -> DataFrame:
    return sn.pending_matches(_matches(spark, folder), PENDING_CUTOFF)


def null_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return sn.null_key_duplicates(_matches(spark, folder))


def standings_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return sn.standings_by_date(_matches(spark, folder))


def approx_goal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return au.approx_goal_quantiles(_matches(spark, folder))


# ------------------------------------------------------------ audits


def table_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return au.table_key_violations(_matches(spark, folder), _terms(spark, folder))


def batch_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return au.batch_key_violations(_lake(spark, folder))


def lake_batch_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return au.lake_batch_inventory(_lake(spark, folder))


def lake_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return au.lake_field_profile(_lake(spark, folder))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    return au.duplicate_landings(_lake(spark, folder))


def unclassified_docs(spark: SparkSession, folder: str) -> DataFrame:
    return au.unclassified_docs(_lake(spark, folder))


def approx_lake_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return au.approx_lake_cardinality(_lake(spark, folder))


# ------------------------------------------------------------ history


def replay_lake(spark: SparkSession, folder: str) -> DataFrame:
    return hs.replay_matches(_lake(spark, folder))


def matches_as_of(spark: SparkSession, folder: str, moment: dt.datetime = AS_OF) -> DataFrame:
    return hs.replay_matches(_lake(spark, folder), until=moment)


def curated_drift(spark: SparkSession, folder: str) -> DataFrame:
    return hs.curated_drift(st.with_winner(_matches(spark, folder)), hs.replay_matches(_lake(spark, folder)))


def score_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return hs.score_corrections(_lake(spark, folder))


def terms_changes(spark: SparkSession, folder: str) -> DataFrame:
    return hs.terms_changes(_lake(spark, folder))


def rescheduled_matches(spark: SparkSession, folder: str) -> DataFrame:
    return hs.rescheduled_matches(_lake(spark, folder))


# ------------------------------------------------------------ names, forecast

FORECAST_SEASON = "2022-23"
FORECAST_PREVIOUS = "2021-22"


def team_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    return nm.team_name_audit(read_table(spark, folder, "sheet_rows"))


def terms_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return nm.terms_coverage(_matches(spark, folder), _terms(spark, folder))


def forecast_season_goals(spark: SparkSession, folder: str) -> DataFrame:
    matches = _matches(spark, folder)
    predicted = fc.forecast_goals(matches, FORECAST_SEASON)
    targets = fc.forecast_targets(matches, FORECAST_SEASON, FORECAST_PREVIOUS)
    return predicted.join(targets, "team", "left_semi")


VALUE_SEASON = "2023-24"


def goal_difference_table(spark: SparkSession, folder: str) -> DataFrame:
    return st.goal_difference_table(league_positions(spark, folder))


def sponsor_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return fc.sponsor_value_forecast(_matches(spark, folder), _terms(spark, folder), VALUE_SEASON)


def season_leagues(spark: SparkSession, folder: str) -> DataFrame:
    matches = _matches(spark, folder)
    return lg.season_leagues(matches, st.standings(matches))


def forecast_final_points(spark: SparkSession, folder: str) -> DataFrame:
    return fc.final_points(_matches(spark, folder), FORECAST_SEASON, FORECAST_DAY)


def sponsor_backtest(spark: SparkSession, folder: str) -> DataFrame:
    returns = materialised(investment_returns(spark, folder))  # read twice below
    return inv.sponsor_backtest(returns, inv.best_investment_eligible(returns))


def home_attendance(spark: SparkSession, folder: str) -> DataFrame:
    return rc.home_attendance(_lake(spark, folder))


def dated_earnings(spark: SparkSession, folder: str) -> DataFrame:
    return ea.dated_earnings(_lake(spark, folder))


def sponsor_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return pf.sponsor_portfolio(investment_returns(spark, folder), season_leagues(spark, folder), BUDGET, TOP_RANK)


def team_strength(spark: SparkSession, folder: str) -> DataFrame:
    return sg.team_strength(_matches(spark, folder))
