"""Fixed schemas of the raw, lake and curated layers.

Every table is read with an explicit schema so that nothing is inferred:
a season such as ``2020`` stays text, and amounts stay exact decimals.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
BIG_MONEY = T.DecimalType(38, 2)

# The workbook columns the match loader knows, in sheet order, and the
# raw-row column each one is kept in.
WORKBOOK_HEADERS = ["Date", "Team 1", "Team 2", "HT", "FT", "Round", "Attendance", "Notes"]
WORKBOOK_COLUMNS = ["date_text", "team_1", "team_2", "ht", "ft", "round_text", "attendance", "notes"]

# The terms CSV header and the raw-row column each one is kept in.
TERMS_HEADERS = ["Team", "Investment required", "Profit per goal"]
TERMS_COLUMNS = ["team", "investment_required", "profit_per_goal"]

LEAGUE = "LEAGUE"
INVEST = "INVEST"

SHEET_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in WORKBOOK_COLUMNS]
)

TERMS_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in TERMS_COLUMNS]
)

LAKE = T.StructType(
    [
        T.StructField("id_file", T.StringType()),
        T.StructField("document", T.StringType()),
        T.StructField("timestamp_inserted", T.TimestampType()),
        T.StructField("model", T.StringType()),
    ]
)

MATCH_KEY = ["season", "match_date", "home_team", "away_team"]
SCORES = ["half_score_home", "half_score_away", "final_score_home", "final_score_away"]

MATCHES = T.StructType(
    [
        T.StructField("season", T.StringType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in SCORES]
)

MATCHES_WITH_WINNER = T.StructType(MATCHES.fields + [T.StructField("winner", T.StringType())])

TERMS = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("profit", MONEY),
        T.StructField("investment", MONEY),
    ]
)

STANDINGS = T.StructType(
    [
        T.StructField("season", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("total_points", T.IntegerType()),
        T.StructField("games_played", T.IntegerType()),
        T.StructField("goals_against", T.IntegerType()),
        T.StructField("draws", T.IntegerType()),
        T.StructField("wins", T.IntegerType()),
        T.StructField("losses", T.IntegerType()),
        T.StructField("goals_favor", T.IntegerType()),
        T.StructField("win_ratio", MONEY),
    ]
)

STANDINGS_COLUMNS = [f.name for f in STANDINGS.fields]

# Lake batches that a store's curated tables already hold.
APPLIED_BATCHES = T.StructType([T.StructField("model", T.StringType()), T.StructField("id_file", T.StringType())])

# States of workbook files that were landed, and what curating each did.
# What each save wrote into the match table, and the store's version before that.
SAVED_MATCHES = T.StructType(
    MATCHES.fields
    + [
        T.StructField("updated", T.BooleanType()),
        T.StructField("timestamp_inserted", T.TimestampType()),
        T.StructField("id_file", T.StringType()),
        T.StructField("since", T.LongType()),
    ]
)

SAVES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("save_no", T.LongType()),
        T.StructField("id_file", T.StringType()),
        T.StructField("rows_landed", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
    ]
)

# What each version of a season added or changed, where its scores came from, and
# the versions themselves.
MATCH_CHANGES = T.StructType(MATCHES.fields + [T.StructField("version", T.LongType())])
MATCH_SOURCES = T.StructType(MATCHES.fields[:4])
SEASON_VERSIONS = T.StructType(
    [
        T.StructField("season", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("id_file", T.StringType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("rows_changed", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_scored", T.LongType()),
        T.StructField("timestamp_inserted", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "sheet_rows": SHEET_ROWS,
    "terms_rows": TERMS_ROWS,
    "lake_docs": LAKE,
    "league_matches": MATCHES,
    "sponsor_terms": TERMS,
    "standings": STANDINGS,
    "applied_batches": APPLIED_BATCHES,
    "saves": SAVES,
    "saved_matches": SAVED_MATCHES,
    "match_changes": MATCH_CHANGES,
    "match_sources": MATCH_SOURCES,
    "season_versions": SEASON_VERSIONS,
}
