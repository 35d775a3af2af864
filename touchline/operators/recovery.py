"""More out of the lake than curation takes: rejected documents whose meaning is
still plain, the match table from every readable document, and home attendance.

Curation rejects a whole batch for one unreadable cell.  Here each document counts
on its own, and every value comes from the newest batch that has it, so neither
the order of landing nor repeated landings change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import cleaning as C
from touchline.functions.documents import LEAGUE_KEYS, read_fields
from touchline.operators import lake as lk
from touchline.operators import merge as mg
from touchline.schemas import LEAGUE, MATCH_KEY, SCORES

# A date after a bracketed weekday, with nothing else behind it.
WHOLE_DATE = r"(?Us)\(\w+\)(.*)"
# Two numbers with "-" or ":" between, perhaps with a remark in brackets.
LOOSE_SCORE = r"(?Us)^\s*([0-9]+)\s*[-:]\s*([0-9]+)\s*(?:\([^()]*\)\s*)?\z"
NO_SCORE = [*C.NULL_TOKENS, "-"]
LINK = "Repaired from"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def _score(text: Column, n: int) -> Column:
    return F.regexp_extract(text, LOOSE_SCORE, n).try_cast("int")


def _score_readable(text: Column) -> Column:
    return _trimmed(text).isin(NO_SCORE) | (_score(text, 1).isNotNull() & _score(text, 2).isNotNull())


def repaired(lake: DataFrame) -> DataFrame:
    """Rejected LEAGUE documents of which every failing field can be read after all."""
    return repaired_rejects(lk.parse_rejects(lake.filter(F.col("model") == LEAGUE)))


def repaired_rejects(rejects: DataFrame) -> DataFrame:
    """Of the output of ``parse_rejects``, the LEAGUE documents that can be repaired:
    id_file, document, the typed match columns and ``fields``, what had failed.
    White space around any part of a failing field is ignored."""
    f = rejects.filter(F.col("model") == LEAGUE).select("id_file", "document", "fields", read_fields(F.col("document"), LEAGUE_KEYS).alias("f"))
    failed = {key: F.array_contains("fields", key) for key in ("Date", "HT", "FT")}
    date = C.read_date_text(_trimmed(F.regexp_extract("f.Date", WHOLE_DATE, 1)))
    readable = {"Date": date.isNotNull(), "HT": _score_readable(F.col("f.HT")), "FT": _score_readable(F.col("f.FT"))}
    hopeless = F.array_contains("fields", "season") | F.array_contains("fields", "document")
    for key, well in readable.items():
        hopeless = hopeless | (failed[key] & ~F.coalesce(well, F.lit(False)))
    scores = []
    for key, names in (("HT", SCORES[:2]), ("FT", SCORES[2:])):
        text = F.col(f"f.{key}")
        scores += [F.when(failed[key], _score(text, n)).otherwise(C.score_field(text, n)).alias(name) for n, name in enumerate(names, 1)]
    return f.filter(~hopeless).select(
        "id_file",
        F.col("f.season").alias("season"),
        F.when(failed["Date"], date).otherwise(C.parse_match_date(F.col("f.Date"))).alias("match_date"),
        C.parse_team(F.col("f.`Team 1`")).alias("home_team"),
        C.parse_team(F.col("f.`Team 2`")).alias("away_team"),
        *scores,
        "document",
        "fields",
    )


def rewritten(rows: DataFrame) -> Column:
    """The documents of ``repaired`` with their failing fields in the usual form and a
    link to the batch and text they came from; all other columns stay."""
    day = F.date_format("match_date", "(EEE) d MMM yyyy")
    texts = {"Date": F.concat(day, F.lit(" (W"), F.weekofyear("match_date"), F.lit(")"))}
    texts |= {key: F.concat_ws("-", *map(F.col, names)) for key, names in (("HT", SCORES[:2]), ("FT", SCORES[2:]))}
    texts = {key: F.when(F.array_contains("fields", key), F.nullif(text, F.lit(""))) for key, text in texts.items()}
    link = F.concat_ws(" ", "id_file", F.sha2("document", 256))
    new = F.create_map(*[x for key, text in {**texts, LINK: link}.items() for x in (F.lit(key), text)])
    old = F.map_filter(F.from_json("document", "map<string,string>"), lambda key, text: ~F.array_contains("fields", key) & (key != LINK) & text.isNotNull())
    return F.to_json(F.map_concat(old, F.map_filter(new, lambda _, text: text.isNotNull())))


def _pair(home: str, away: str) -> Column:
    """A batch's score for a match; of several the one with the greatest home score."""
    return F.max(F.when(F.col(home).isNotNull() & F.col(away).isNotNull(), F.struct(F.col(home).alias("home"), F.col(away).alias("away"))))


def evidence(lake: DataFrame) -> DataFrame:
    """What each LEAGUE batch says about each match: half-time and full-time score,
    with the batch as ``at``, its place in load order.  Readable documents of rejected
    batches count; documents without a whole key don't."""
    names = ["id_file", *MATCH_KEY, *SCORES]
    rows = lk.parse_matches(lake).select(*names).unionByName(repaired(lake).select(*names)).filter(mg._all_not_null(MATCH_KEY))
    said = rows.groupBy(*MATCH_KEY, "id_file").agg(_pair(*SCORES[:2]).alias("half"), _pair(*SCORES[2:]).alias("final"))
    times = lk.batch_sizes(lake.filter(F.col("model") == LEAGUE)).select("id_file", "timestamp_inserted")
    return said.join(times, "id_file").withColumn("at", F.struct("timestamp_inserted", "id_file"))


def dated(pair: str) -> Column:
    return F.when(F.col(pair).isNotNull(), F.struct(F.col("at"), F.col(f"{pair}.home").alias("home"), F.col(f"{pair}.away").alias("away")))


def score_columns(half: str, final: str) -> list[Column]:
    return [F.col(f"{pair}.{side}").alias(name) for (pair, side), name in zip([(half, "home"), (half, "away"), (final, "home"), (final, "away")], SCORES)]


def rebuilt_matches(lake: DataFrame) -> DataFrame:
    """One row per match that any readable document names, with the batches that its
    scores and its first mention came from."""
    newest = evidence(lake).groupBy(*MATCH_KEY).agg(F.max(dated("half")).alias("half"), F.max(dated("final")).alias("final"), F.min("at").alias("first"))
    scores = score_columns("half", "final")
    return newest.select(
        *MATCH_KEY,
        *scores,
        C.winner(F.col("final.home"), F.col("final.away")).alias("winner"),
        F.col("half.at.id_file").alias("half_id_file"),
        F.col("final.at.id_file").alias("final_id_file"),
        F.col("first.id_file").alias("first_id_file"),
    )


def home_attendance(lake: DataFrame) -> DataFrame:
    """Attendance of each team's home matches per season.  A match takes it from the
    newest batch that gives one, the greatest if that batch gives several."""
    digits = _trimmed(F.replace("attendance", F.lit(","), F.lit("")))
    rows = lk.keep_ok(lk.with_league_status(lk.parsed_league(lake)), ["id_file", *MATCH_KEY, "attendance"])
    counted = rows.filter(mg._all_not_null(MATCH_KEY)).withColumn("n", F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("long"))).filter("n is not null")
    times = lk.batch_sizes(lake.filter(F.col("model") == LEAGUE)).select("id_file", "timestamp_inserted")
    said = counted.groupBy(*MATCH_KEY, "id_file").agg(F.max("n").alias("n")).join(times, "id_file")
    matches = said.groupBy(*MATCH_KEY).agg(F.max(F.struct("timestamp_inserted", "id_file", "n")).alias("newest"))
    return matches.groupBy("season", F.col("home_team").alias("team")).agg(
        F.count("*").alias("n_matches"),
        F.sum("newest.n").alias("total_attendance"),
        F.avg("newest.n").alias("mean_attendance"),
        F.max("newest.n").alias("max_attendance"),
    )
