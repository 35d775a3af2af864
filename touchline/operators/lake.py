"""The document lake: landing rows as documents, finding batches and parsing
documents back into typed rows.

Each document is parsed once with ``from_json`` into a struct of the keys its
model uses; match rows, terms rows and rejects are all projections of that
one parse, so the three views always partition the documents exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import cleaning as C
from touchline.functions.documents import INVEST_KEYS, LEAGUE_KEYS, is_object, read_fields
from touchline.schemas import (
    INVEST,
    LEAGUE,
    MATCH_KEY,
    SCORES,
    TERMS_COLUMNS,
    TERMS_HEADERS,
    WORKBOOK_COLUMNS,
    WORKBOOK_HEADERS,
)

BATCH_ORDER = ["timestamp_inserted", "id_file"]


def batch_order(prefix: str = "") -> Column:
    """Load order of batches: load time, then batch id."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in BATCH_ORDER])


# ---------------------------------------------------------------- landing


def _cells(rows: DataFrame, headers: list[str], columns: list[str]) -> Column:
    """A raw row's cells by header name.  Rows scanned from files have all their
    columns in ``cells``; raw-row tables have the known ones."""
    if "cells" in rows.columns:
        return F.col("cells")
    known = [(h, c) for h, c in zip(headers, columns) if c in rows.columns]
    return F.create_map(*[x for h, c in known for x in (F.lit(h), F.col(c))])


def _filled(_: Column, text: Column) -> Column:
    """Whether a cell holds more than a missing-value marker."""
    return C.null_if_token(text).isNotNull()


def league_documents(rows: DataFrame, id_file: str | Column, loaded_at: Column) -> DataFrame:
    """Turn raw workbook rows into one LEAGUE batch of the lake.

    Every column is kept under its header name.  Missing-value markers become
    NULL, both team cells are folded to ASCII and the season is the sheet name
    exactly, whatever the sheet itself says.  NULLs are left out of a document.
    """
    own = ["Team 1", "Team 2", "season"]
    cells = _cells(rows, WORKBOOK_HEADERS, WORKBOOK_COLUMNS)
    teams = [C.ascii_fold(C.null_if_token(F.try_element_at(cells, F.lit(t)))) for t in own[:2]]
    others = F.map_filter(cells, lambda name, text: ~name.isin(own) & _filled(name, text))
    known = F.map_from_arrays(F.array(*map(F.lit, own)), F.array(*teams, F.col("sheet_name")))
    return _stamp(rows, F.to_json(F.map_concat(others, F.map_filter(known, lambda _, text: text.isNotNull()))), id_file, loaded_at, LEAGUE)


def terms_documents(rows: DataFrame, id_file: str | Column, loaded_at: Column) -> DataFrame:
    """Turn raw terms CSV rows into one INVEST batch; every column is kept under its
    header name, its text exactly, apart from missing-value markers becoming NULL."""
    return _stamp(rows, F.to_json(F.map_filter(_cells(rows, TERMS_HEADERS, TERMS_COLUMNS), _filled)), id_file, loaded_at, INVEST)


def _stamp(rows: DataFrame, doc: Column, id_file: str | Column, loaded_at: Column, model: str) -> DataFrame:
    # One batch id and one load time per landed file, never per row.
    batch = F.lit(id_file) if isinstance(id_file, str) else id_file
    return rows.select(
        batch.alias("id_file"),
        doc.alias("document"),
        loaded_at.cast("timestamp").alias("timestamp_inserted"),
        F.lit(model).alias("model"),
    )


# ---------------------------------------------------------------- batches


def batch_sizes(lake: DataFrame) -> DataFrame:
    """One row per (model, id_file): its greatest load time and row count."""
    return lake.groupBy("model", "id_file").agg(
        F.max("timestamp_inserted").alias("timestamp_inserted"),
        F.count(F.lit(1)).alias("n_docs"),
    )


def latest_batch(lake: DataFrame) -> DataFrame:
    """Each non-NULL model's newest batch: greatest load time, then greatest
    batch id.  Counting per batch first keeps the shuffle to one row per
    batch and map task."""
    sizes = batch_sizes(lake.filter(F.col("model").isNotNull()))
    newest = sizes.groupBy("model").agg(F.max_by(F.struct("id_file", "timestamp_inserted", "n_docs"), batch_order()).alias("b"))
    return newest.select("model", "b.id_file", "b.timestamp_inserted", "b.n_docs")


def newest_batch_rows(lake: DataFrame, model: str) -> DataFrame:
    """The lake rows of one model's newest batch (empty if it has none)."""
    rows = lake.filter(F.col("model") == F.lit(model))
    newest = latest_batch(rows).select("id_file")
    return rows.join(newest, "id_file", "left_semi")


# ---------------------------------------------------------------- parsing


def parsed_league(lake: DataFrame) -> DataFrame:
    """LEAGUE documents with typed fields and their failure flags.

    Columns: the lake columns, the typed match columns, ``is_object`` and the
    four failure flags used by ``league_rejects``.
    """
    docs = lake.filter(F.col("model") == F.lit(LEAGUE))
    f = read_fields(F.col("document"), LEAGUE_KEYS)
    docs = docs.select("id_file", "document", "timestamp_inserted", "model", f.alias("f"), is_object(F.col("document")).alias("is_object"))
    date_text = C.date_part(F.col("f.Date"))
    match_date = C.read_date_text(date_text)
    return docs.select(
        "id_file",
        "document",
        "timestamp_inserted",
        "model",
        "is_object",
        F.col("f.season").alias("season"),
        match_date.alias("match_date"),
        C.parse_team(F.col("f.`Team 1`")).alias("home_team"),
        C.parse_team(F.col("f.`Team 2`")).alias("away_team"),
        C.score_field(F.col("f.HT"), 1).alias("half_score_home"),
        C.score_field(F.col("f.HT"), 2).alias("half_score_away"),
        C.score_field(F.col("f.FT"), 1).alias("final_score_home"),
        C.score_field(F.col("f.FT"), 2).alias("final_score_away"),
        F.col("f.season").isNull().alias("bad_season"),
        (date_text.isNotNull() & match_date.isNull()).alias("bad_date"),
        C.score_fails(F.col("f.HT")).alias("bad_ht"),
        C.score_fails(F.col("f.FT")).alias("bad_ft"),
        F.col("f.Attendance").alias("attendance"),
    )


def parsed_terms(lake: DataFrame) -> DataFrame:
    """INVEST documents with typed fields and their failure flags."""
    docs = lake.filter(F.col("model") == F.lit(INVEST))
    f = read_fields(F.col("document"), INVEST_KEYS)
    docs = docs.select("id_file", "document", "timestamp_inserted", "model", f.alias("f"), is_object(F.col("document")).alias("is_object"))
    inv = F.col("f.`Investment required`")
    prof = F.col("f.`Profit per goal`")
    return docs.select(
        "id_file",
        "document",
        "timestamp_inserted",
        "model",
        "is_object",
        C.trim_spaces(F.col("f.Team")).alias("team"),
        C.parse_money(prof).alias("profit"),
        C.parse_money(inv).alias("investment"),
        C.money_fails(inv).alias("bad_investment"),
        C.money_fails(prof).alias("bad_profit"),
    )


def _league_ok() -> Column:
    return F.col("is_object") & ~(F.col("bad_season") | F.col("bad_date") | F.col("bad_ht") | F.col("bad_ft"))


def _terms_ok() -> Column:
    return F.col("is_object") & ~(F.col("bad_investment") | F.col("bad_profit"))


def league_failures() -> Column:
    """Failing keys of a parsed LEAGUE document, in a fixed order."""
    named = [("season", "bad_season"), ("Date", "bad_date"), ("HT", "bad_ht"), ("FT", "bad_ft")]
    listed = F.filter(F.array(*[F.when(F.col(flag), F.lit(key)) for key, flag in named]), lambda x: x.isNotNull())
    return F.when(~F.col("is_object"), F.array(F.lit("document"))).otherwise(listed)


def terms_failures() -> Column:
    named = [("Investment required", "bad_investment"), ("Profit per goal", "bad_profit")]
    listed = F.filter(F.array(*[F.when(F.col(flag), F.lit(key)) for key, flag in named]), lambda x: x.isNotNull())
    return F.when(~F.col("is_object"), F.array(F.lit("document"))).otherwise(listed)


def with_league_status(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("ok", _league_ok())


def with_terms_status(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("ok", _terms_ok())


MATCH_OUT = ["id_file"] + MATCH_KEY + SCORES


def keep_ok(docs: DataFrame, cols: list[str], ok: Column | None = None) -> DataFrame:
    """Rows where ``ok`` (default: the ``ok`` column) holds, projected to
    ``cols`` (names or columns).

    A plain filter would be pushed below the parsing projection and parse
    every document twice, once for the flag and once for the output; emitting
    the row from a generator keeps the flag and the values in one projection,
    where shared expressions are computed once.
    """
    cond = F.col("ok") if ok is None else ok
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return docs.select(F.inline(F.when(cond, F.array(row))))


def parse_matches(lake: DataFrame) -> DataFrame:
    """Typed match rows of every LEAGUE document that parses, with its batch."""
    return keep_ok(parsed_league(lake), MATCH_OUT, _league_ok())


def parse_terms(lake: DataFrame) -> DataFrame:
    """Typed sponsorship terms of every INVEST document that parses."""
    return keep_ok(parsed_terms(lake), ["id_file", "team", "profit", "investment"], _terms_ok())


def classified(lake: DataFrame) -> DataFrame:
    """Every lake row once, with the LEAGUE season and the failing keys of
    LEAGUE and INVEST documents (empty for documents that parse, NULL for
    other models) - one scan and one JSON parse for both models."""
    keys = LEAGUE_KEYS + [k for k in INVEST_KEYS if k not in LEAGUE_KEYS]
    f = read_fields(F.col("document"), keys)
    docs = lake.select("id_file", "document", "timestamp_inserted", "model", f.alias("f"), is_object(F.col("document")).alias("is_object"))
    date_text = C.date_part(F.col("f.Date"))
    flagged = docs.select(
        "id_file",
        "document",
        "timestamp_inserted",
        "model",
        "is_object",
        F.col("f.season").alias("season"),
        F.col("f.season").isNull().alias("bad_season"),
        (date_text.isNotNull() & C.read_date_text(date_text).isNull()).alias("bad_date"),
        C.score_fails(F.col("f.HT")).alias("bad_ht"),
        C.score_fails(F.col("f.FT")).alias("bad_ft"),
        C.money_fails(F.col("f.`Investment required`")).alias("bad_investment"),
        C.money_fails(F.col("f.`Profit per goal`")).alias("bad_profit"),
    )
    is_league = F.col("model") == F.lit(LEAGUE)
    is_invest = F.col("model") == F.lit(INVEST)
    return flagged.select(
        "id_file",
        "document",
        "timestamp_inserted",
        "model",
        F.when(is_league, F.col("season")).alias("season"),
        F.when(is_league, league_failures()).when(is_invest, terms_failures()).alias("fields"),
    )


def parse_rejects(lake: DataFrame) -> DataFrame:
    """Documents of both models that fail to parse, naming every failing key
    (or ``document`` when the text is no JSON object)."""
    rejected = F.coalesce(F.size("fields") > 0, F.lit(False))
    return keep_ok(classified(lake), ["id_file", "model", "document", "fields"], rejected)
