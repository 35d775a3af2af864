"""Cell cleaning and parsing expressions.

All of these are built-in Spark expressions (JVM side, inside whole-stage
code generation) except ``ascii_fold``, which needs Unicode normalisation
that Spark lacks and runs as an Arrow-batched UDF.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-cell texts that the spreadsheet and CSV readers treat as a missing
# value (compared case-sensitively and untrimmed).  These are the default
# missing-value markers of the pandas readers the loaders were designed around.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Regular expressions that cut fields out of raw cells.
#   weekday: a bracketed word, in any script, with white space after it; the
#         rest of the cell starts with the date.
#   team: the first run of letters, digits, underscores or white space that is
#         followed by one white space and a bracketed (possibly empty) number,
#         e.g. "Union Sur (12)" -> "Union Sur", "Saint-Remy (3)" -> "Remy".
AFTER_WEEKDAY = r"(?Us)\(\w+\)\s(.*)"
LAST_WORD = r"(?Us)\s\S*\z"
TEAM_PATTERN = r"(?U)([\w\s]+)\s\(\d*\)"
# Day, English month (three letters or full name) and year.
DATE_FORMATS = ["d MMM yyyy", "d MMMM yyyy"]


def null_if_token(col: Column) -> Column:
    """NULL when the whole cell is one of the missing-value markers."""
    return F.when(~col.isin(NULL_TOKENS), col)


def _fold_batch(values: pa.Array) -> pa.Array:
    decomposed = pc.utf8_normalize(values, form="NFKD")
    return pc.replace_substring_regex(decomposed, pattern=r"[^\x00-\x7F]", replacement="")


_fold_udf = F.arrow_udf(_fold_batch, T.StringType())


def ascii_fold(col: Column) -> Column:
    """Compatibility decomposition (NFKD), then delete every non-ASCII
    character: ``Unión`` -> ``Union``, ``Łódź`` -> ``odz``; NULL stays NULL."""
    return _fold_udf(col)


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing space characters only (tabs stay)."""
    return F.trim(col)


def date_part(col: Column) -> Column:
    """What a ``Date`` cell holds between its weekday and its last white space
    ("(Sat) 5 Sep 2020 (W36)" gives "5 Sep 2020"), NULL without both."""
    rest = F.regexp_extract(col, AFTER_WEEKDAY, 1)
    return F.nullif(F.when(rest.rlike(LAST_WORD), F.regexp_replace(rest, LAST_WORD, "")), F.lit(""))


def read_date_text(text: Column) -> Column:
    """Read ``day month year`` text (spaces allowed) as a date; NULL when it
    is no calendar date."""
    squeezed = F.trim(F.regexp_replace(text, r"\s+", " "))
    return F.coalesce(*[F.try_to_date(squeezed, fmt) for fmt in DATE_FORMATS])


def parse_match_date(col: Column) -> Column:
    return read_date_text(date_part(col))


def parse_team(col: Column) -> Column:
    """The team name cut from a ``Team 1``/``Team 2`` cell, trimmed of
    spaces; NULL when the cell has no bracketed suffix or the name is empty."""
    return F.nullif(F.trim(F.regexp_extract(col, TEAM_PATTERN, 1)), F.lit(""))


def score_field(col: Column, n: int) -> Column:
    """Field ``n`` (1 or 2) of an ``h-a`` score as an integer, NULL when it
    is no integer."""
    return F.split_part(col, F.lit("-"), F.lit(n)).try_cast(T.IntegerType())


def score_fails(col: Column) -> Column:
    """True when a non-NULL score has a first or second field that is no
    integer (``3``, ``-``, ``2:1``, ``3-0 (awd)``)."""
    return col.isNotNull() & (score_field(col, 1).isNull() | score_field(col, 2).isNull())


def parse_money(col: Column) -> Column:
    """Delete every ``$`` and ``,`` and read the rest as an exact decimal
    rounded half away from zero to 2 places; never through floating point."""
    return F.translate(col, "$,", "").try_cast(T.DecimalType(18, 2))


def money_fails(col: Column) -> Column:
    return col.isNotNull() & parse_money(col).isNull()


def winner(home: Column, away: Column) -> Column:
    """HOME, DRAW or AWAY from a full-time score; NULL if either is NULL."""
    return (
        F.when(home > away, F.lit("HOME"))
        .when(home == away, F.lit("DRAW"))
        .when(home < away, F.lit("AWAY"))
    )


def season_start_year(season: Column) -> Column:
    """The first year of a ``YYYY-YY`` season, NULL for other texts."""
    return F.when(season.rlike(r"^\d{4}-\d{2}$"), F.substring(season, 1, 4).cast("int"))
