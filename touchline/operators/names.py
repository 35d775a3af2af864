"""Team-name audits: how raw cells become team names, and which names the
exact terms join cannot match.  Folding runs only on distinct names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.cleaning import ascii_fold, parse_team

# A cell's bracketed suffix: spaces, "(", digits (possibly none), ")", spaces.
SUFFIX = r" *\(\d*\) *$"


def name_stem(cell: Column) -> Column:
    """The cell without its final bracketed-number part, or trimmed of outer
    spaces when it has none."""
    return F.when(cell.rlike(SUFFIX), F.regexp_replace(cell, SUFFIX, "")).otherwise(F.trim(cell))


def team_name_audit(sheet_rows: DataFrame) -> DataFrame:
    """Per distinct raw name: its folded form, what the name pattern reads
    from it, how many cells carry it, and whether the name is mangled."""
    cells = sheet_rows.select(F.explode(F.array("team_1", "team_2")).alias("cell")).filter(F.col("cell").isNotNull())
    stems = cells.groupBy(name_stem(F.col("cell")).alias("raw_name")).agg(F.count(F.lit(1)).alias("n_cells"))
    folded = stems.withColumn("folded_name", ascii_fold(F.col("raw_name")))
    parsed = folded.withColumn("parsed_name", parse_team(F.concat(F.col("folded_name"), F.lit(" (1)"))))
    mangled = F.col("parsed_name").isNull() | (F.col("parsed_name") != F.col("folded_name"))
    return parsed.select("raw_name", "folded_name", "parsed_name", "n_cells", mangled.alias("mangled"))


def _normalised(name: Column) -> Column:
    return F.trim(F.lower(ascii_fold(name)))


def terms_coverage(matches: DataFrame, terms: DataFrame) -> DataFrame:
    """Names found on one side of the exact terms join only, with the least
    name on the other side that matches after folding, lower-casing and
    trimming."""
    term_names = terms.select(F.col("team").alias("name")).filter(F.col("name").isNotNull()).distinct()
    match_names = (
        matches.select(F.explode(F.array("home_team", "away_team")).alias("name")).filter(F.col("name").isNotNull()).distinct()
    )
    term_names = term_names.withColumn("norm", _normalised(F.col("name")))
    match_names = match_names.withColumn("norm", _normalised(F.col("name")))

    def one_side(names: DataFrame, other: DataFrame, side: str) -> DataFrame:
        only = names.join(other.select("name"), "name", "left_anti")
        best = other.groupBy("norm").agg(F.min("name").alias("candidate"))
        return only.join(best, "norm", "left").select("name", F.lit(side).alias("side"), "candidate")

    return one_side(term_names, match_names, "terms_only").unionByName(one_side(match_names, term_names, "matches_only"))
