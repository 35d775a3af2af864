"""League tables as CSV files for downstream users.

Cells are written as they are: a header row, no index column, NULL as an
empty field, no trimming of leading or trailing spaces, integers in plain
decimal and decimals with their two places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schemas import STANDINGS_COLUMNS

TEXT_STANDINGS = T.StructType([T.StructField(c, T.StringType()) for c in STANDINGS_COLUMNS])


def _writer(df: DataFrame):
    return (
        df.write.mode("error")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def export_season(table: DataFrame, season: str, folder: str) -> str:
    """Write one season's table (already filtered) as ``season<S>`` below
    ``folder``, sorted by team.  One season's table is bounded by its number
    of teams, so it is written as a single file."""
    wanted = (season or "").strip()
    if not wanted:
        raise ValueError("no season was given")
    path = f"{folder.rstrip('/')}/season{wanted}"
    _writer(table.select(*STANDINGS_COLUMNS).repartition(1).sortWithinPartitions("team")).csv(path)
    return path


def export_all_seasons(table: DataFrame, folder: str) -> str:
    """Write every season's table in its own folder, each file sorted by
    team, with the season column kept inside the files (the folder is named
    from a copy of it)."""
    path = f"{folder.rstrip('/')}/seasons"
    out = table.select(*STANDINGS_COLUMNS, F.col("season").alias("season_folder"))
    out = out.repartition("season_folder").sortWithinPartitions("season_folder", "team")
    _writer(out).partitionBy("season_folder").csv(path)
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported tables back as text (empty fields as NULL)."""
    return (
        spark.read.schema(TEXT_STANDINGS)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("recursiveFileLookup", "true")
        .csv(path)
    )
