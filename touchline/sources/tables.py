"""Parquet tables of the raw, lake and curated layers, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Tables whose rows are parsed with JSON and regular expressions; when their
# files yield too few scan tasks to use the cluster, rows are spread first.
PARSED_TABLES = {"lake_docs"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the session's parallelism when the scan has
    fewer than half as many partitions (a few large row groups).  Inputs with
    many files keep their scan partitions and pay no shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables with its fixed schema (no inference)."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
    return spread(df) if name in PARSED_TABLES else df


def read_paths(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Read a table stored as several Parquet locations (for example the
    given lake plus batches appended to it) as one DataFrame."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)
