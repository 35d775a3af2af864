"""Sponsorship-terms CSV files as raw text rows.

Files are read with a header, every column as text, doubled quotes inside
quoted values, CRLF line ends, and no trimming, so trailing spaces, ``$``,
``,`` and tokens such as ``NA`` come back exactly as stored.  Columns are found
by the names in each file's header, in whatever order and number they stand.  Each file is
read whole by one task (multi-line mode), which keeps the row order inside a
file for the row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schemas import TERMS_COLUMNS, TERMS_HEADERS

# Fields read of a line at least; wider lines raise it.
LEAST_FIELDS = 100


def scan_csv(spark: SparkSession, folder: str | list[str], glob: str = "*.csv") -> DataFrame:
    """Every data row of every CSV file in ``folder`` (or of the listed files):
    file_name, row_num (1-based after the header) and the cells by header name,
    NULL where a field is empty.  Of columns that share a name, the first counts."""
    paths = folder if isinstance(folder, str) else list(folder)
    lines = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(paths)
    commas = lines.agg(F.max(F.length("value") - F.length(F.replace("value", F.lit(","), F.lit(""))))).first()[0] or 0
    schema = T.StructType([T.StructField(f"field_{i}", T.StringType()) for i in range(max(LEAST_FIELDS, commas + 1))])
    raw = (
        spark.read.schema(schema)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("maxColumns", len(schema) + 1)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .csv(paths)
    )
    # Metadata names are percent-encoded, but for "+", which stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    numbered = raw.select(name.alias("file_name"), F.col("_metadata.file_path").alias("_path"), F.monotonically_increasing_id().alias("_pos"), F.array(*schema.names).alias("_fields"))
    w = Window.partitionBy("_path").orderBy("_pos")
    rows = numbered.withColumn("row_num", F.row_number().over(w) - 1).withColumn("_header", F.first("_fields").over(w)).filter("row_num > 0")
    named = F.filter(F.arrays_zip(F.col("_header").alias("name"), F.col("_fields").alias("text")), lambda c, i: c["name"].isNotNull() & (F.array_position("_header", c["name"]) == i + 1))
    return rows.select("file_name", "row_num", F.map_from_entries(named).alias("cells"))


def terms_rows(scanned: DataFrame) -> DataFrame:
    """Scanned rows in the layout of raw terms rows, empty text as NULL."""
    cells = [F.nullif(F.try_element_at("cells", F.lit(h)), F.lit("")).alias(c) for h, c in zip(TERMS_HEADERS, TERMS_COLUMNS)]
    return scanned.select("file_name", "row_num", *cells)
