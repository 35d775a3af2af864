"""Rebuild the curated tables from the lake alone, and quarantine rejects.

``replay_into`` applies every lake batch that the store's tables do not hold yet.
A ledger lists the applied batches, and each stored value knows the batch it came
from, so batches that land late take their place in load order: whatever the order
of arrival, the tables end as a full replay would leave them.  Tables and ledger
change with one switch, so after a stop no batch is applied twice or skipped.
Only the seasons that new batches touch are read and written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import lake as lk
from touchline.operators import merge as mg
from touchline.operators import recovery as rc
from touchline.operators.standings import with_winner
from touchline.plans.curation import open_store
from touchline.plans.store import TableStore
from touchline.schemas import INVEST, LEAGUE, MATCH_KEY, SCORES
from touchline.session import fresh_folder
from touchline.sources.tables import read_table


def apply_matches(store: TableStore, lake: DataFrame) -> tuple[DataFrame | None, DataFrame, DataFrame]:
    """The seasons that the LEAGUE batches of ``lake`` touch, as they stand after
    applying the good ones (None if there are none), with the batches' parsed
    groups and their validity.  Nothing is written to the store."""
    groups = mg.league_groups(lake)
    status = mg.status_from_groups(groups)
    touched = groups.join(status.filter("good"), "id_file", "left_semi").select("season").distinct()
    seasons = [r["season"] for r in touched.collect()]
    if not seasons:
        return None, groups, status
    state = store.read("league_matches", seasons, extra=mg.origins(SCORES))
    return mg.replay_groups(groups, status, MATCH_KEY, SCORES, state), groups, status


def replay_into(store: TableStore, lake: DataFrame) -> int:
    """Apply the batches of both models that the store doesn't hold yet; returns
    how many there were."""
    batches = lake.filter(F.col("model").isin(LEAGUE, INVEST)).select("model", "id_file").distinct()
    pending = mg.materialised(batches.join(store.read("applied_batches"), ["model", "id_file"], "left_anti"))
    n = pending.count()
    if not n:
        return 0
    rows = lake.join(pending, ["model", "id_file"], "left_semi")
    matches, _, _ = apply_matches(store, rows)
    terms = mg.replay_terms(rows, state=store.read("sponsor_terms", extra=mg.origins(mg.TERMS_VALUES)))
    store.commit(
        replaced={"sponsor_terms": terms},
        seasons={"league_matches": matches} if matches is not None else None,
        appended={"applied_batches": pending},
    )
    return n


def replay_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both curated tables from the lake of ``folder`` into a new
    store and return the rebuilt match table with winner."""
    store = TableStore(spark, fresh_folder(spark, "replay"))
    store.init_empty(["league_matches", "sponsor_terms", "applied_batches"])
    replay_into(store, read_table(spark, folder, "lake_docs"))
    return with_winner(store.read("league_matches"))


def write_quarantine(rejects: DataFrame, folder: str) -> str:
    """Write documents that fail to parse to a quarantine table beside the lake, one
    folder per model and batch; returns its path.  A rerun replaces what it wrote of
    the same batches before."""
    path = f"{folder.rstrip('/')}/lake_rejects"
    rejects = rejects.withColumns({"of_model": F.col("model"), "of_batch": F.col("id_file")})
    rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("of_model", "of_batch").parquet(path)
    return path


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    schema = "id_file string, model string, document string, fields array<string>"
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the failing documents of the lake in ``folder`` and return
    the quarantine table."""
    return read_quarantine(spark, write_quarantine(lk.parse_rejects(read_table(spark, folder, "lake_docs")), fresh_folder(spark, "quarantine")))


def land_repaired(store: TableStore, rejects: DataFrame | None = None) -> int:
    """Land the documents that can be repaired again, in the usual form, as one batch
    for each batch they came from; the originals stay.  Every new document names its
    original, and originals that were landed again before are left out.  ``rejects``
    are the lake's, if they are known already.  Returns how many documents were landed."""
    lake = store.read("lake_docs")
    rows = rc.repaired(lake) if rejects is None else rc.repaired_rejects(rejects)
    link = F.concat_ws(" ", "id_file", F.sha2("document", 256))
    done = lake.filter((F.col("model") == LEAGUE) & F.contains("document", F.lit(rc.LINK))).select(F.get_json_object("document", f"$['{rc.LINK}']").alias("link")).filter("link is not null").distinct()
    new_id = F.concat(F.lit("repaired-"), F.col("id_file"))
    new = rows.withColumn("link", link).join(done, "link", "left_anti").select(
        new_id.alias("id_file"), rc.rewritten(rows).alias("document"), F.current_timestamp().alias("timestamp_inserted"), F.lit(LEAGUE).alias("model")
    )
    staged = store.stage("lake_docs", new)
    n = store.read_staged("lake_docs", staged).count()
    if n:
        store.commit(appended={"lake_docs": staged})
    return n


def repair_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Land the rejected match documents that can be repaired again, keep the others in
    quarantine, and return the repaired rows with their original batches."""
    store = open_store(spark, folder)
    rejects = mg.materialised(lk.parse_rejects(store.read("lake_docs")))
    land_repaired(store, rejects)
    rows = rc.repaired_rejects(rejects)
    lost = rejects.join(rows.select("id_file", "document").distinct(), ["id_file", "document"], "left_anti")
    write_quarantine(lost, fresh_folder(spark, "quarantine"))
    return rows.select("id_file", *MATCH_KEY, *SCORES)


def rebuild_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Write the match table that all readable documents give, and return it."""
    path = fresh_folder(spark, "rebuilt-matches")
    rc.rebuilt_matches(read_table(spark, folder, "lake_docs")).write.parquet(path)
    return spark.read.parquet(path)
