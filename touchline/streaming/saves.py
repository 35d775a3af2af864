"""Follow workbooks that are saved again and again under the same paths.

File streams remember paths, so they miss a workbook that is saved a second time.
This job remembers states of files instead: path, time of the save and length.
Every pass lands each state it hasn't seen as a LEAGUE batch of its own and curates
it, in the order of the saves.  What the match table held after each of them is written
as changes, so a pass takes in thousands of saves without a job for each.  Lake, match
table and the list of states change with one switch, so after a stop no save is landed
or curated twice, and none is skipped that is still in the folder.

Storage that keeps old states can offer them in folders named ``saved=<any text>``:
``in/saved=1/a.xlsx`` and ``in/saved=2/a.xlsx`` are two states of ``in/a.xlsx``.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import lake as lk
from touchline.operators import merge as mg
from touchline.plans.landing import load_time
from touchline.plans.rebuild import apply_matches
from touchline.plans.store import TableStore
from touchline.schemas import MATCH_KEY, SCORES
from touchline.sources import workbooks
from touchline.streaming.landing import batch_id


def _new_states(store: TableStore, folder: str) -> DataFrame:
    """The workbook states not landed yet, with batch ids and load times in the
    order of the saves."""
    files = store.spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True).load(folder)
    path = F.regexp_replace("path", "/saved=[^/]*(?=/)", "")
    states = files.groupBy(path.alias("path"), F.col("modificationTime").alias("saved_at"), "length").agg(F.min("path").alias("file"))
    seen = store.read("saves")
    new = states.join(seen, ["path", "saved_at", "length"], "left_anti").join(seen.groupBy("path").agg(F.max("save_no").alias("saves")), "path", "left")
    turn = F.row_number().over(Window.orderBy("saved_at", "path", "length")) - 1  # one short row for each changed file
    nth = F.row_number().over(Window.partitionBy("path").orderBy("saved_at", "length"))
    return new.select(
        "file", "path", "saved_at", "length",
        (F.coalesce("saves", F.lit(0)) + nth).alias("save_no"),
        batch_id(F.col("path"), F.col("saved_at"), F.col("length")).alias("id_file"),
        F.timestamp_add("MICROSECOND", turn, F.lit(load_time())).alias("timestamp_inserted"),
    )


def _written(store: TableStore, groups: DataFrame, status: DataFrame) -> DataFrame:
    """The rows that each good batch writes into the match table, as they stand after
    it, and whether their key was stored before."""
    good = groups.join(status.filter("good").select("id_file", "timestamp_inserted"), "id_file")
    at = F.struct("timestamp_inserted", "id_file")

    def dated(value: str, since: Column) -> Column:
        return F.when(F.col(value).isNotNull(), F.struct(since.alias("at"), F.col(value).alias("value")))

    keyed = good.filter("kind = 1").select(*MATCH_KEY, at.alias("at"), *[dated("v_" + c, at).alias(c) for c in SCORES])
    stored = store.read("league_matches", extra=mg.origins(SCORES)).join(keyed.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_semi")
    before = stored.select(*MATCH_KEY, F.lit(None).cast(keyed.schema["at"].dataType).alias("at"), *[dated(c, F.col("_at_" + c)).alias(c) for c in SCORES])
    order = Window.partitionBy(*MATCH_KEY).orderBy("at")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    after = before.unionByName(keyed).select(*MATCH_KEY, *[F.max(c).over(upto)["value"].alias(c) for c in SCORES], (F.row_number().over(order) > 1).alias("updated"), "at")
    loose = mg.expand_counts(good.filter("kind = 2").select(*MATCH_KEY, *[F.col("g_" + c).alias(c) for c in SCORES], F.lit(False).alias("updated"), at.alias("at"), "n"))
    return after.filter("at is not null").unionByName(loose).select("*", "at.*", F.lit(store.version).alias("since")).drop("at")


def matches_after(store: TableStore, id_file: str) -> DataFrame:
    """The match table as it stood after a merged save had been curated."""
    all_rows = store.read("saved_matches")
    this = all_rows.filter(F.col("id_file") == id_file).select("since", "timestamp_inserted").first()
    rows = all_rows.filter((F.col("since") == this["since"]) & (F.col("timestamp_inserted") <= this["timestamp_inserted"]))
    before = TableStore(store.spark, store.root, this["since"]).read("league_matches")
    full = " and ".join(f"{c} is not null" for c in MATCH_KEY)
    newest = rows.filter(full).groupBy(*MATCH_KEY).agg(F.max_by(F.struct(*SCORES), "timestamp_inserted").alias("row")).select(*MATCH_KEY, "row.*")
    return before.join(newest, MATCH_KEY, "left_anti").unionByName(newest).unionByName(rows.filter(f"not ({full})").select(*MATCH_KEY, *SCORES))


def land_saves(store: TableStore, folder: str) -> int:
    """One pass over ``folder``; returns how many new states it landed.  The store's
    table ``saves`` then tells what became of each."""
    new = mg.materialised(_new_states(store, folder))
    n = new.count()
    if not n:
        return 0
    files = new.select(F.col("file").alias("path"), "id_file", "timestamp_inserted")
    scanned = workbooks.scan_listed(files, keep_path=True).join(files, "path")
    staged = store.stage("lake_docs", lk.league_documents(scanned, F.col("id_file"), F.col("timestamp_inserted")))
    landed = store.read_staged("lake_docs", staged)
    matches, groups, status = apply_matches(store, landed)
    written = store.stage("saved_matches", _written(store, groups, status))
    counts = store.read_staged("saved_matches", written).groupBy("id_file").agg(F.count_if("updated").alias("rows_updated"), F.count_if(~F.col("updated")).alias("rows_inserted"))
    report = new.join(landed.groupBy("id_file").agg(F.count("*").alias("rows")), "id_file", "left").join(status.select("id_file", "good"), "id_file", "left").join(counts, "id_file", "left")
    store.commit(
        appended={
            "lake_docs": staged,
            "saved_matches": written,
            "saves": report.select(
                "path", "saved_at", "length", "save_no", "id_file",
                F.coalesce("rows", F.lit(0)).alias("rows_landed"),
                F.when(F.col("good"), "merged").when(F.col("rows") > 0, "failed").otherwise("none").alias("outcome"),
                *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_updated", "rows_inserted")],
            ),
        },
        seasons={"league_matches": matches} if matches is not None else None,
    )
    return n


def follow(store: TableStore, folder: str, every_seconds: float = 10, go_on: Callable[[], bool] = lambda: True) -> None:
    """Look for new saves until ``go_on`` says no."""
    while go_on():
        if not land_saves(store, folder):
            time.sleep(every_seconds)
