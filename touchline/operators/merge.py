"""Upserts of parsed batches into the curated tables.

Curating a batch follows three rules: a batch that fails validation changes
nothing; a parsed row whose key equals a stored key updates that stored row,
each value taking the new one unless it is NULL; every other parsed row is
inserted.  Nothing is deleted.

Two formulations are provided:

* ``upsert`` merges one batch into a stored table with a full outer join on
  the key; callers give it the seasons that the batch touches.
* ``replay_groups`` applies any number of batches, in load order, in one
  aggregation: because each good batch holds a key at most once and an
  update keeps old values where the new one is NULL, the value a key ends
  with is its last non-NULL value in load order.  Rows with a NULL key part
  never match and are inserted once per good batch that carries them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.lake import keep_ok, parsed_league, parsed_terms, with_league_status, with_terms_status
from touchline.schemas import LEAGUE, MATCH_KEY, SCORES
from touchline.session import shared_root

# What a merge notes beside each row it wrote: the batch, whether the row was updated
# or inserted, and by which of the batch's rows.
MERGE_MARKS = "_batch string, _matched boolean, _inserted boolean, _uid long"
TERMS_KEY = ["team"]
TERMS_VALUES = ["profit", "investment"]


def _all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ------------------------------------------------------------ validation


def _batch_status(docs: DataFrame, key: Column, extra_bad: Column) -> DataFrame:
    """Per batch: load time, parsed rows, rejects, NULL seasons, keys held
    twice, and ``good``.

    One scan and two aggregations: first per (batch, key) - rows without a
    usable key share one group per batch - then per batch.  Both are partial
    aggregations, so a batch holding a large share of the lake is never
    gathered into one task.
    """
    per_key = docs.groupBy("id_file", key.alias("_key")).agg(
        F.max("timestamp_inserted").alias("ts"),
        F.count_if("ok").alias("n_ok"),
        F.count_if(~F.col("ok")).alias("n_bad"),
        F.count_if(extra_bad).alias("n_null_season"),
    )
    per = per_key.groupBy("id_file").agg(
        F.max("ts").alias("timestamp_inserted"),
        F.sum("n_ok").alias("n_parsed"),
        F.sum("n_bad").alias("n_rejects"),
        F.sum("n_null_season").alias("null_seasons"),
        F.count_if(F.col("_key").isNotNull() & (F.col("n_ok") > 1)).alias("dup_keys"),
    )
    good = (F.col("n_rejects") == 0) & (F.col("null_seasons") == 0) & (F.col("dup_keys") == 0)
    return per.withColumn("good", good)


def league_status_of(docs: DataFrame, null_safe: bool = False) -> DataFrame:
    """Batch validity from parsed LEAGUE documents (with ``ok``)."""
    usable = F.col("ok") if null_safe else (F.col("ok") & _all_not_null(MATCH_KEY))
    key = F.when(usable, F.struct(*[F.col(c) for c in MATCH_KEY]))
    return _batch_status(docs, key, F.col("season").isNull())


def terms_status_of(docs: DataFrame) -> DataFrame:
    key = F.when(F.col("ok") & F.col("team").isNotNull(), F.col("team"))
    return _batch_status(docs, key, F.lit(False))


def league_batch_status(lake: DataFrame, null_safe: bool = False) -> DataFrame:
    """Validity of every LEAGUE batch: bad when a document fails to parse,
    has a NULL season, or shares a fully non-NULL key with another parsed
    document of the batch (with ``null_safe``, keys with NULL parts compare
    equal too)."""
    return league_status_of(with_league_status(parsed_league(lake)), null_safe)


def parsed_batch(lake: DataFrame, model: str) -> DataFrame:
    """Parsed documents of ``lake`` (one batch) with their ``ok`` flag,
    written once with a reliable checkpoint so validation and the merge read
    the parse instead of repeating it."""
    if model == LEAGUE:
        docs = with_league_status(parsed_league(lake)).select("id_file", "timestamp_inserted", "ok", *MATCH_KEY, *SCORES)
    else:
        docs = with_terms_status(parsed_terms(lake)).select("id_file", "timestamp_inserted", "ok", *TERMS_KEY, *TERMS_VALUES)
    return materialised(docs)


def league_rows(lake: DataFrame) -> DataFrame:
    """Parsed match rows of every LEAGUE document that parses, with its batch
    and load time."""
    return keep_ok(with_league_status(parsed_league(lake)), ["id_file", "timestamp_inserted", *MATCH_KEY, *SCORES])


def terms_rows(lake: DataFrame) -> DataFrame:
    return keep_ok(with_terms_status(parsed_terms(lake)), ["id_file", "timestamp_inserted", *TERMS_KEY, *TERMS_VALUES])


# ------------------------------------------------------------ one batch


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: list[str],
    values: list[str],
    null_safe: bool = False,
) -> DataFrame:
    """Merge validated ``updates`` (keys unique within them) into ``target``.

    Output: the target's columns plus ``_matched`` (a target row that was
    updated), ``_inserted`` (a parsed row that was added) and ``_uid`` (the
    parsed row that touched it).
    """
    cols = keys + values
    u = updates.select(*cols).withColumn("_uid", F.monotonically_increasing_id())
    apart = None
    if not null_safe:
        # A key with a NULL part never equals another key, so such rows skip
        # the join: stored ones stay as they are, parsed ones are inserted.
        # This also keeps rows sharing NULL key parts from crowding one task.
        full = _all_not_null(keys)
        kept = target.filter(~full).select(*cols, F.lit(False).alias("_matched"), F.lit(False).alias("_inserted"), F.lit(None).cast("long").alias("_uid"))
        apart = kept.unionByName(u.filter(~full).select(*cols, F.lit(False).alias("_matched"), F.lit(True).alias("_inserted"), "_uid"))
        target, u = target.filter(full), u.filter(full)
    t = target.select(*cols).withColumn("_t", F.lit(True))
    uu = u.select(*[F.col(c).alias("u_" + c) for c in cols], "_uid").withColumn("_u", F.lit(True))
    cond = F.lit(True)
    for k in keys:
        left, right = t[k], uu["u_" + k]
        cond = cond & (left.eqNullSafe(right) if null_safe else (left == right))
    out = t.join(uu, cond, "full").select(
        *[F.when(F.col("_t").isNotNull(), F.col(k)).otherwise(F.col("u_" + k)).alias(k) for k in keys],
        *[F.coalesce(F.col("u_" + v), F.col(v)).alias(v) for v in values],
        (F.col("_t").isNotNull() & F.col("_u").isNotNull()).alias("_matched"),
        F.col("_t").isNull().alias("_inserted"),
        F.col("_uid"),
    )
    return out if apart is None else out.unionByName(apart)


def merge_counts(merged: DataFrame) -> DataFrame:
    """Parsed rows that updated a stored row, and parsed rows inserted."""
    return merged.agg(
        F.count_distinct(F.when(F.col("_matched"), F.col("_uid"))).alias("rows_updated"),
        F.count_if("_inserted").alias("rows_inserted"),
    )


# ------------------------------------------------------------ one pass


def batch_groups(docs: DataFrame, keys: list[str], values: list[str], null_season: Column) -> DataFrame:
    """One aggregation of parsed documents that serves both batch validation
    and replay.

    Groups are (batch, kind, ...): kind 1 is a parsed row with a fully
    non-NULL key, grouped by that key (``n`` > 1 means the key repeats in the
    batch); kind 2 is a parsed row with a NULL key part, grouped by all its
    values and counted, so repeats survive as ``n``; kind 0 gathers the
    batch's rejects.  Validation and replay both read this result, so Spark
    parses and shuffles the documents once and reuses that exchange.
    """
    full = F.col("ok") & _all_not_null(keys)
    kind = F.when(full, F.lit(1)).when(F.col("ok"), F.lit(2)).otherwise(F.lit(0))
    group = [F.when(F.col("ok"), F.col(k)).alias(k) for k in keys] + [F.when(F.col("ok") & ~full, F.col(v)).alias("g_" + v) for v in values]
    return docs.groupBy("id_file", kind.alias("kind"), *group).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("timestamp_inserted").alias("ts"),
        F.count_if(null_season).alias("n_null_season"),
        # Keyed groups that are applied hold one row, so max is that row's value.
        *[F.max(F.when(full, F.col(v))).alias("v_" + v) for v in values],
    )


def status_from_groups(groups: DataFrame) -> DataFrame:
    """Per batch validity from ``batch_groups``: bad with any reject, NULL
    season or repeated key."""
    kind, n = F.col("kind"), F.col("n")
    per = groups.groupBy("id_file").agg(
        F.max("ts").alias("timestamp_inserted"),
        F.coalesce(F.sum(F.when(kind != 0, n)), F.lit(0)).alias("n_parsed"),
        F.coalesce(F.sum(F.when(kind == 0, n)), F.lit(0)).alias("n_rejects"),
        F.sum("n_null_season").alias("null_seasons"),
        F.count_if((kind == 1) & (n > 1)).alias("dup_keys"),
    )
    good = (F.col("n_rejects") == 0) & (F.col("null_seasons") == 0) & (F.col("dup_keys") == 0)
    return per.withColumn("good", good)


COPIES_PER_TASK = 100_000


def expand_counts(groups: DataFrame, count: str = "n", chunk: int = COPIES_PER_TASK) -> DataFrame:
    """One row per counted copy.  A group with many copies is first cut into
    chunks of at most ``chunk`` copies that are spread over tasks, so no task
    has to emit a hot group alone."""
    cols = [c for c in groups.columns if c != count]
    n = F.col(count)
    parts = groups.select(*cols, n, F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))).alias("_part"))
    spread = parts.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_part")))
    copies = F.least(F.lit(chunk), n - F.col("_part") * chunk).cast("int")
    return spread.select(*cols, F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")).drop("_copy")


def origins(values: list[str]) -> str:
    """Bookkeeping columns that hold the batch each value came from."""
    return ", ".join(f"_at_{v} struct<timestamp_inserted: timestamp, id_file: string>" for v in values)


def replay_groups(groups: DataFrame, status: DataFrame, keys: list[str], values: list[str], state: DataFrame | None = None) -> DataFrame:
    """Apply every good batch in (load time, id_file) order to ``state``
    (empty when None): keyed rows end with their last non-NULL value per
    column, rows with a NULL key part are inserted once per good batch and
    repeat.

    Each value keeps the batch it came from in a column of ``origins``, so batches
    can be applied in any order of arrival: an older one never overrides a newer.
    Values of unknown origin are the oldest.
    """
    good = status.filter("good").select("id_file", "timestamp_inserted")  # one load time per batch
    applied = groups.join(good, "id_file")

    def dated(value: str, at: Column) -> Column:
        return F.when(F.col(value).isNotNull(), F.struct(at.alias("at"), F.col(value).alias("value")))

    order = F.struct("timestamp_inserted", "id_file")
    keyed = applied.filter(F.col("kind") == 1).select(*keys, *[dated("v_" + v, order).alias(v) for v in values])
    loose = expand_counts(applied.filter(F.col("kind") == 2).select(*keys, *[F.col("g_" + v).alias(v) for v in values], "n"))
    if state is not None:
        full = _all_not_null(keys)
        keyed = state.filter(full).select(*keys, *[dated(v, F.col("_at_" + v)).alias(v) for v in values]).unionByName(keyed)
        loose = state.filter(~full).select(*keys, *values).unionByName(loose)
    final = keyed.groupBy(*keys).agg(*[F.max(v).alias(v) for v in values])
    final = final.select(*keys, *[F.col(f"{v}.value").alias(v) for v in values], *[F.col(f"{v}.at").alias("_at_" + v) for v in values])
    return final.unionByName(loose, allowMissingColumns=True)


def league_groups(lake: DataFrame, materialise: bool = True) -> DataFrame:
    """``batch_groups`` of the LEAGUE documents.

    Validation and replay read the groups several times with different
    columns, so Spark would parse the lake once per reader.  With
    ``materialise`` the groups - far smaller than the documents - are written
    once with a reliable checkpoint (to ``spark.checkpoint.dir``), which also
    cuts the lineage so a lost executor never re-parses the lake.
    """
    docs = with_league_status(parsed_league(lake))
    groups = batch_groups(docs, MATCH_KEY, SCORES, F.col("season").isNull())
    return materialised(groups) if materialise else groups


def terms_groups(lake: DataFrame, materialise: bool = True) -> DataFrame:
    docs = with_terms_status(parsed_terms(lake))
    groups = batch_groups(docs, TERMS_KEY, TERMS_VALUES, F.lit(False))
    return materialised(groups) if materialise else groups


def materialised(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def replay_league(lake: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """The match table after applying every LEAGUE batch of ``lake``."""
    groups = league_groups(lake)
    return replay_groups(groups, status_from_groups(groups), MATCH_KEY, SCORES, state)


def replay_terms(lake: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """The terms table after applying every INVEST batch of ``lake``."""
    groups = terms_groups(lake)
    return replay_groups(groups, status_from_groups(groups), TERMS_KEY, TERMS_VALUES, state)
