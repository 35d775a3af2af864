"""Audits of the lake and the curated tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.documents import is_object, object_keys, read_fields
from touchline.operators.lake import classified, parsed_league, parsed_terms, with_league_status, with_terms_status
from touchline.operators.merge import materialised
from touchline.schemas import INVEST, LEAGUE, MATCH_KEY, SCORES


def _key_text(cols: list[Column]) -> Column:
    """A natural key as an array of text, dates as yyyy-mm-dd."""
    return F.array(*[c.cast("string") for c in cols])


def _fully_non_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def lake_batch_inventory(lake: DataFrame) -> DataFrame:
    """One row per (id_file, model): newest load time, rows, distinct
    documents, seasons covered (LEAGUE) and documents that would be rejected.

    Distinct documents are counted on a SHA-256 digest of the text, so the
    shuffle carries 32 bytes per document instead of the document.
    """
    rows = classified(lake).select(
        "id_file",
        "model",
        "timestamp_inserted",
        "season",
        F.unhex(F.sha2(F.col("document"), 256)).alias("digest"),
        F.coalesce(F.size("fields") > 0, F.lit(False)).alias("rejected"),
    )
    # Equal texts have equal seasons and reject status, so one group per
    # (batch, text) carries everything; the second level is per batch.
    per_text = rows.groupBy("id_file", "model", "digest").agg(
        F.max("timestamp_inserted").alias("ts"),
        F.count(F.lit(1)).alias("n"),
        F.max("season").alias("season"),
        F.max("rejected").alias("rejected"),
    )
    return per_text.groupBy("id_file", "model").agg(
        F.max("ts").alias("timestamp_inserted"),
        F.sum("n").alias("n_docs"),
        F.count(F.lit(1)).alias("n_distinct_docs"),
        F.array_sort(F.collect_set("season")).alias("seasons"),
        F.coalesce(F.sum(F.when(F.col("rejected"), F.col("n"))), F.lit(0)).alias("n_rejects"),
    )


def lake_field_profile(lake: DataFrame) -> DataFrame:
    """Which top-level keys each model's documents carry, how often, and how
    often their value is JSON null."""
    docs = lake.select(
        "model",
        "id_file",
        F.from_json(F.col("document"), "map<string,string>").alias("m"),
        F.array_distinct(object_keys(F.col("document"))).alias("keys"),
        is_object(F.col("document")).alias("whole"),
    ).filter("whole")
    fields = docs.select("model", "id_file", "m", F.explode("keys").alias("field"))
    is_null = F.try_element_at(F.col("m"), F.col("field")).isNull()
    return fields.groupBy("model", "field").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(is_null).alias("n_null"),
        F.count_distinct("id_file").alias("n_batches"),
    )


def duplicate_landings(lake: DataFrame) -> DataFrame:
    """Batches whose documents, as a multiset of exact texts, equal an
    earlier batch of the same model.

    Each batch is first summarised by its size and two order-independent sums
    of independent 64-bit document hashes, which groups candidate copies
    without shuffling documents.  Batches are ordered by (greatest load time,
    id_file) and the earliest of a group is the original.  Every candidate is
    then confirmed on the texts themselves: per (copy, text) its count must
    equal the original's.  Only candidate batches take part in that check.
    """
    docs = lake.filter(F.col("model").isNotNull())
    h1 = F.xxhash64(F.lit("a"), F.col("document")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("b"), F.col("document")).cast("decimal(38,0)")
    batches = docs.groupBy("model", "id_file").agg(
        F.max("timestamp_inserted").alias("timestamp_inserted"),
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
    )
    order = F.struct("timestamp_inserted", "id_file")
    firsts = batches.groupBy("model", "n_docs", "h1", "h2").agg(F.min_by("id_file", order).alias("first_id_file"))
    candidates = materialised(batches.join(firsts, ["model", "n_docs", "h1", "h2"]).filter(F.col("id_file") != F.col("first_id_file")))
    copies = candidates.select("model", "first_id_file", "id_file")
    involved = copies.unionByName(copies.withColumn("id_file", F.col("first_id_file"))).distinct()
    counts = docs.join(involved, ["model", "id_file"]).groupBy("model", "first_id_file", "document", "id_file").agg(F.count(F.lit(1)).alias("n"))
    # Both batches have as many rows, so equal counts of the copy's texts leave no other text.
    same_text = Window.partitionBy("model", "first_id_file", "document")
    n_first = F.max(F.when(F.col("id_file") == F.col("first_id_file"), F.col("n"))).over(same_text)
    differs = counts.withColumn("n_first", n_first).filter(~F.col("n").eqNullSafe(F.col("n_first"))).select("model", "id_file").distinct()
    confirmed = candidates.join(differs, ["model", "id_file"], "left_anti")
    return confirmed.select("id_file", "model", "timestamp_inserted", "first_id_file", "n_docs")


def unclassified_docs(lake: DataFrame) -> DataFrame:
    """Lake rows without a usable model tag, with a guess from their keys."""
    rows = lake.filter(F.col("model").isNull() | ~F.col("model").isin(LEAGUE, INVEST))
    keys = object_keys(F.col("document"))

    def has(k: str) -> Column:
        return F.coalesce(F.array_contains(keys, k), F.lit(False))

    guess = F.when(has("Team 1") & has("Team 2"), F.lit(LEAGUE)).when(has("Team") & has("Profit per goal"), F.lit(INVEST))
    return rows.select("id_file", "document", "timestamp_inserted", "model", guess.alias("guess"))


def batch_keys(lake: DataFrame) -> DataFrame:
    """Natural keys of every parsed document, per batch: LEAGUE keys fully
    non-NULL (season, date, home, away); INVEST keys non-NULL teams."""
    league = with_league_status(parsed_league(lake)).filter("ok").filter(_fully_non_null(MATCH_KEY))
    league = league.select("id_file", "model", _key_text([F.col(c) for c in MATCH_KEY]).alias("key"))
    terms = with_terms_status(parsed_terms(lake)).filter("ok").filter(F.col("team").isNotNull())
    terms = terms.select("id_file", "model", F.array(F.col("team")).alias("key"))
    return league.unionByName(terms)


def batch_key_violations(lake: DataFrame) -> DataFrame:
    """Keys carried by more than one parsed document of the same batch."""
    g = batch_keys(lake).groupBy("id_file", "model", "key").agg(F.count(F.lit(1)).alias("n_docs"))
    return g.filter(F.col("n_docs") >= 2)


def table_key_violations(matches: DataFrame, terms: DataFrame) -> DataFrame:
    """Duplicate natural keys and NULL required columns in the curated
    tables; NULL key parts never conflict."""
    m = matches.filter(_fully_non_null(MATCH_KEY)).groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    m = m.filter(F.col("n_rows") > 1).select(
        F.lit("league_matches").alias("table_name"),
        F.lit("duplicate_key").alias("kind"),
        _key_text([F.col(c) for c in MATCH_KEY]).alias("key"),
        "n_rows",
    )
    t = terms.filter(F.col("team").isNotNull()).groupBy("team").agg(F.count(F.lit(1)).alias("n_rows"))
    t = t.filter(F.col("n_rows") > 1).select(
        F.lit("sponsor_terms").alias("table_name"), F.lit("duplicate_key").alias("kind"), F.array("team").alias("key"), "n_rows"
    )
    nulls = matches.filter(F.col("season").isNull()).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 0)
    nulls = nulls.select(
        F.lit("league_matches").alias("table_name"), F.lit("null_required").alias("kind"), F.array().cast("array<string>").alias("key"), "n_rows"
    )
    return m.unionByName(t).unionByName(nulls)


def approx_lake_cardinality(lake: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct documents per model and season
    (season read from LEAGUE documents only)."""
    season = F.when(F.col("model") == F.lit(LEAGUE), read_fields(F.col("document"), ["season"])["season"])
    rows = lake.select("model", season.alias("season"), "document")
    return rows.groupBy("model", "season").agg(F.approx_count_distinct("document", rsd).cast("double").alias("approx_distinct_docs"))


def approx_goal_quantiles(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per season, approximate median and 90th percentile of total goals per
    scored match (mergeable quantile sketches; rank error about 1/accuracy)."""
    rows = matches.filter(F.col("final_score_home").isNotNull() & F.col("final_score_away").isNotNull())
    g = (F.col("final_score_home") + F.col("final_score_away")).alias("g")
    q = rows.select("season", g).groupBy("season").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("g", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("season", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


MATCH_COLUMNS = MATCH_KEY + SCORES
