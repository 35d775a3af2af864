"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so it
grows with its document, and the containment of a short document in a very long
one can be estimated.  The rule is the same for every text, so the sketch of
several texts together is the union of theirs.

Everything is built from Spark SQL functions.

Defined results: a NULL text counts as empty.  A text of fewer than five words is
one shingle, and so is one without words.  A text of very few shingles can have an
empty sketch: two of those count as alike, one as unlike any other sketch.
Repeated rows are sketched each; of rows that share an id, any can be the next.
An empty table gives an empty result.  Further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import materialise, read_table

SHINGLE_WORDS = 5
ONE_IN = 2
PERCENTILES = 64
ROWS_TOGETHER = 2_000
_HASHES = 1 << 31
BROADCAST_ROWS = 1_000_000


def _named(value: Column, use) -> Column:
    """`use(value)`: transforming a one-element array evaluates what is inside once."""
    return F.transform(F.array(value), use)[0]


def shingles(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Array of the hashes, 31-bit numbers, of all shingles of a text."""
    words = F.transform(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: F.xxhash64(w))

    def hashes(w: Column) -> Column:
        last = F.greatest(F.size(w) - shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle_words)]).bitwiseAND(F.lit(_HASHES - 1)).cast("int"))

    return _named(words, hashes)


def _retained(hashes: Column, one_in: int) -> Column:
    return F.array_sort(F.array_distinct(F.filter(hashes, lambda x: x < _HASHES // one_in)))


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, one_in: int = ONE_IN) -> Column:
    """Sorted array of the retained hashes of a text."""
    return _retained(shingles(text, shingle_words), one_in)


def merged(a: Column, b: Column) -> Column:
    """The sketch of all shingles of two texts, from their sketches."""
    return F.array_sort(F.array_union(a, b))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of the smaller of two texts that the other one
    holds: the share of the smaller sketch that is in the other."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(hashes: Column) -> Column:
    """A sketch as hexadecimal digits, eight for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def _ranges(docs: DataFrame) -> Column:
    """Number of the range of ids a document lies in, rising with the id.  A fixed
    number of percentiles is cut into even parts of a bounded number of rows."""
    rows = docs.count()
    ends = docs.agg(F.percentile_approx("doc_id", [k / PERCENTILES for k in range(PERCENTILES + 1)], 1000)).first()[0]
    if not ends:
        return F.lit(0).cast("long")
    ends = sorted(set(ends))
    parts = rows // (PERCENTILES * ROWS_TOGETHER) + 1
    coarse = sum((F.when(F.col("doc_id") >= e, 1).otherwise(0) for e in ends[1:]), F.lit(0))
    low = F.array(*map(F.lit, ends))[coarse]
    width = F.array(*[F.lit((b - a) // parts + 1) for a, b in zip(ends, [*ends[1:], ends[-1]])])[coarse]
    part = F.greatest(F.lit(0), F.least(F.lit(parts - 1), F.floor((F.col("doc_id") - low) / width)))
    return F.coalesce(coarse * parts + part, F.lit(0)).cast("long")


def with_next(docs: DataFrame) -> DataFrame:
    """`docs` with a column `next`, the struct of the columns of the document with
    the next smaller doc_id; after the smallest comes the greatest.

    Documents move once, to their range of ids.  The first document of each range
    also goes to the range before it, where it ends the order.
    """
    numbered = docs.withColumn("range", _ranges(docs.select("doc_id")))
    heads = materialise(numbered.filter("doc_id is not null").groupBy("range").agg(F.max("doc_id").alias("doc_id")))
    last = heads.agg(F.min("range")).first()[0]
    above = Window.orderBy("range")  # one short row for each range
    guests = heads.select("doc_id", F.coalesce(F.lead("range").over(above), F.lit(last)).alias("guest_of"))
    if heads.count() <= BROADCAST_ROWS:  # two numbers a row; beyond it, Spark picks the join
        guests = F.broadcast(guests)
    placed = numbered.join(guests, "doc_id", "left")
    own, guest = F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("guest_of").alias("range"), F.lit(True).alias("guest"))
    dealt = placed.withColumn("place", F.explode(F.when(F.col("guest_of").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    order = Window.partitionBy("place.range").orderBy("place.guest", F.desc_nulls_last("doc_id"))
    return dealt.withColumn("next", F.lead(F.struct(*docs.columns)).over(order)).filter("not place.guest").select(*docs.columns, "next")


def document_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how like it are those of a text of which
    the second half was replaced, and of the next document."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # texts move without their sketches, which are quicker to make again than to move
    pairs = with_next(docs)
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), half))
    both = pairs.withColumn("edited", edited)
    both = both.withColumns({"hashes": sketch(F.col("text")), "edited_hashes": sketch(F.col("edited")), "next_hashes": sketch(F.col("next.text"))})
    return both.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"),
        as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        containment(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        F.coalesce(containment(F.col("hashes"), F.col("next_hashes")), F.lit(0.0)).alias("near_next"),
    )
