"""Ranked lexical search: the documents that match a set of texts best.

Documents are first cut down to postings: how often each holds the terms that
occur in some item.  For each item, the bitmaps of its terms group the documents
by presence mask, the set of the item's terms that a document holds.  All
documents of a mask share an upper bound of their scores.  Masks are evaluated in
falling order of that bound, until no other mask can reach the scores already
found, so most documents are never scored and none is missed.

Scores follow BM25 in whole numbers, so that they are the same on every machine.

Defined results: a term is a run of ASCII letters and digits and of other than
ASCII characters; only A-Z are lower-cased.  A NULL or empty text has no terms.
Items that repeat an id and a text count once.  Repeated documents are ranked
each; those without an id count in the statistics, but are never results.  Equal
scores go to the smaller doc_id.  Without documents or items the result is empty.
Only `doc_id`, `item_id` and `text` are read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import in_small_parts, read_table, texts_as_bytes
from touchline.session import fresh_folder

TOP = 20
ITEM_CHARS = 4_000_000  # text of the items searched together; their terms go to every task
BITMAP_BYTES = 1 << 25
EVALUATED_TOGETHER = 64
_POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"

# Lower-cases A-Z and makes a space of every byte that belongs to no term.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


@dataclass
class Item:
    """An item's terms, by their numbers, with weight times occurrences in the item."""

    terms: np.ndarray
    weights: np.ndarray


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's terms in all, and the numbers and counts of those listed."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        known = shared.value
        for b in batches:
            sizes, ids, counts = [], [], []
            for text in texts_as_bytes(b.column("text")):
                words = terms_of(text)
                found = Counter(map(known.get, words))
                found.pop(None, None)
                held = sorted(found)
                sizes.append(len(words))
                ids.append(np.array(held, np.int32))
                counts.append(np.fromiter(map(found.get, held), np.int32, len(held)))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *x])) for x in (ids, counts)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    path = fresh_folder(docs.sparkSession, "postings")
    docs.select("doc_id", "text").mapInArrow(in_small_parts(count), _POSTINGS).write.parquet(path)
    return docs.sparkSession.read.schema(_POSTINGS).parquet(path)


class Block:
    """The postings of some documents, as bitmaps by term and as score factors."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int, documents: int, total_terms: int):
        self.n_terms, self.doc_ids = n_terms, batch.column("doc_id").to_numpy()
        terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        doc = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
        length = 75 + 25 * batch.column("n").to_numpy() * documents // total_terms
        self.places = doc * n_terms + terms  # rising, since a document's terms are sorted
        self.factors = 1_000_000_000 * counts // (1000 * counts + 12 * length[doc])
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, terms, self.factors)
        self.holds = np.zeros((n_terms, batch.num_rows), bool)
        self.holds[terms, doc] = True

    def masks(self, item: Item) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Upper bounds of the item's distinct masks, falling; the documents in order of
        their masks; and where each mask's documents end."""
        bits = np.packbits(self.holds[item.terms], axis=0).T
        keys = np.ascontiguousarray(bits).view(f"S{bits.shape[1]}").ravel()
        by_mask = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.r_[True, keys[by_mask][1:] != keys[by_mask][:-1]])
        bounds = (item.weights * self.highest[item.terms]) @ self.holds[np.ix_(item.terms, by_mask[starts])]
        order = np.argsort(-bounds, kind="stable")
        ends = np.append(starts[1:], len(keys))
        docs = np.concatenate([by_mask[starts[m] : ends[m]] for m in order]) if len(order) else by_mask
        return bounds[order], docs, np.cumsum((ends - starts)[order])

    def scores(self, item: Item, docs: np.ndarray) -> np.ndarray:
        wanted = docs[:, None] * self.n_terms + item.terms
        at = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
        return np.where(self.places[at] == wanted, self.factors[at], 0) @ item.weights


class Best:
    """The highest scores of an item so far, equal ones by rising doc_id."""

    def __init__(self, top: int):
        self.top, self.scores, self.doc_ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that can still be among the results."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, doc_ids = np.append(self.scores, scores[good]), np.append(self.doc_ids, doc_ids[good])
        order = np.lexsort((doc_ids, -scores))[: self.top]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def search_block(block: Block, item: Item, best: Best) -> None:
    """Evaluate the block's masks for an item until the others are out of reach."""
    bounds, docs, ends = block.masks(item)
    mask = done = 0
    while mask < len(bounds) and bounds[mask] >= best.least:
        # whole masks, enough of them to be worth a call
        mask = max(mask + 1, int(np.searchsorted(ends, done + EVALUATED_TOGETHER)))
        chosen = docs[done : ends[min(mask, len(ends)) - 1]]
        best.add(block.scores(item, chosen), block.doc_ids[chosen])
        done += len(chosen)


def _search(postings: DataFrame, items: list[Item], n_terms: int, documents: int, total_terms: int, top: int) -> DataFrame:
    """The best documents of each item among those that each task reads."""
    shared = postings.sparkSession.sparkContext.broadcast(items)
    rows = max(64, BITMAP_BYTES // max(1, n_terms))

    def search(batches: Iterator[pa.RecordBatch]):
        best = [Best(top) for _ in shared.value]
        for b in batches:
            for at in range(0, b.num_rows, rows):
                block = Block(b.slice(at, rows), n_terms, documents, total_terms)
                if len(block.places):
                    for item, found in zip(shared.value, best):
                        search_block(block, item, found)
        numbers = np.repeat(np.arange(len(best)), [len(x.scores) for x in best])
        columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in ([f.doc_ids for f in best], [f.scores for f in best])]
        yield pa.RecordBatch.from_arrays([pa.array(numbers), *map(pa.array, columns)], ["item", "doc_id", "score"])

    return postings.filter("doc_id is not null").mapInArrow(search, "item long, doc_id long, score long")


def _rank_together(docs: DataFrame, items: pa.Table, top: int) -> DataFrame:
    spark = docs.sparkSession
    held = [Counter(terms_of(t)) for t in texts_as_bytes(items.column("text").combine_chunks())]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*held)))}
    postings = _postings(docs, numbers)
    documents, total_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = dict(zip(frequencies.column("term").to_pylist(), frequencies.column("count").to_pylist()))

    def weighted(terms: Counter) -> Item:
        known = sorted((numbers[t], n) for t, n in terms.items() if numbers[t] in frequency)
        weights = [n * math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[t] + 1))) for t, n in known]
        return Item(np.array([t for t, _ in known], np.int64), np.array(weights, np.int64))

    pairs = [(i, x) for i, x in zip(items.column("item_id").to_pylist(), map(weighted, held)) if len(x.terms)]
    ids = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(pairs)], "item long, item_id long")
    found = _search(postings, [x for _, x in pairs], len(numbers), documents, total_terms, top)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the `top` best documents of each item.

    Items are taken so many at a time that their terms fit every task; each lot
    reads the documents once.
    """
    chosen = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null").distinct()
    lots = (chosen.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS + 1
    lot = F.pmod(F.xxhash64("item_id", "text"), F.lit(lots))
    ranked = [_rank_together(docs, chosen.filter(lot == n).toArrow(), top) for n in range(lots)]
    while len(ranked) > 1:
        ranked = [a.union(b) for a, b in zip(ranked[::2], ranked[1::2])] + ranked[len(ranked) // 2 * 2 :]
    return ranked[0]


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
