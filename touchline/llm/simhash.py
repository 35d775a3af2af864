"""Near-duplicate groups by SimHash, with candidates from the pigeonring rule.

A 64-bit fingerprint is seen as a ring of four 16-bit segments.  If two
fingerprints differ in at most three bits, some segment is equal in both and,
going on around the ring from it, any chain of k segments differs in at most
3k/4 bits, rounded down.  The first segment and one half of the second (which
may differ in one bit, hence one of its halves is equal) form the join key; the
longer chains then prune candidates before the full distance is taken.

Equal fingerprints are one node from the start.  A key that very many different
fingerprints share is dealt into blocks, every two of which meet in one task, so
no task holds the whole group; a task returns a spanning forest, not all pairs.

Defined results: a NULL text counts as empty; texts without words have the
fingerprint 0 and are linked like any other; documents with NULL ids take part,
but give their group no name; a group of only such has a NULL component.
Repeated rows stay repeated.  Other columns of the documents are not read.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import chunks, in_small_parts, materialise, read_table, texts_as_bytes
from touchline.llm.graph import components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = 4
BLOCK = 2048


def simhash(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints as unsigned 64-bit numbers."""
    out = np.zeros(len(texts), dtype=np.uint64)
    for i, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        k = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[j:] for j in range(k))))
        n = len(words) - k + 1
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64, count=n)
        ones = np.zeros(64, dtype=np.int64)
        for at in range(0, n, 1 << 14):
            part = hashes[at : at + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > n).view(">u8")[0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a long with the same bits) of every document."""

    def measure(batches):
        for b in batches:
            texts = texts_as_bytes(b.column("text"))
            found = [simhash(texts[lo:hi], shingle_words) for lo, hi in chunks(texts)]
            values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id").cast(pa.int64()), pa.array(values)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(in_small_parts(measure), "doc_id long, fingerprint long")


def _ring_masks() -> np.ndarray:
    """For each first segment, the bits of the chains of two, three and four
    segments that start there; segment 0 holds the highest bits."""
    part = [0xFFFF << (48 - 16 * i) for i in range(SEGMENTS)]
    return np.array([[sum(part[(i + j) % SEGMENTS] for j in range(length)) for length in range(2, SEGMENTS + 1)] for i in range(SEGMENTS)], dtype=np.uint64)


_RING = _ring_masks()


def _forest(unit: np.ndarray, segment: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near pairs within each unit, as (row, root) indices.
    Rows come sorted by unit."""
    n = len(unit)
    root = np.arange(n)
    last = np.searchsorted(unit, unit, side="right") - 1
    active, step = np.arange(n), 0
    held: list[np.ndarray] = []

    def merge():
        if not held:
            return
        a, b = np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
        held.clear()
        while len(a):
            x, y = root[a], root[b]
            low = np.minimum(x, y)
            np.minimum.at(root, x, low)
            np.minimum.at(root, y, low)
            while not np.array_equal(root, nxt := root[root]):
                root[:] = nxt
            open_ = root[a] != root[b]
            a, b = a[open_], b[open_]

    pending = 0
    while True:
        step += 1
        active = active[active + step <= last[active]]
        if not len(active):
            break
        left = active[root[active] != root[active + step]]
        differ = prints[left] ^ prints[left + step]
        for length in range(2, SEGMENTS + 1):
            near = np.bitwise_count(differ & _RING[segment[left], length - 2]) <= max_bits * length // SEGMENTS
            left, differ = left[near], differ[near]
        if len(left):
            held.append(np.stack([left, left + step]))
            pending += len(left)
            if pending >= n:
                merge()
                pending = 0
    merge()
    joined = np.flatnonzero(root != np.arange(n))
    return joined, root[joined]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `max_bits` bits.
    `prints` has one row for each different fingerprint."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the join keys cover distances of up to three bits")
    f = F.col("fingerprint")
    keys = []
    for i in range(SEGMENTS):
        own = F.shiftrightunsigned(f, 48 - 16 * i).bitwiseAND(F.lit(0xFFFF))
        following = F.shiftrightunsigned(f, 48 - 16 * ((i + 1) % SEGMENTS)).bitwiseAND(F.lit(0xFFFF))
        for half in (0, 1):
            part = F.shiftrightunsigned(following, 8 * half).bitwiseAND(F.lit(0xFF))
            keys.append(F.lit((2 * i + half) << 24) + own * 256 + part)
    keyed = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    crowded = keyed.groupBy("key").count().filter(F.col("count") > block).select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != own)
    meetings = F.transform(others, lambda x: F.least(x, own).cast("long") * F.col("blocks") + F.greatest(x, own))
    dealt = keyed.join(crowded, "key", "left").select("key", F.explode(F.when(F.col("blocks") > 1, meetings).otherwise(F.array(F.lit(0).cast("long")))).alias("meeting"), "fingerprint")

    def link(batches):
        held: list[np.ndarray] = []
        size = 0

        def found(rows: np.ndarray) -> pa.RecordBatch:
            unit = np.cumsum(np.r_[0, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            prints = rows[:, 2].copy()
            a, b = _forest(unit, rows[:, 0] >> 25, prints.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])

        for b in batches:
            held.append(np.stack([b.column(k).to_numpy() for k in range(3)], axis=1))
            size += b.num_rows
            if size < 4 * block:
                continue
            rows = np.concatenate(held)
            # the last unit may go on in the next batch
            cut = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = cut[-1] + 1 if len(cut) else 0
            if cut:
                yield found(rows[:cut])
            held, size = [rows[cut:]], len(rows) - cut
        if size:
            yield found(np.concatenate(held))

    return dealt.repartition("key", "meeting").sortWithinPartitions("key", "meeting").mapInArrow(in_small_parts(link), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document: the
    smallest doc_id reachable over links of at most `max_bits` bits."""
    marked = materialise(fingerprints(docs, shingle_words))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    member = components(near_links(prints.select("fingerprint"), max_bits))
    rooted = prints.join(member.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, whole rows, without near duplicates: the smallest doc_id of
    each group stays.  Documents with NULL ids stay, as nothing tells them apart."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    surplus = groups.filter("doc_id != component_id").select("doc_id").distinct()
    single = docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
    repeated = materialise(groups.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return single
    # rows that repeat an id are one document
    once = single.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return single.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
