"""Passages that repeat, by a sparse suffix array.

A passage repeats if each of its windows of `min_words` words occurs at an earlier
place.  Every window has a minimiser: the run of half as many words inside it that
has the smallest hash.  Equal windows have equal minimisers at the same place, so
of all suffixes only those that start at minimisers are kept.  They are sorted;
neighbours that share a minimiser are compared, and their match is extended to the
left and right as far as their words agree.

Suffixes are compared with all neighbours that share their minimiser.  Where these
are more than `NEIGHBOURS`, as in phrases that very many documents hold, the windows
around the minimiser are sorted by their own hashes instead, and the first of each
run of equal ones is the one that the others repeat.  They are dealt into even
parts, wherever runs begin and end, so a passage of any frequency is spread over
tasks; runs that reach over the edge of a part get their first place from a small
table of such runs.

A first pass marks, in two bitmaps of fixed size, which minimisers occur twice and
which often; only their suffixes and windows are sorted.  A full bitmap lets more
through and changes nothing else.

Defined results: words are what ASCII white space separates, compared exactly.
The first occurrence, in order of doc_id and position, is the one that others
repeat.  Texts that are NULL, empty or shorter than a passage hold none.
Documents with NULL ids take no part and stay as they are; rows that repeat an
id and a text are one document.  Only `doc_id` and `text` are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import in_small_parts, read_table, texts_as_bytes
from touchline.session import fresh_folder

MIN_WORDS = 50
BITMAP_BITS = 27
NEIGHBOURS = 32
PART_ROWS = 500_000
_WINDOW = "window long, head int, doc_id long, text_key long, place int"
_RUN = "doc_id long, text_key long, place int, windows int, first_doc_id long, first_text_key long, first_place int"
_FIRST = "first_doc_id long, first_text_key long, first_place int, edge boolean"


def _head_words(min_words: int) -> int:
    return min_words // 2


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that their order says nothing about the words."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` words, put together from runs of powers of two."""
    base, size = 0x9E3779B97F4A7C15, 1
    part, whole, done = words, None, 0
    while True:
        power = np.uint64(base)
        if length & size:
            whole = part if whole is None else whole[: len(words) - done - size + 1] * power + part[done : done + len(words) - done - size + 1]
            done += size
        if done == length:
            return _mixed(whole)
        part = part[:-size] * power + part[size:]
        base, size = base * base % (1 << 64), size * 2


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Minimum or maximum of every `width` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def minimisers(text: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's minimisers, the minimiser of every window, and the word hashes."""
    tokens = text.split()
    words = np.fromiter(map(xxhash.xxh64_intdigest, tokens), dtype=np.uint64, count=len(tokens))
    if len(words) < min_words:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), words
    size = _head_words(min_words)
    heads, width = _run_hashes(words, size), min_words - size + 1
    low = _sliding(heads, width, np.minimum)
    edge = np.zeros(width - 1, dtype=np.uint64)
    # a head is the lowest of some window if the highest of its windows' minima is its own hash
    chosen = _sliding(np.concatenate([edge, low, edge]), width, np.maximum) == heads
    return heads[chosen], low, words


def _repeated_heads(docs: DataFrame, min_words: int) -> np.ndarray:
    """Two bitmaps by the lowest bits of heads: those that occur more than once, and
    those that occur more than `NEIGHBOURS` times."""

    def heads(batches):
        for b in batches:
            found = [minimisers(t, min_words)[0] for t in texts_as_bytes(b.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], ["head"])

    counted = docs.select("text").mapInArrow(in_small_parts(heads), "head long").groupBy("head").count().filter("count > 1")
    bit = F.expr("shiftleft(1, cast(head & 7 as int))")
    at = F.shiftright(F.col("head").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)), 3).cast("int")
    often = F.when(F.col("count") > NEIGHBOURS, bit).otherwise(0)
    found = counted.groupBy(at.alias("at")).agg(F.bit_or(bit).alias("twice"), F.bit_or(often).alias("often")).toArrow()
    bitmaps = np.zeros((2, 1 << (BITMAP_BITS - 3)), dtype=np.uint8)
    for bitmap, name in zip(bitmaps, ("twice", "often")):
        bitmap[found.column("at").to_numpy()] = found.column(name).to_numpy()
    return bitmaps


def _marked(bitmap: np.ndarray, heads: np.ndarray) -> np.ndarray:
    low = heads & np.uint64((1 << BITMAP_BITS) - 1)
    return (bitmap[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _suffixes(words: np.ndarray, wanted: np.ndarray, min_words: int) -> tuple[list, ...]:
    """The suffixes at the minimisers of the wanted windows: the minimiser, how far
    the first window starts before it, how many windows have it, and the words that
    these windows hold on its left and right, four bytes each."""
    size = _head_words(min_words)
    heads = _run_hashes(words, size)
    # ranks decide between equal heads: the leftmost counts
    order = np.argsort(heads, kind="stable")
    ranks = np.empty(len(heads), np.int64)
    ranks[order] = np.arange(len(heads))
    at = order[_sliding(ranks, min_words - size + 1, np.minimum)]
    starts = np.flatnonzero(wanted & np.r_[True, (at[1:] != at[:-1]) | ~wanted[:-1]])
    ends = np.flatnonzero(wanted & np.r_[(at[1:] != at[:-1]) | ~wanted[1:], True]) + 1
    head, text = at[starts], words.astype("<u4").tobytes()
    left = [text[4 * a : 4 * h] for a, h in zip(starts.tolist(), head.tolist())]
    right = [text[4 * (h + size) : 4 * (e - 1 + min_words)] for h, e in zip(head.tolist(), ends.tolist())]
    return heads[head].view(np.int64), (head - starts).astype(np.int32), (ends - starts).astype(np.int32), left, right, starts.astype(np.int32)


def _sorted_out(docs: DataFrame, min_words: int) -> tuple[DataFrame, DataFrame]:
    """Suffixes at minimisers that occur twice, and windows around those that occur
    often, with 32 bits of the minimiser beside a window's own hash, so that
    different windows do not pass for equal."""
    spark = docs.sparkSession
    bitmaps = spark.sparkContext.broadcast(_repeated_heads(docs, min_words))
    kinds = {"head": pa.int64(), "before": pa.int32(), "windows": pa.int32(), "left_words": pa.binary(), "right_words": pa.binary(), "place": pa.int32(), "window": pa.int64()}

    def rows(doc_id: int, key: int, found: dict) -> pa.RecordBatch:
        n = len(found["place"])
        columns = {k: pa.array(found[k], t) if k in found else pa.nulls(n, t) for k, t in kinds.items()}
        own = {"often": pa.array(np.full(n, "window" in found)), "doc_id": pa.array(np.full(n, doc_id)), "text_key": pa.array(np.full(n, key))}
        return pa.RecordBatch.from_pydict({**columns, **own})

    def collect(batches):
        twice, often = bitmaps.value
        for b in batches:
            for doc_id, key, text in zip(b.column("doc_id").to_pylist(), b.column("text_key").to_pylist(), texts_as_bytes(b.column("text"))):
                _, heads, words = minimisers(text, min_words)
                frequent = _marked(often, heads)
                at, few = np.flatnonzero(frequent), _marked(twice, heads) & ~frequent
                if len(at):
                    hashes = _run_hashes(words, min_words)[at].view(np.int64)
                    yield rows(doc_id, key, {"window": hashes, "head": heads[at].astype(np.uint32).view(np.int32), "place": at.astype(np.int32)})
                if few.any():
                    yield rows(doc_id, key, dict(zip(("head", "before", "windows", "left_words", "right_words", "place"), _suffixes(words, few, min_words))))

    keyed = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    schema = "head long, before int, windows int, left_words binary, right_words binary, place int, window long, often boolean, doc_id long, text_key long"
    # as Parquet, because ids and places that rise by one take little room there
    path = fresh_folder(spark, "suffixes")
    keyed.mapInArrow(in_small_parts(collect), schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    windows = found.filter("often").select("window", F.col("head").cast("int").alias("head"), "doc_id", "text_key", "place")
    return found.filter("not often").drop("often", "window"), windows


def _word_matrix(column: pa.Array, width: int, align_right: bool) -> np.ndarray:
    """Words of each row, four bytes each, side by side; 0 where there are none."""
    texts = column.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))[:, None] // 4
    out, place = np.zeros((len(texts), width), np.uint32), np.arange(width)
    out[place >= width - lengths if align_right else place < lengths] = np.frombuffer(b"".join(texts), "<u4")
    return out


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns in a row are equal, from the first one on."""
    differs = np.concatenate([a != b, np.ones((len(a), 1), bool)], axis=1)
    return differs.argmax(axis=1)


def _compare(rows: pa.Table, min_words: int) -> pa.RecordBatch:
    """Runs of windows, among sorted suffixes, that an earlier place holds too."""
    rest = min_words - _head_words(min_words)  # words that a window holds beside its minimiser
    c = {n: rows.column(n).to_numpy() for n in ("head", "before", "windows", "doc_id", "text_key", "place")}
    left = _word_matrix(rows.column("left_words").combine_chunks(), rest, True)[:, ::-1]
    right = _word_matrix(rows.column("right_words").combine_chunks(), rest, False)
    by_place = np.lexsort((c["place"], c["text_key"], c["doc_id"]))
    keys = [c[n][by_place] for n in ("doc_id", "text_key", "place")]
    turn = np.empty(len(by_place), np.int64)
    turn[by_place] = np.cumsum(np.r_[False, np.any([k[1:] != k[:-1] for k in keys], axis=0)]) if len(by_place) else 0
    ahead = np.arange(rest + 1)  # words of a window that stand before its minimiser
    own = (ahead <= c["before"][:, None]) & (ahead > (c["before"] - c["windows"])[:, None])
    none = len(turn)
    first = np.full(own.shape, none)
    distance = 1
    while len(i := np.flatnonzero(c["head"][distance:] == c["head"][:-distance])):
        j = i + distance
        reach_left, reach_right = _agreeing(left[i], left[j]), _agreeing(right[i], right[j])
        same = own[i] & own[j] & (ahead <= reach_left[:, None]) & (ahead >= (rest - reach_right)[:, None])
        for later, earlier in ((i, j), (j, i)):
            after = turn[later] > turn[earlier]
            first[later[after]] = np.minimum(first[later[after]], np.where(same[after], turn[earlier[after]][:, None], none))
        distance += 1
    first = first[:, ::-1]  # now in order of the windows
    edge = np.concatenate([np.ones((len(first), 1), bool), first[:, 1:] != first[:, :-1]], axis=1).ravel()
    starts = np.flatnonzero(edge)
    lengths = np.diff(np.append(starts, first.size))
    repeated = first.ravel()[starts] < none
    row, start = np.divmod(starts[repeated], rest + 1)
    ahead_of_head = rest - start
    origin = np.searchsorted(turn[by_place], first.ravel()[starts[repeated]])
    origin = by_place[origin]
    head_at = c["place"] + c["before"]
    columns = [c["doc_id"][row], c["text_key"][row], head_at[row] - ahead_of_head, lengths[repeated], c["doc_id"][origin], c["text_key"][origin], head_at[origin] - ahead_of_head]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], [f.split()[0] for f in _RUN.split(", ")])


def _neighbours_compared(suffixes: DataFrame, min_words: int) -> DataFrame:
    def compare(batches):
        held = None
        for b in batches:
            if b.num_rows:
                rows = pa.Table.from_batches([b]) if held is None else pa.concat_tables([held, pa.Table.from_batches([b])])
                heads = rows.column("head").to_numpy()
                last = int(np.flatnonzero(heads == heads[-1])[0])  # its neighbours may go on in the next batch
                yield _compare(rows.slice(0, last), min_words)
                held = rows.slice(last)
        if held is not None:
            yield _compare(held, min_words)

    return suffixes.repartition("head").sortWithinPartitions("head", "right_words").mapInArrow(in_small_parts(compare), _RUN)


def _with_firsts(batches):
    """The later rows of every run of equal windows in one sorted part, with the
    run's first place.  The first rows of the part's first and last run come too,
    marked as `edge`: these runs may begin before the part or go on after it."""
    names = ["window", "head", "doc_id", "text_key", "place"]
    run = None  # the first row of the run at hand

    def rows(columns, firsts, edge):
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), *map(pa.array, firsts), pa.array(np.full(len(columns[0]), edge))], [*names, "first_doc_id", "first_text_key", "first_place", "edge"])

    for b in batches:
        if not b.num_rows:
            continue
        columns = [b.column(n).to_numpy() for n in names]
        if run is None:
            opening = run = [c[:1] for c in columns]
            yield rows(run, run[2:], True)
        else:  # the run can go on in this batch
            columns = [np.concatenate([r, c]) for r, c in zip(run, columns)]
        new = np.r_[True, (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])]
        starts = np.flatnonzero(new)
        first = starts[np.cumsum(new) - 1]
        yield rows([c[~new] for c in columns], [c[first[~new]] for c in columns[2:]], False)
        run = [c[starts[-1:]] for c in columns]
    if run is not None and any(a[0] != b[0] for a, b in zip(run, opening)):
        yield rows(run, run[2:], True)


def _windows_compared(windows: DataFrame) -> DataFrame:
    """Windows that an earlier place holds too, by their hashes."""
    spark, columns = windows.sparkSession, windows.columns
    parts = windows.count() // PART_ROWS + 1
    ordered = windows.repartitionByRange(parts, *columns).sortWithinPartitions(*columns)
    path = fresh_folder(spark, "repeats")
    ordered.mapInArrow(in_small_parts(_with_firsts), f"{_WINDOW}, {_FIRST}").write.parquet(path)
    found = spark.read.schema(f"{_WINDOW}, {_FIRST}").parquet(path)
    edges: dict[int, list[tuple]] = {}  # at most two runs for each part
    for r in found.filter("edge").groupBy("window", "head").agg(F.min(F.struct("doc_id", "text_key", "place")).alias("first")).toArrow().to_pylist():
        edges.setdefault(r["window"], []).append((r["head"], *r["first"].values()))
    shared = spark.sparkContext.broadcast(edges)

    def resolve(batches):
        over_edges = np.fromiter(shared.value, np.int64, len(shared.value))
        for b in batches:
            window, head = b.column("window").to_numpy(), b.column("head").to_numpy()
            place = [b.column(n).to_numpy() for n in columns[2:]]
            first = [b.column(f"first_{n}").to_numpy().copy() for n in columns[2:]]
            for w in np.intersect1d(window, over_edges).tolist():
                for run_head, *origin in shared.value[w]:
                    own = (window == w) & (head == run_head)
                    for column, value in zip(first, origin):
                        column[own] = value
            later = np.any([x != y for x, y in zip(place, first)], axis=0)
            values = [*place, np.ones(len(later), np.int32), *first]
            yield pa.RecordBatch.from_arrays([pa.array(v[later]) for v in values], [f.split()[0] for f in _RUN.split(", ")])

    return found.mapInArrow(in_small_parts(resolve), _RUN)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of windows of `min_words` words that earlier places hold too: where the
    first of them starts, how many follow each other, and the first such place."""
    suffixes, windows = _sorted_out(docs, min_words)
    return _neighbours_compared(suffixes, min_words).unionByName(_windows_compared(windows))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages of each document that earlier places hold, as far as they
    reach, with the documents that hold them first."""
    by_start = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    same_text = (F.col("doc_id") == F.col("first_doc_id")) & (F.col("text_key") == F.col("first_text_key"))
    start = F.when(same_text, F.greatest("place", F.col("first_place") + min_words)).otherwise(F.col("place"))  # the first place itself stays
    end = F.col("place") + F.col("windows") - 1 + min_words
    spans = repeated_runs(docs, min_words).select("doc_id", "text_key", start.alias("start"), end.alias("end"), "first_doc_id")
    apart = spans.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
    numbered = apart.withColumn("passage", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("doc_id", "text_key", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.array_sort(F.collect_set("first_doc_id")).alias("first_doc_ids"))
    # within one text, what is left of a window beside its first place can be short
    return merged.filter(F.col("end") - F.col("start") >= min_words).select("doc_id", "text_key", "start", "end", "first_doc_ids")


def _cut(text: bytes, spans: list[dict]) -> bytes:
    """The text without the words of the spans and the white space after them."""
    blank = np.isin(np.frombuffer(text, dtype=np.uint8), np.frombuffer(b" \t\n\r\x0b\x0c", dtype=np.uint8))
    starts = np.append(np.flatnonzero(~blank & np.r_[True, blank[:-1]]), len(text))
    kept, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        kept.append(text[at : starts[start]])
        at = starts[end]
    return b"".join([*kept, text[at:]])


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents, with the columns they have, less every passage that an
    earlier place holds.  `n_chars`, where there is one, follows the text.
    Documents of which nothing is left go."""
    spans = repeated_passages(docs, min_words).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("repeat_spans"))
    keys = [docs["doc_id"] == spans["doc_id"], F.xxhash64(docs["text"]) == spans["text_key"]]
    joined = docs.join(spans, keys, "left").select(*[docs[c] for c in docs.columns], spans["repeat_spans"])

    def cut(batches):
        for b in batches:
            texts, spans = b.column("text").to_pylist(), b.column("repeat_spans").to_pylist()
            new = [t if s is None else _cut(t.encode(), s).decode() for t, s in zip(texts, spans)]
            keep = pa.array([s is None or bool(t.strip()) for t, s in zip(new, spans)], pa.bool_())
            changed = {"text": pa.array(new, pa.string())}
            if "n_chars" in b.schema.names:
                old = b.column("n_chars")
                changed["n_chars"] = pa.array([n if s is None else len(t) for n, t, s in zip(old.to_pylist(), new, spans)], old.type)
            names = [n for n in b.schema.names if n != "repeat_spans"]
            yield pa.RecordBatch.from_arrays([changed.get(n, b.column(n)) for n in names], names).filter(keep)

    return joined.mapInArrow(in_small_parts(cut), docs.schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that repeat within or across documents."""
    found = repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "first_doc_ids")
