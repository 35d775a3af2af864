"""Sampled segmentations of texts into vocabulary pieces, and their decoding.

A text's lattice holds every way to write it as pieces of a vocabulary; a way has
the product of its pieces' probabilities.  `samples` different ways are drawn
without replacement by the Gumbel top-k method: the ways with the highest
log-probability plus Gumbel noise.  They are found by a perturbed best-first
search.  The set of all ways gets the highest noise value and gives up one way;
what is left splits, at each step of that way, into the ways that first leave it
there.  Each part gets its own highest value, below that of the whole, and the
part with the highest one gives up the next way.

A merge vocabulary has ranks, not probabilities, so a piece of rank r gets a
probability in proportion to 1 / (r + 10).  Characters outside the vocabulary are
written as bytes.  All random numbers are hashes of the row's key, so a row has
the same result in every run, whatever the partitions.

Defined results: a NULL or empty text has one way, without pieces.  A text with
fewer ways than `samples` has all of them.  The sign for a space in the
vocabulary, where a text holds it, is read as a space.  Rows with NULL ids share
one key.  Only `doc_id` and `text` are read.
"""

from __future__ import annotations

import math
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import chunks, read_table, texts_as_bytes
from touchline.llm.tokens import PIECES, loaded, tokenizer_file

SAMPLES = 2
CHUNK = 250_000
SPACE = "▁"
END = " "  # follows each word
COMMON = 80  # characters with a column of their own in the trie's table
_BYTE = 0x100000  # code points that stand for bytes of characters outside the vocabulary


def _uniform(key: np.ndarray, counter: np.ndarray, stream: int) -> np.ndarray:
    """Numbers in (0, 1), a hash of their arguments."""
    x = key + counter.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(stream * 0xD1B54A32D192ED03 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(np.float64) / (1 << 52) + 2.0**-54


def _log_rest(log_share: np.ndarray) -> np.ndarray:
    """log(1 - exp(x)) for x <= 0."""
    with np.errstate(divide="ignore"):
        return np.log(np.maximum(-np.expm1(np.minimum(log_share, 0)), 0))


class PieceTexts:
    """What each piece stands for."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.text = [_piece_text(model, i) for i in range(model.get_piece_size())]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.text[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def _piece_text(model, i: int) -> bytes:
    if model.is_byte(i):
        return bytes([int(model.id_to_piece(i)[3:5], 16)])
    if model.is_control(i) or model.is_unknown(i):
        return b""
    return model.id_to_piece(i).replace(SPACE, " ").encode()


class Vocabulary:
    """Pieces with probabilities, and a trie of their characters as sorted arrays."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = {}
        for i in range(size):
            if model.is_byte(i):
                pieces[chr(_BYTE + _piece_text(model, i)[0])] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                pieces[model.id_to_piece(i)] = i
        ids = np.array(list(pieces.values()))
        self.length = np.ones(size, dtype=np.int64)
        self.length[ids] = [len(p) for p in pieces]
        self.log_chance = np.zeros(size)
        total = sum(1 / (r + 10) for r in range(size))
        self.log_chance[ids] = [0.0 if model.is_byte(i) else -math.log((10 - model.get_score(i)) * total) for i in pieces.values()]
        self.outside = np.ones(sys.maxunicode + 1, dtype=bool)  # code points to write as bytes
        self.outside[[ord(p) for p in pieces if len(p) == 1 and ord(p) < _BYTE] + [ord(END)]] = False

        node = {"": 0}
        for p in pieces:
            for end in range(1, len(p) + 1):
                node.setdefault(p[:end], len(node))
        self.piece = np.full(len(node), -1, dtype=np.int32)
        self.piece[[node[p] for p in pieces]] = ids
        last = Counter(p[-1] for p in node if p)
        self.symbols = len(last) + 1
        self.symbol = np.zeros(_BYTE + 256, dtype=np.int32)  # number of each code point, common ones first; 0: in no piece
        self.symbol[[ord(c) for c, _ in last.most_common()]] = np.arange(1, self.symbols)
        parent, symbol = np.array([node[p[:-1]] for p in node if p]), self.symbol[[ord(p[-1]) for p in node if p]]
        child = np.arange(1, len(node))
        order = np.argsort(parent * self.symbols + symbol)
        self.steps, self.children = (parent * self.symbols + symbol)[order], child[order]
        common = symbol < COMMON
        self.common = np.full((len(node), COMMON), -1, dtype=np.int32)
        self.common[parent[common], symbol[common]] = child[common]

    def _spelled(self, words: pa.Array) -> np.ndarray:
        """Code points of all words, each between its space and its end, with characters
        outside the vocabulary as bytes."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), END + SPACE)[0].as_py()
        codes = np.frombuffer((SPACE + joined + END).encode("utf-32-le"), dtype=np.uint32)
        outside = self.outside[codes]
        alone = codes[outside]
        width = np.ones(len(codes), dtype=np.int64)
        width[outside] += (alone > 0x7F).astype(np.int64) + (alone > 0x7FF) + (alone > 0xFFFF)
        codes = np.repeat(codes, width)
        codes[np.repeat(outside, width)] = np.frombuffer(alone.tobytes().decode("utf-32-le").encode(), dtype=np.uint8) + np.uint32(_BYTE)
        return codes

    def _child(self, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The trie's next node, -1 where there is none."""
        child = self.common[node, np.minimum(symbol, COMMON - 1)]
        rare = np.flatnonzero(symbol >= COMMON)
        step = node[rare] * self.symbols + symbol[rare]
        at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
        child[rare] = np.where(self.steps[at] == step, self.children[at], -1)
        return child

    def tables(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """The first node of each of different words; how many characters are left from
        each node on, and its number of choices; and the choices' log-shares among all
        ways from their node on, their pieces and next nodes.  Nodes are in order of the
        characters left, then of words, so the first ones are the words' ends."""
        symbol = self.symbol[self._spelled(words)] if len(words) else np.zeros(0, dtype=np.int32)
        ends = np.flatnonzero(symbol == 0)
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbol))
        place = np.argsort(left.astype(np.min_scalar_type(left.max(initial=0))), kind="stable")
        number = np.empty(len(symbol), dtype=np.int32)
        number[place] = np.arange(len(symbol))

        counts, found = np.zeros(len(symbol), dtype=np.int64), []
        node, at = np.arange(len(words), len(symbol)), place[len(words) :]
        state = np.zeros(len(at), dtype=np.int64)
        while len(at):
            state = self._child(state, symbol[at])
            on = np.flatnonzero(state >= 0)
            node, at, state = node[on], at[on] + 1, state[on]
            piece = self.piece[state]
            whole = np.flatnonzero(piece >= 0)
            found.append((node[whole].astype(np.int32), piece[whole], number[at[whole]]))
            counts[found[-1][0]] += 1
        first = np.r_[0, np.cumsum(counts)]
        pieces, following = np.empty((2, first[-1]), dtype=np.int32)
        free = first.copy()
        for owner, piece, after in found:
            choice = free[owner]
            pieces[choice], following[choice] = piece, after
            free[owner] += 1
        del found, free

        value = self.log_chance[pieces]
        onward = np.zeros(len(symbol))  # log of the summed chance of all ways from a node on
        level = np.cumsum(np.bincount(left))
        for a, b in zip(level[:-1].tolist(), level[1:].tolist()):
            here, start, own = slice(first[a], first[b]), first[a:b] - first[a], counts[a:b]
            value[here] += onward[following[here]]
            top = np.maximum.reduceat(value[here], start)
            onward[a:b] = top + np.log(np.add.reduceat(np.exp(value[here] - np.repeat(top, own)), start))
        return number[np.r_[0, ends + 1][:-1]], left[place], counts, value - np.repeat(onward, counts), pieces, following


class _Lattice:
    """The joined lattice of a few texts; a way is a row of choices."""

    def __init__(self, vocabulary: Vocabulary, texts: list[str], keys: np.ndarray):
        split = pc.split_pattern(pa.array([t.replace(SPACE, " ") for t in texts if t], pa.string()), " ")
        self.words = np.zeros(len(texts), dtype=np.int64)
        self.words[[bool(t) for t in texts]] = pc.list_value_length(split)
        coded = split.flatten().dictionary_encode()
        word = coded.indices.to_numpy()
        start, self.left, self.counts, log_share, self.piece, self.next = vocabulary.tables(coded.dictionary)
        self.ends = len(coded.dictionary)  # nodes before this one are ends of words
        self.last = np.cumsum(self.counts) - 1
        self.first = self.last + 1 - self.counts
        self.log_share = np.minimum(log_share, 0)
        rising = np.cumsum(np.exp(self.log_share))
        self.order = rising + np.repeat(np.arange(len(self.counts)) - np.r_[0, rising][self.first], self.counts)  # rises over nodes and within each
        self.start = start[word]
        self.text = np.repeat(np.arange(len(texts)), self.words)
        length = self.left[self.start]
        self.stop = np.cumsum(length)  # place of each word's end in its text, for the random numbers
        self.stop -= np.r_[0, self.stop][np.cumsum(self.words) - self.words][self.text]
        self.keys = keys

    def walk(self, word: np.ndarray, node: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
        """Draw the rest of each word from a node on; choices in order of words, and their number per word."""
        active, steps = np.flatnonzero(node >= self.ends), []
        taken = np.zeros(len(word), dtype=np.int64)
        at, word = node[active], word[active]
        key, stop = self.keys[self.text[word]], self.stop[word]
        while len(active):
            drawn = at + _uniform(key, stop - self.left[at], 2 * sample)
            choice = self.last[at]  # the longest piece, the likeliest as a rule
            others = np.flatnonzero(self.order[choice - 1] >= drawn)
            choice[others] = np.clip(np.searchsorted(self.order, drawn[others]), self.first[at[others]], choice[others])  # the sums are rounded
            steps.append((active, choice))
            taken[active] += 1
            at = self.next[choice].astype(np.int64)
            on = np.flatnonzero(at >= self.ends)
            active, at, key, stop = active[on], at[on], key[on], stop[on]
        out, offset = np.empty(taken.sum(), dtype=np.int64), np.cumsum(taken) - taken
        for k, (rows, choice) in enumerate(steps):
            out[offset[rows] + k] = choice
        return out, taken


def _ways(lattice: _Lattice, samples: int) -> list[list[tuple[float, float, float, np.ndarray]]]:
    """For each text its ways: log-probability, perturbed value, log inclusion score, pieces."""
    texts = len(lattice.words)
    every = np.arange(len(lattice.text))
    path, taken = lattice.walk(every, lattice.start, 0)
    owner = np.repeat(every, taken)  # word of each step
    cut = np.searchsorted(lattice.text[owner], np.arange(texts + 1))
    top = -np.log(-np.log(_uniform(lattice.keys, np.zeros(texts), 1)))
    # per text: the ways found, each with the parts that split off along it
    found: list[list[dict]] = []

    def parts(text: int, way: np.ndarray, since: int, value: float, sample: int) -> dict:
        share = lattice.log_share[way]
        before = np.cumsum(share) - share
        mass = before + _log_rest(share)
        mass[:since] = -np.inf
        return {"way": way, "value": value, "log": float(share.sum()), "before": before, "parts": below(text, mass, value, sample), "left_out": {}}

    def below(text: int, mass: np.ndarray, value: float, sample: int) -> np.ndarray:
        """Highest perturbed values of parts, given that all are below `value`."""
        noise = -np.log(-np.log(_uniform(lattice.keys[text], np.arange(len(mass)), 2 * sample + 1 + 2 * samples)))
        return -np.logaddexp(-value, -(mass + noise))

    for t in range(texts):
        found.append([parts(t, path[cut[t] : cut[t + 1]], 0, float(top[t]), 0) | {"words": owner[cut[t] : cut[t + 1]]}])
    limit = np.full(texts, -np.inf)
    for sample in range(1, samples + 1):
        turns = []
        for t, ways in enumerate(found):
            if len(ways) < sample:
                continue
            best = max(ways, key=lambda w: w["parts"].max(initial=-np.inf))
            value = float(best["parts"].max(initial=-np.inf))
            limit[t] = value
            if sample < samples and value > -np.inf:
                turns.append((t, best, int(best["parts"].argmax()), value))
        if not turns:
            break
        starts = []
        for t, best, at, value in turns:
            # another choice at the node where the new way leaves the old one
            node = int(np.searchsorted(lattice.first, best["way"][at], side="right")) - 1
            options = np.arange(lattice.first[node], lattice.first[node] + lattice.counts[node])
            out = best["left_out"].setdefault(at, [int(best["way"][at])])
            weights = np.exp(lattice.log_share[options])
            weights[np.array(out) - options[0]] = 0
            total = np.cumsum(weights)
            u = _uniform(lattice.keys[t], np.array([at]), 4 * samples + 2 * sample)[0]
            choice = int(options[min(np.searchsorted(total, u * total[-1], side="right"), np.flatnonzero(weights)[-1])])
            out.append(choice)
            rest = weights[options != choice].sum()
            best["parts"][at] = below(t, np.array([best["before"][at] + math.log(rest)]), value, sample + at * samples)[0] if rest > 0 else -np.inf
            starts.append((int(best["words"][at]), int(lattice.next[choice]), choice))
        word = np.concatenate([np.arange(w, np.searchsorted(lattice.text, t, side="right")) for (w, _, _), (t, *_) in zip(starts, turns)])
        node = lattice.start[word]
        lead = np.cumsum([0, *(np.searchsorted(lattice.text, t, side="right") - w for (w, _, _), (t, *_) in zip(starts, turns))])
        node[lead[:-1]] = [n for _, n, _ in starts]
        path, taken = lattice.walk(word, node, sample)
        offset = np.r_[0, np.cumsum(taken)]
        for (t, best, at, value), (_, _, choice), a, b in zip(turns, starts, lead[:-1], lead[1:]):
            way = np.concatenate([best["way"][:at], [choice], path[offset[a] : offset[b]]])
            new = parts(t, way, at + 1, value, sample)
            new["words"] = np.concatenate([best["words"][: at + 1], np.repeat(word[a:b], taken[a:b])])
            found[t].append(new)
    return [[(w["log"], w["value"], _log_inclusion(w["log"] - limit[t]), lattice.piece[w["way"]]) for w in ways] for t, ways in enumerate(found)]


def _log_inclusion(x: float) -> float:
    """log(1 - exp(-exp(x))), the log chance of a value above the limit."""
    if x == np.inf:
        return 0.0
    return x if x < -30 else math.log(-math.expm1(-math.exp(min(x, 30.0))))


def encode(docs: DataFrame, path: str, samples: int = SAMPLES) -> DataFrame:
    """Up to `samples` different segmentations of each document: doc_id, sample
    (from 1, highest perturbed value first), ids (little-endian 32-bit numbers),
    log_prob, perturbed and log_inclusion."""

    def sample(batches):
        vocabulary = loaded(Vocabulary, path)
        for b in batches:
            raw, ids = texts_as_bytes(b.column("text")), b.column("doc_id").to_pylist()
            keys = b.column("key").to_numpy().view(np.uint64)
            for lo, hi in chunks(raw, CHUNK):
                ways = _ways(_Lattice(vocabulary, [t.decode() for t in raw[lo:hi]], keys[lo:hi]), samples)
                rows = [(i, k + 1, w[3].astype("<u4").tobytes(), *w[:3]) for i, ws in zip(ids[lo:hi], ways) for k, w in enumerate(ws)]
                types = [pa.int64(), pa.int32(), pa.binary(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "sample", "ids", "log_prob", "perturbed", "log_inclusion"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id").alias("key"), "text")
    return keyed.mapInArrow(sample, "doc_id long, sample int, ids binary, log_prob double, perturbed double, log_inclusion double")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """`encoded` with its column `ids` replaced by `text`; NULL stays NULL."""
    kept = [c for c in encoded.columns if c not in ("ids", "text")]

    def write(batches):
        pieces = loaded(PieceTexts, path)
        for b in batches:
            texts = [None if i is None else pieces.decode(np.frombuffer(i, "<u4")) for i in b.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    schema = encoded.select(*kept, F.lit("").alias("text")).schema
    return encoded.select(*kept, "ids").mapInArrow(write, schema)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document, decoded again for a checksum."""
    path = tokenizer_file(PIECES)
    encoded = encode(read_table(spark, folder, "documents"), path)
    summary = encoded.withColumn("n_pieces", (F.length("ids") / 4).cast("long")).withColumn("ids_crc32", F.crc32("ids"))
    return decode(summary, path).withColumn("text_crc32", F.crc32("text")).drop("text")
