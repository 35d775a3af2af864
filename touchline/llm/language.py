"""Language identification by prediction by partial matching.

Every language has a byte context tree of depth three with frozen counts.  A byte
costs its code length in the longest context that has seen it; each context that
has not adds the code length of an escape (method C, without exclusions).  The
language with the shortest code for the whole text wins.  Every byte value counts,
so all scripts can be told apart, and trees hold only what was seen.

Training is bounded: at most about `rows_per_language` documents per language,
chosen by hash.  Scoring covers every byte of every text.

Defined results: a NULL text, an empty text and a text without any letter give
`und` with score 0; with no training rows every text does.  Ties go to the
language whose name sorts first.  Repeated rows are scored each.  Only `doc_id`
and `text` are read from the documents to score, whatever else they hold.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import chunks, id_remainder, keep_rows, read_table, texts_as_bytes

DEPTH = 3
ROWS_PER_LANGUAGE = 3000
UNDETERMINED = "und"
_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")  # takes signs such as the one for a half for letters
_GAP = b" " * DEPTH


def _folded() -> np.ndarray:
    """Bytes with ASCII letters in lower case, digits as 0, white space and
    control characters as a space."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    fold[48:58] = 48
    fold[:33] = 32
    return fold


_FOLD = _folded()


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the joined texts with the `DEPTH` bytes before it, as one
    number, and each text's start and end among them.  Texts stand after a gap of
    spaces, so no context reaches into another text."""
    data = _FOLD[np.frombuffer(_GAP + _GAP.join(texts) + _GAP, dtype=np.uint8)].astype(np.uint32)
    code = data[: len(data) - DEPTH].copy()
    for k in range(1, DEPTH + 1):
        code <<= 8
        code |= data[k : len(data) - DEPTH + k]
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(lengths + DEPTH) - DEPTH
    return code, np.stack([ends - lengths, ends], axis=1)


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _LETTER_OR_NUMBER.finditer(text))


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value beside each wanted key, 0 where it isn't among the sorted keys."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class ContextTree:
    """Counts of the bytes that follow each context of a language, for contexts of
    every length up to `DEPTH`; only what was seen is stored."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.orders = []
        for order in range(DEPTH + 1):
            grams, place = np.unique(codes & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.bincount(place, counts)
            contexts, place, kinds = np.unique(grams >> np.uint32(8), return_inverse=True, return_counts=True)
            self.orders.append((grams, seen, contexts, np.bincount(place, seen), kinds.astype(float)))

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each code after the bytes before it."""
        bits = np.full(len(codes), 8.0)
        for order, (grams, seen, contexts, totals, kinds) in enumerate(self.orders):
            gram = codes & np.uint32((1 << 8 * (order + 1)) - 1)
            n, total, kind = _find(grams, seen, gram), _find(contexts, totals, gram >> np.uint32(8)), _find(contexts, kinds, gram >> np.uint32(8))
            # a context that was never seen passes the byte on at no cost
            escaped = bits + np.log2(np.maximum(total + kind, 1) / np.maximum(kind, 1))
            bits = np.where(n > 0, np.log2(np.maximum(total + kind, 1) / np.maximum(n, 1)), escaped)
        return bits


@dataclass
class ContextTrees:
    languages: list[str]
    trees: list[ContextTree]

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length in bits of each text (rows) under each language."""
        code, spans = _grams(texts)
        codes, place = np.unique(code, return_inverse=True)
        out = np.zeros((len(texts), len(self.trees)))
        full = spans[:, 1] > spans[:, 0]
        for k, tree in enumerate(self.trees):
            if full.any():
                # the appended zero lets the last span end at the end of the codes
                out[full, k] = np.add.reduceat(np.append(tree.bits(codes)[place], 0), spans[full].ravel())[::2]
        return out


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> ContextTrees:
    """Fit the trees on rows of (doc_id, text, lang); NULL texts and languages
    take no part.  What reaches the driver is bounded by the size of the trees."""
    rows = labelled.select("doc_id", "text", "lang").filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], [])
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, rows_per_language / n))) for k, n in sizes.items()])
    sample = rows.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < share * (1 << 30)).select("text", "lang")

    def count(batches):
        for b in batches:
            langs = np.array(b.column("lang").to_pylist(), dtype=object)
            texts = texts_as_bytes(b.column("text"))
            for lang in set(langs):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                for lo, hi in chunks(own):
                    code, spans = _grams(own[lo:hi])
                    inside = np.zeros(len(code) + 1, dtype=np.int8)
                    np.add.at(inside, spans[:, 0], 1)
                    np.add.at(inside, spans[:, 1], -1)
                    k, n = np.unique(code[np.cumsum(inside[:-1]) > 0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(k), pa.string()), "code": pa.array(k, pa.int64()), "n": pa.array(n, pa.int64())})

    counted = sample.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    by = {k: g for k, g in counted.to_pandas().groupby("lang")}
    languages = [k for k in languages if k in by]
    return ContextTrees(languages, [ContextTree(by[k]["code"].to_numpy().astype(np.uint32), by[k]["n"].to_numpy()) for k in languages])


def _predict(model: ContextTrees, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the best language (one past the last for none) and its score."""
    best = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    for lo, hi in chunks(texts):
        if not model.languages:
            break
        bits = model.bits(texts[lo:hi])
        weight = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
        worded = np.array([has_letter(t.decode("utf-8", "replace")) for t in texts[lo:hi]])
        best[lo:hi] = np.where(worded, bits.argmin(axis=1), len(model.languages))
        score[lo:hi] = np.where(worded, 1 / weight.sum(axis=1), 0)
    return best, score


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """doc_id, lang_pred and score of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches):
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for b in batches:
            best, score = _predict(shared.value, texts_as_bytes(b.column("text")))
            yield pa.RecordBatch.from_arrays([b.column("doc_id").cast(pa.int64()), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """The documents, whole rows, whose text is in some language."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    return keep_rows(docs, lambda b: _predict(shared.value, texts_as_bytes(b.column("text")))[0] < len(shared.value.languages))


def _held_out(docs: DataFrame):
    return F.coalesce(id_remainder(docs["doc_id"], 4) == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held
    out from training, so that accuracy can be measured on it."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, train(docs.filter(~_held_out(docs))))
    return found.select("doc_id", _held_out(found).alias("held_out"), "lang_pred", "score")
