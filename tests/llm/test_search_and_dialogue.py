"""Ranked search, nearest neighbours and conversation repair against brute force.

All texts, vectors and chat turns are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import dialogue, neighbours, ranking

WORDS = ["Bam", "dela", "fil", "gor", "ñu", "it's", "x_y", "HUN", "7", "lo", "mir", "nate"]


def ranked_by_hand(docs, items, top):
    terms = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in docs.items()}
    n_docs, total = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    df = Counter(t for words in terms.values() for t in set(words))
    out = []
    for item, text in items.items():
        wanted = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        scores = {}
        for doc, words in terms.items():
            tf, m = Counter(words), 75 + 25 * len(words) * n_docs // total
            scores[doc] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m)) for t in wanted if tf[t])
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:top]
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("lot", [ranking.ITEM_CHARS, 40])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, lot):
    monkeypatch.setattr(ranking, "ITEM_CHARS", lot)
    draw = random.Random(3)
    texts = [" ".join(draw.choices(WORDS, k=draw.choice([1, 4, 30, 300]))) for _ in range(150)]
    docs = dict(enumerate([*texts, None, "", "?!", *texts[:40], "bam " * 5000]))
    items = {1: "bam BAM dela ñu", 2: "it's x_y 7, lo-lo", 3: None, 4: "", 5: "unseen", 6: texts[1], -7: "s"}
    frame = spark.createDataFrame([(i, t, 9, "x") for i, t in docs.items()], "doc_id long, text string, score long, item_id string").repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items.items()] + [(1, items[1], 1)], "item_id int, text string, doc_id int")
    got = ranking.rank_documents(frame, asked, top=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(ranked_by_hand(docs, items, 7))


def test_ranking_of_odd_documents(spark):
    docs = spark.createDataFrame([(None, "bam"), (1, "bam lo"), (1, "bam lo"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "bam")], "item_id long, text string")
    assert [tuple(r)[:3] for r in ranking.rank_documents(docs, items).orderBy("rank").collect()] == [(1, 1, 1), (1, 2, 1)]
    assert not ranking.rank_documents(docs.limit(0), items).collect()
    assert not ranking.rank_documents(docs, items.limit(0)).collect()


def neighbours_by_hand(vectors, queries, top):
    out = []
    for q in queries:
        scores = sorted((-float((np.array(vectors[q]) * np.array(v)).sum()), i) for i, v in vectors.items() if i != q)[:top]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return out


@pytest.mark.parametrize("block", [neighbours.QUERY_BLOCK, 7])
@pytest.mark.parametrize("kind", ["float", "double"])
def test_neighbours_equal_all_products(spark, monkeypatch, block, kind):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", block)
    draw = np.random.default_rng(5)
    points = draw.normal(size=(400, 9)) * draw.choice([1e-3, 1, 50], size=(400, 1))
    points[50:90] = points[20]  # equal vectors tie
    vectors = {i: p.astype(np.float32).astype(float).tolist() for i, p in enumerate(points)}
    odd = [(1000, None), (1020, [0.0] * 9), (1040, [1.0, None]), (1060, [float("nan")] * 9), (1080, [float("inf")]), (None, [1.0] * 9), (20, vectors[20])]
    table = spark.createDataFrame([(i, v, i) for i, v in [*vectors.items(), *odd]], f"vec_id long, embedding array<{kind}>, rank long").repartition(4)
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, top=6).collect()
    want = neighbours_by_hand(vectors, range(0, 400, 20), 6)
    assert [tuple(r)[:3] for r in sorted(got)] == [w[:3] for w in want]
    assert np.allclose([r["score"] for r in sorted(got)], [w[3] for w in want], rtol=1e-12)


def test_neighbours_of_few_and_of_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0, 5.0]), (2, [-1.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, neighbours.nearest(table, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 2.0), (0, 2, 2, -1.0)]
    assert not neighbours.nearest(table.limit(0), F.col("vec_id") == 0).collect()
    assert not neighbours.nearest(table, F.col("vec_id") == 9).collect()


def repaired_by_hand(turns):
    """The cheapest sound edits of (initial, fault) turns, by trying them all."""
    best = None

    def extend(i, cost, letters, speakers):
        nonlocal best
        if not re.fullmatch("s?(ua)*u?", speakers) or best and cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", speakers):
            best = min(best or (cost, letters), (cost, letters))
        if not letters.endswith("II"):
            extend(i, cost + 3, letters + "I", speakers + ("a" if speakers.endswith("u") else "u"))
        if i < len(turns):
            initial, fault = turns[i]
            extend(i + 1, cost + 4, letters + "D", speakers)
            if fault not in (dialogue.BLANK, dialogue.DUPLICATE):
                kept = cost + 3 * (fault == dialogue.TRUNCATED)
                extend(i + 1, kept, letters + "K", speakers + initial)
                for speaker in "ua":
                    extend(i + 1, kept + 3, letters + "R", speakers + speaker)

    extend(0, 0, "", "")
    return best[1]


def test_repair_is_the_cheapest_of_all_edits():
    draw = random.Random(1)
    for _ in range(400):
        turns = [(draw.choice("uuaast"), draw.choice([None, None, None, dialogue.BLANK, dialogue.DUPLICATE, dialogue.TRUNCATED])) for _ in range(draw.randint(1, 5))]
        survivors, done = dialogue.Survivors(), []
        for initial, fault in turns:
            survivors.add((), initial, fault)
            done += survivors.settled() if draw.random() < 0.5 else []
        assert "".join(e.letter for e in [*done, *survivors.finish()]) == repaired_by_hand(turns), turns


def test_only_undecided_turns_are_held():
    survivors, held = dialogue.Survivors(), 0
    for i in range(20_000):
        survivors.add((), "ua"[i % 2], None)
        if i % 100 == 0:
            survivors.settled()
            held = max(held, *(len(survivors._path(leaf)) for _, leaf in survivors.best.values()))
    assert held < 10


def test_conversation_reports(spark):
    turns = [  # made-up chats with faults
        ("a", 0, "system", "Be kind."), ("a", 1, "user", "Hi!"), ("a", 2, "assistant", "Hello."),
        ("b", 0, "user", "Hi!"), ("b", 0, "user", "Hi!"), ("b", 3, "assistant", "I can"), ("b", 4, "assistant", " \n"),
        ("c", None, None, None), ("c", None, "user", "So?\t"),
        (None, 5, "assistant", "Yes."),
    ]
    frame = spark.createDataFrame([(*t, 0) for t in turns], "conv_id string, turn int, role string, text string, cost int").repartition(4)
    ids = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,), ("gone",)], "conv_id string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired text
    want = {
        ("a", 0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        ("b", 2, 1, 1, 1, 2, 11, "KDKD", sha("user:Hi!\nassistant:I can")),
        ("c", 0, 1, 0, 0, 1, 7, "DKI", sha("user:So?\t\nassistant:")),
        (None, 0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:Yes.")),
        ("gone", 0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert {tuple(r) for r in dialogue.reports(frame, ids).collect()} == want
    assert not dialogue.reports(frame.limit(0), ids.limit(0)).collect()
    edits = dialogue.repair(frame.filter("conv_id = 'b'")).collect()
    assert [(r["edit"], r["fault"], r["role"]) for r in edits] == [("K", None, "user"), ("D", "duplicate", None), ("K", "truncated", "assistant"), ("D", "blank", None)]


def test_a_long_conversation_streams_through(spark):
    turns = spark.range(30_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    (report,) = dialogue.reports(turns, turns).collect()
    assert report["audit"] == "K" * 30_000 and report["cost"] == 0
