"""The corpus operators against brute force, round trips and odd rows.

All texts, vectors and labels are made up for the tests.
"""

import hashlib
import itertools
import math
import random
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from touchline.llm import language, nearest, packing, quality, segmentation, sharding, simhash, sketches, suffixes, token_counts
from touchline.llm.graph import components
from touchline.llm.tokens import BYTE_LEVEL, PIECES, ByteIds, tokenizer_file

WORDS = [a + b + c for a in "bdfglmnprt" for b in "aeiou" for c in ["", "n", "st", "ri"]]
ODD = [None, "", " ", "\n\t", "a", "!!!", "ünï €  𝄞", "<|endoftext|> x", "word " * 3000]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, start=0):
    """Documents with further columns, some named like the operators' own."""
    rows = [(start + i, t, "en", None, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, fingerprint string").repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    docs = documents(spark, ODD)
    return docs.union(docs.filter("doc_id < 3")).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))


def test_languages_are_told_apart(spark, odd):
    samples = {"en": "the house of the king and the queen with ", "es": "la casa del rey y de la reina con los ", "de": "das haus des königs und der königin mit "}
    rows = [(i, " ".join(random.Random(i).choices(samples[k].split(), k=30)), k) for i, k in enumerate(list(samples) * 20)]
    trees = language.train(spark.createDataFrame(rows + [(99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string"))
    held = spark.createDataFrame([(i, s, k) for i, (k, s) in enumerate(samples.items())], "doc_id long, text string, want string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(held, trees).collect()}
    assert got == dict(enumerate(samples))
    found = language.identify(odd, trees).collect()
    assert len(found) == odd.count()
    assert {r["lang_pred"] for r in found if r["doc_id"] in (0, 1, 2, 3, 5)} == {"und"}
    assert language.keep_identified(odd, trees).columns == odd.columns
    signs = documents(spark, ["½ ²", "3 ¼!", "½ e"])  # numbers are no letters
    assert [r["lang_pred"] == "und" for r in language.identify(signs, trees).orderBy("doc_id").collect()] == [True, True, False]
    nothing = language.train(odd.limit(0))
    assert {r["lang_pred"] for r in language.identify(odd, nothing).collect()} == {"und"}


def code_length_by_hand(text, samples):
    """Bits of a text by escapes from longer to shorter contexts, byte by byte."""
    follow = {}
    for sample in samples:
        data = b"   " + sample.encode()
        for i in range(3, len(data)):
            for k in range(4):
                follow.setdefault(data[i - k : i], Counter())[data[i]] += 1
    data, bits = b"   " + text.encode(), 0.0
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0):
            seen = follow.get(data[i - k : i], {})
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits += math.log2(total / seen[data[i]])
                break
            bits += math.log2(total / len(seen)) if seen else 0
        else:
            bits += 8
    return bits


def test_code_lengths_equal_those_by_hand(spark):
    samples = {"el": ["το σπίτι του βασιλιά", "η βασίλισσα"], "ru": ["дом короля и королевы", "королева дома"]}
    rows = [(i, t, k) for i, (k, t) in enumerate((k, t) for k, own in samples.items() for t in own)]
    trees = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["король", "σπίτια", "zz король", ""]
    want = [[code_length_by_hand(t, own) for own in samples.values()] for t in texts]
    assert trees.languages == list(samples) and np.allclose(trees.bits([t.encode() for t in texts]), want)


def test_quality_separates_held_out_documents(spark, odd):
    good = [prose(i, 80).capitalize() + "." for i in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in prose(i, 80).split()) for i in range(60)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit(quality.document_statistics(docs), labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score(quality.document_statistics(docs), model).collect()}
    assert all((scores[i] > 0.5) == (i < 60) for i in range(0, 120, 3))
    odd_scores = [r["score"] for r in quality.score(quality.document_statistics(odd), model).collect()]
    assert len(odd_scores) == odd.count() and all(0 <= s <= 1 for s in odd_scores)
    assert quality.fit(quality.document_statistics(docs), labels.limit(0)).score(np.zeros((1, quality.STATISTICS)))[0] == 0.5


def fingerprint(text):
    words = text.encode().lower().split()
    if not words:
        return 0
    k = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + k]), seed=42) for i in range(len(words) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))




def test_fingerprints_follow_their_definition(spark):
    texts = [prose(i, 2 + i) for i in range(20)] + ["A b", "", " x\x0by "]
    assert simhash.simhash([t.encode() for t in texts]).tolist() == [fingerprint(t) for t in texts]


@pytest.mark.parametrize("block", [16, 2048])
def test_all_near_fingerprints_are_linked(spark, block):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(25)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), block=block)
    found = {r["node"]: r["root"] for r in components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == group


def test_near_duplicates_keep_one_of_each(spark, odd):
    docs = documents(spark, [prose(1, 300), prose(1, 300), prose(2, 300), prose(1, 300) + " end"])
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 0}
    assert sorted(r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()) == [0, 2]
    assert simhash.near_duplicates(odd).count() == odd.count()
    kept = [r["doc_id"] for r in simhash.keep_one_of_each(odd).collect()]
    assert kept.count(0) == 1 and kept.count(None) == 1
    assert simhash.keep_one_of_each(odd.limit(0)).count() == 0


def test_repeated_passages_match_all_windows(spark):
    rng = random.Random(3)
    passages = [[f"p{k}_{i}" for i in range(rng.randint(40, 90))] for k in range(6)]
    texts = []
    for d in range(60):
        words = [f"d{d}_{i}" for i in range(120)]
        cut = rng.randint(0, 120)
        texts.append(" ".join(words[:cut] + passages[d % 6] + words[cut:]))
    found = {}
    for r in suffixes.repeated_passages(documents(spark, texts)).collect():
        found.setdefault(r["doc_id"], []).append((r["start"], r["end"]))
    for d, text in enumerate(texts):
        words, passage = text.split(), passages[d % 6]
        at = words.index(passage[0])
        assert found.get(d, []) == ([(at, at + len(passage))] if len(passage) >= 50 and d >= 6 else [])
    left = {r["doc_id"]: r["text"] for r in suffixes.without_repeats(documents(spark, texts)).collect()}
    assert all(left[d] == t if d not in found else left[d].split() == [w for w in t.split() if w[0] == "d"] for d, t in enumerate(texts))


def test_repeats_that_begin_with_a_frequent_phrase(spark):
    """Two texts each share the phrase and the words after it, but not those before it."""
    phrase, pairs = " ".join(f"p{i}" for i in range(45)), 12_000
    texts = [f"b{d} {phrase} " + " ".join(f"s{d % pairs}_{i}" for i in range(5)) for d in range(2 * pairs)]
    found = {(r["doc_id"], r["start"], r["end"], *r["first_doc_ids"]) for r in suffixes.repeated_passages(documents(spark, texts)).collect()}
    assert found == {(d, 1, 51, d - pairs) for d in range(pairs, 2 * pairs)}


@pytest.mark.parametrize("neighbours", [0, 8, 1000])
def test_repeated_windows_equal_brute_force(spark, monkeypatch, neighbours):
    monkeypatch.setattr(suffixes, "NEIGHBOURS", neighbours)
    monkeypatch.setattr(suffixes, "PART_ROWS", 100)  # runs of equal windows reach over several parts
    rng, common = random.Random(5), prose(0, 52)
    texts = [" ".join([prose(100 + rng.randrange(9), 55), common, *([common] if d % 7 == 0 else []), prose(d, 9)]) for d in range(60)]
    texts += ["la " * 80, "la " * 70 + "lo", " ".join(prose(100, 55).split()[5:]), *[prose(200 + rng.randrange(30), 70) for _ in range(60)]]
    firsts, want = {}, set()
    for d, text in enumerate(texts):
        words = text.split()
        for at in range(len(words) - 49):
            first = firsts.setdefault(tuple(words[at : at + 50]), (d, at))
            if first != (d, at):
                want.add((d, at, *first))
    got = []
    for r in suffixes.repeated_runs(documents(spark, texts)).collect():
        got += [(r["doc_id"], r["place"] + k, r["first_doc_id"], r["first_place"] + k) for k in range(r["windows"])]
    assert sorted(got) == sorted(want)


def test_repeats_of_odd_rows(spark, odd):
    assert suffixes.repeated_passages(odd.limit(0)).count() == 0
    kept = suffixes.without_repeats(odd)
    assert kept.columns == odd.columns and kept.filter("doc_id is null or doc_id < 8").count() == odd.count() - 1


def test_packing_holds_every_token_once(spark, odd):
    from tokenizers import Tokenizer

    path, capacity = tokenizer_file(BYTE_LEVEL), 64
    texts = [prose(i, 1 + i * 7) for i in range(60)] + [t or "" for t in ODD]
    pieces = packing.pack(documents(spark, texts), path, capacity).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        own = sorted((p["start"], p["ids"]) for p in pieces if p["doc_id"] == doc_id)
        ids = np.frombuffer(b"".join(i for _, i in own), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert sum(n < capacity for n in sequences.values()) <= 3 and max(sequences.values()) == capacity
    assert packing.pack(odd.limit(0), path).count() == 0


def test_rests_that_never_fit_are_joined_in_time(monkeypatch):
    monkeypatch.setattr(packing, "HELD", 5)
    packer = packing.Packer(100, 0)
    for i in range(200):
        packer.add(i, bytes(4 * 60))
        assert packer.levels.sum() <= 5
    packer.finish()
    filled = Counter()
    for _, _, length, _, sequence, _, _ in packer.done:
        filled[sequence] += length
    assert sum(filled.values()) == 200 * 60 and sum(n < 100 for n in filled.values()) <= 200 // 5


def test_fill_levels_minimise_the_sum_of_squares():
    draw, packer = random.Random(4), packing.Packer(16, 0)
    for i in range(600):
        size, before = draw.randint(1, 15), packer.levels.copy()

        def after(level):
            n = before.copy()
            n[level] -= level > 0
            n[level + size] += level + size < 16
            return int((n**2).sum())

        best = min(after(level) for level in range(17 - size) if not level or before[level])
        packer.add(i, bytes(4 * size))
        assert int((packer.levels**2).sum()) == best


def test_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    path, draw = tokenizer_file(BYTE_LEVEL), random.Random(2)
    signs = [*map(chr, range(0x250)), *map(chr, range(0x2000, 0x2070)), "\u3000", "\ufeff", "中", "𝄞", "٠", "  ", " ", " ", "'s", "'LL", "<|endoftext|>", "\r\n"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 30))) for _ in range(5000)] + ["a" * 50_000, " " * 50_000]
    ours, theirs = ByteIds(path), Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert all(np.frombuffer(ours.ids(t), "<u4").tolist() == e.ids for t, e in zip(texts, theirs))


def test_token_counts_equal_the_library(spark, odd):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file(PIECES)
    texts = [prose(i, 50) for i in range(20)] + ODD + ["a  b", " a ", "x▁y", "x \n y"]
    model = SentencePieceProcessor(model_file=path)
    for table_words in (0, 30):
        found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(documents(spark, texts), path, table_words).collect()}
        assert found == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}


def test_scores_are_exact_for_large_components(spark):
    draw = np.random.default_rng(8)
    rows = [(i, (draw.integers(-(1 << 41), 1 << 41, 3) / 2**20).tolist()) for i in range(60)]
    found = nearest.top_by_inner_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, top=59).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    assert {r["vec_id"]: r["score"] for r in found} == {i: sum(a * b for a, b in zip(whole[0], whole[i])) for i in range(1, 60)}
    huge = spark.createDataFrame([(0, [1e300]), (1, [1e300]), (2, [-3.0]), (3, [0.0])], "vec_id long, embedding array<double>")
    assert [r["score"] for r in nearest.top_by_inner_product(huge, F.col("vec_id") == 0).orderBy("rank").collect()] == [nearest.GREATEST, 0, -nearest.GREATEST]


def test_far_annuli_stay_closed(spark, monkeypatch):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16)) * 20
    points = centres[np.arange(20_000) % 40] + draw.normal(size=(20_000, 16)) * 0.1
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v) for i, v in enumerate((points / norms).tolist())], "vec_id long, embedding array<double>")
    opened, search = [], nearest._search
    monkeypatch.setattr(nearest, "_search", lambda pairs, *rest: opened.append(pairs.count()) or search(pairs, *rest))
    assert nearest.top_by_inner_product(table, F.col("vec_id") < 40).count() == 400
    assert sum(opened) < 40 * 8  # of at least 40 annuli for each query


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 8)).round(1)
    x[300:] = x[0]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist()), (700, None), (800, [1.0, None]), (900, [math.inf]), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    q = np.floor(1024 * x.astype(np.float32).astype(float)).astype(int)
    found = {}
    for r in nearest.top_by_inner_product(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for i in range(0, 700, 100):
        best = sorted(((-int(q[i] @ q[j]), j) for j in range(700) if j != i))[:10]
        assert found[i] == [(j, -s) for s, j in best]
    assert sorted(found) == list(range(0, 700, 100))
    assert nearest.top_by_inner_product(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(1 << 62)).alias("key"), (F.col("id") % 50 + 1).alias("size"))
    rows = rows.union(spark.range(2000).select(F.lit(77 << 32) + F.col("id"), F.lit(20)))  # one crowded region
    placed = sharding.shard(rows, 8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 120 and len(placed) == 7000
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in placed.groupby("shard"))
    assert placed.sort_values("key")["shard"].is_monotonic_increasing
    assert sharding.shard(rows.limit(0), 8).count() == 0


def test_sketches_and_neighbours(spark, odd):
    long, part = prose(1, 2000), " ".join(prose(1, 2000).split()[:300])
    df = spark.createDataFrame([(long, part, prose(9, 500))], "a string, b string, c string").select(*[sketches.sketch(F.col(c)).alias(c) for c in "abc"])
    inside, apart = df.select(sketches.containment(F.col("b"), F.col("a")), sketches.containment(F.col("c"), F.col("a"))).first()
    assert inside > 0.95 and apart < 0.05
    docs = documents(spark, [str(i) for i in range(300)]).select("doc_id", "text")
    following = {r["doc_id"]: r["next"]["doc_id"] for r in sketches.with_next(docs).collect()}
    assert following == {i: (i - 1) % 300 for i in range(300)}
    assert sketches.with_next(odd.select("doc_id", "text").withColumn("hashes", sketches.sketch(F.coalesce("text", F.lit(""))))).count() == odd.count()


def test_short_texts_are_found_in_long_ones(spark):
    long = prose(7, 3000)
    words = long.split()
    rows = [(long, " ".join(words[at : at + n]), prose(at, n)) for n in (20, 40, 60, 100) for at in range(100, 2000, 300)]
    near = sketches.containment
    s = {c: sketches.sketch(F.col(c)) for c in ("long", "part", "other")}
    df = spark.createDataFrame(rows, "long string, part string, other string").select(*[h.alias(c) for c, h in s.items()])
    found = df.select(near(F.col("part"), F.col("long")), near(F.col("other"), F.col("long")), sketches.merged(F.col("part"), F.col("long")) == F.col("long")).collect()
    assert {tuple(r) for r in found} == {(1.0, 0.0, True)}


def test_document_sketches(spark, tmp_path):
    texts = [prose(i, n) for i, n in enumerate((200, 300, 40, 500))] + ["", "ñ 𝄞"]
    documents(spark, [*texts[:5], None, texts[5]]).write.parquet(str(tmp_path / "documents.parquet"))
    texts.insert(5, "")

    def hashes(text):  # 31 bits of the hash of the hashes of five words
        return {x for (x,) in spark.createDataFrame([(text,)], "t string").select(F.explode(sketches.shingles(F.col("t")))).collect() if x < 1 << 30}

    def alike(a, b):
        a, b = hashes(a), hashes(b)
        return len(a & b) / min(len(a), len(b)) if a and b else float(len(a) == len(b))

    for r in sketches.document_sketches(spark, str(tmp_path)).collect():
        text, following = texts[r["doc_id"]], texts[r["doc_id"] - 1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["near_edited"] == alike(text, edited) and r["near_next"] == alike(text, following)
        assert r["fingerprint"] == "".join(f"{x:08x}" for x in sorted(hashes(text)))


def test_segmentations_are_drawn_without_replacement(spark):
    model = SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    every, ways = sum(1 / (rank + 10) for rank in range(model.get_piece_size())), {}

    def spell(rest, ids, weight):
        if not rest:
            ways[tuple(ids)] = weight
        for end in range(1, len(rest) + 1):
            piece = model.piece_to_id(rest[:end])
            if piece != model.unk_id():
                spell(rest[end:], [*ids, piece], weight / (10 - model.get_score(piece)) / every)

    spell("▁then", [], 1.0)
    total, n = sum(ways.values()), 20_000
    keys = np.array([zlib.crc32(str(i).encode()) << 20 for i in range(n)], dtype=np.uint64)
    vocabulary = segmentation.Vocabulary(tokenizer_file(PIECES))
    drawn = segmentation._ways(segmentation._Lattice(vocabulary, ["then"] * n, keys), 3)
    assert all(len({tuple(w[3]) for w in ws}) == 3 and ws[0][1] > ws[1][1] > ws[2][1] for ws in drawn)
    first = Counter(tuple(ws[0][3].tolist()) for ws in drawn)
    pairs = Counter(tuple(tuple(w[3].tolist()) for w in ws[:2]) for ws in drawn)
    a, b = sorted(ways, key=ways.get)[:-3:-1]
    p, q = ways[a] / total, ways[b] / total
    assert abs(first[a] / n - p) < 0.015 and abs(pairs[a, b] / n - p * q / (1 - p)) < 0.015


def test_segmentation_takes_words_together():
    vocabulary = segmentation.Vocabulary(tokenizer_file(PIECES))

    def calls(n):
        """Function calls for the lattice of n different words."""
        text, made = " ".join(f"w{i}" for i in range(10_000, 10_000 + n)), Counter()
        before = sys.getprofile()
        sys.setprofile(lambda frame, event, _: made.update([event]))
        try:
            segmentation._Lattice(vocabulary, [text], np.zeros(1, dtype=np.uint64))
        finally:
            sys.setprofile(before)
        return made["call"] + made["c_call"]

    assert calls(5000) < 2 * calls(50)


def test_segmentations_decode_to_their_texts(spark, odd):
    path = tokenizer_file(PIECES)
    encoded = segmentation.encode(odd, path, 3)
    for r in segmentation.decode(encoded, path).collect():
        if r["doc_id"] is not None:
            assert r["text"] == (ODD[r["doc_id"]] or "")
    assert segmentation.encode(odd.limit(0), path).count() == 0
