"""Operators on small tables made up for these tests, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from geopulse.llm import archives, bpe, duplicates, likelihood, mixing, neardup, neighbours, shingles, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, component long, size string, rest array<int>"


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("aeiou") + rng.choice("bcdfgklmnprst") + rng.choice("aeiou") + rng.choice(["", "n", "st"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, null, empty and long texts; columns with names that the operators use inside."""
    rng = random.Random(11)
    texts = [words(rng, rng.randrange(3, 120)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4], f"{texts[5]} end", f"new {texts[5]}", None, "", " \n\t", "ok", words(rng, 30_000)]
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", 1, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_exact_duplicates(docs, rows):
    got = {r["doc_id"]: tuple(r)[1:] for r in duplicates.duplicate_groups(docs).collect()}
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for text, ids in groups.items():
        for i in ids:
            assert got[i] == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    left = duplicates.drop_duplicates(docs)
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.select("doc_id").collect()) == sorted(map(max, groups.values()))


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        parts = (text or "").lower().split()
        sets[doc_id] = {tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if sets[a] and 100 * common >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in neardup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert neardup.drop_near_duplicates(docs).count() == len(set(root.values()))


def test_large_families_are_compared_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in neardup.near_duplicates(docs).collect()}
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 50)
    assert {tuple(r) for r in neardup.near_duplicates(docs).collect()} == whole


def test_a_shared_template_holds_no_family_together(spark, monkeypatch):
    rng = random.Random(5)
    header = words(rng, 60)
    bodies = [words(rng, 60) for _ in range(600)]
    bodies += [f"{bodies[i]} more" for i in range(5)]
    docs = spark.createDataFrame([(i, f"{header} {body}") for i, body in enumerate(bodies)], "doc_id long, text string")
    sets = [shingles.shingles(f"{header} {body}") for body in bodies]
    members = [(i, neardup._set_id(s), len(s), 0) for i, s in enumerate(sets)]
    family = spark.createDataFrame(members, "node long, set_id binary, n_shingles long, component long")
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 1000)
    split = neardup.split_large_families(docs, family, "doc_id", "text").collect()
    assert {(r["node"], r["component"]) for r in split} == {(i + d, i) for i in range(5) for d in (0, 600)}
    groups = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(docs).collect()}
    assert groups == {i: i - 600 if i >= 600 else i for i in range(605)}


def test_mix_meets_targets_and_repeats_itself(docs, rows):
    plan = mixing.plan_mix(docs)
    got = plan.select("doc_id", "source", "size", "source_size", "target", "taken", "shards").collect()
    assert len(got) == len(rows)
    assert {tuple(r[:6]) for r in got} == {tuple(r[:6]) for r in mixing.plan_mix(docs.repartition(2)).select(*got[0].asDict()).collect()}
    sources: dict = {}
    for r in got:
        assert r["taken"] == r["size"] * len(r["shards"]) <= 2 * r["size"] or r["size"] == 0
        sources.setdefault(r["source"], [r["source_size"], r["target"], 0, 0])
        sources[r["source"]][2] += r["taken"]
        sources[r["source"]][3] += r["size"]
    assert sum(s[1] for s in sources.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    for size, target, taken, total in sources.values():
        assert size == total and target <= 2 * size + 1e-6
        assert taken <= target + 1e-6
    mixed = mixing.mix(docs)
    assert mixed.count() == sum(len(r["shards"]) for r in got) and set(docs.columns) < set(mixed.columns)


def test_a_larger_mix_has_more_shards(docs, monkeypatch):
    few = mixing.plan_mix(docs).agg(F.sum("taken"), F.max(F.array_max("shards"))).first()
    monkeypatch.setattr(mixing, "WORDS_A_SHARD", 1000)
    mixed = mixing.mix(docs).select("shard", F.spark_partition_id().alias("part")).distinct().collect()
    assert few[1] < 16 <= max(r["shard"] for r in mixed) < 64
    assert len({r["part"] for r in mixed}) == len({r["shard"] for r in mixed}) == len(mixed)


def test_targets_are_reshared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 20.0, "b": 2995 / 3, "c": 2 * 2995 / 3, None: 0.0})


def test_shards_share_blocks_without_loss(spark):
    blocks = spark.createDataFrame([("a", 70), ("b", 3), (None, 55)], "source string, n long")
    quotas = mixing.shard_quotas(blocks, depth=3).collect()
    by_source, by_shard = Counter(), Counter()
    for r in quotas:
        by_source[r["source"]] += r["quota"]
        by_shard[r["shard"]] += r["quota"]
    assert by_source == {"a": 70, "b": 3, None: 55} and set(by_shard.values()) == {16}


def test_bpe_equals_tiktoken_and_decodes(docs, rows, monkeypatch):
    ranks = {bytes([b]): b for b in range(256)} | {b"an": 256, b" a": 257, b"st": 258, b" an": 259}
    coder = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, ranks)
    got = encoded.select("doc_id", "token_ids", bpe.decode(F.col("token_ids"), ranks).alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = rows[r["doc_id"]][1] or ""
        assert r["token_ids"] == coder.encode_ordinary(text) and bytes(r["back"]) == text.encode()


def test_bpe_of_a_long_text_without_white_space(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"!!": 256}
    text = "ab  " * 10 + "!" * 100_001 + " é" * 50_000
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    coder = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert [r[0] for r in bpe.encode(docs, ranks).select("token_ids").collect()] == [coder.encode_ordinary(text)] * 2


def test_toxicity_learns_from_the_end_of_long_texts(spark):
    # Made-up insults.
    rng = random.Random(6)
    plain = ["river", "stone", "garden", "window", "paper", "silver", "market", "summer", "bridge", "candle"]
    long = [" ".join(rng.choices(plain, k=1500)) for _ in range(120)]
    labelled = [(i, t + (" you blorgface snarkhead" if i % 2 else ""), i % 2) for i, t in enumerate(long)]
    model = toxicity.learn(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"))
    assert model.score(" ".join(rng.choices(plain, k=3000)) + " you blorgface snarkhead") > 0.7
    assert model.score(" ".join(rng.choices(plain, k=30000))) < 0.3


def test_likelihood_counts_and_base(docs, rows):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    model = likelihood.learn(docs, os.path.join(folder, "piece_bpe_32k.model"), F.col("doc_id") % 3 != 0)
    counts = Counter()
    for i, text, *_ in rows:
        if i % 3:
            counts.update([*(text or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.train_tokens, model.distinct) == (total, distinct)
    for r in likelihood.score_texts(docs, model).collect():
        tokens = [*(rows[r["doc_id"]][1] or "").encode().lower().split(), None]
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(t in counts for t in tokens))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert math.isfinite(r["score"]) and r["score"] < 0


def test_neighbours_equal_brute_force(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(40)]
    odd = [(900, None), (920, [0.0] * 6), (940, [1.0, None] + [0.0] * 4), (960, [float("nan")] * 6), (980, [float("inf")] * 6), (1000, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(got) == list(range(0, 340, 20))
    for query, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(v, vectors[query][1], strict=True)), i) for i, v in vectors if i != query)
        assert [found[k + 1][0] for k in range(5)] == [i for _, i in scores[:5]]
        assert found[1][1] == pytest.approx(-scores[0][0])


def test_neighbours_from_several_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 100)
    monkeypatch.setattr(neighbours, "SAMPLE", 600)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 48))
    vectors = centres[rng.integers(0, 40, 4000)] + 0.6 * rng.normal(size=(4000, 48))
    vectors[:3] *= 30  # lists of their own, with fewer vectors than are asked for
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found: dict = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=20).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
        assert r["score"] == pytest.approx(float(vectors[r["query_id"]] @ vectors[r["vec_id"]]))
    assert sorted(found) == list(range(0, 4000, 20)) and {len(ids) for ids in found.values()} == {20}
    scores = vectors[::20] @ vectors.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    recall = sum(len(found[20 * i] & set(ids.tolist())) for i, ids in enumerate(true)) / true.size
    assert recall > 0.95


def test_archives_round_trip(spark, tmp_path):
    pages = [(20000101000000 + i, body) for i, body in enumerate([b"one", b"two", b"one", b"", b"", b"one"])]
    head = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
    data = b"filedesc://a 0.0.0.0 20000101 text/plain %d\n%s\n" % (len(head), head)
    for date, body in pages:
        content = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + body
        data += b"http://x/ 1.2.3.4 %d text/html %d\n%s\n" % (date, len(content), content)
    with archives.created(str(tmp_path / "a.arc.gz")) as write:
        write(data)
    arcs = spark.createDataFrame([(str(tmp_path / "a.arc.gz"),)], "path string")
    got = archives.read_captures(archives.convert(arcs, str(tmp_path / "out"))).orderBy("date").collect()
    assert [r["record_type"] for r in got] == ["revisit", "response", "revisit", "revisit", "response", "response"]
    assert [r["payload_bytes"] for r in got] == [3, 3, 3, 0, 0, 3]
    assert got[0]["refers_to_date"] == got[2]["refers_to_date"] == got[5]["date"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    ranks = {bytes([b]): b for b in range(256)}
    assert duplicates.duplicate_groups(none).count() == neardup.near_duplicates(none).count() == 0
    assert mixing.plan_mix(none).count() == mixing.mix(none).count() == bpe.encode(none, ranks).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).count() == 0


def test_samples_take_the_first_hashes_of_every_stratum(spark):
    from geopulse.llm.common import sample_texts

    rows = spark.range(0, 3000, 1, 50).selectExpr("id as doc_id", "if(id % 10 = 0, 'rare', 'common') as lang", "concat('text ', id) as text")
    odd = spark.createDataFrame([(None, "rare", "x"), (1, None, "x"), (2, "rare", None)], "doc_id long, lang string, text string")
    ranked = rows.selectExpr("doc_id", "lang", "text", "row_number() over (partition by lang order by xxhash64(doc_id), doc_id) as r")
    expected = {(r["lang"], r["text"]) for r in ranked.filter("r <= 7").collect()}
    found = sample_texts(rows.union(rows).union(odd), "lang", 7)
    assert len(found) == 14 and set(found) == expected


def test_samples_of_joined_texts_are_picked_before_the_join(spark, monkeypatch):
    from geopulse.llm.common import sample_texts

    texts = spark.range(300).selectExpr("if(id % 50 = 0, null, id % 200) as doc_id", "concat('text ', id) as text")
    labels = spark.range(0, 200, 2).selectExpr("id as doc_id", "if(id % 30 = 0, null, id % 4) as toxic")
    joined = texts.join(labels, "doc_id")
    ranked = joined.filter("toxic is not null").groupBy("toxic", "doc_id").agg(F.min("text").alias("text"))
    ranked = ranked.selectExpr("*", "row_number() over (partition by toxic order by xxhash64(doc_id), doc_id) as r")
    expected = {(r["toxic"], r["text"]) for r in ranked.filter("r <= 7").collect()}
    plans, frame = [], type(joined)
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda self: plans.append(self._jdf.queryExecution().optimizedPlan().toString()) or collect(self))
    found = sample_texts(joined, "toxic", 7)
    assert len(found) == 14 and set(found) == expected
    # The join with the labels lies above the choice of texts, as does the one with their strata.
    assert plans[0].partition("Join LeftSemi")[0].count("Join Inner") == 2
