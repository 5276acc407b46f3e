"""The stages of the corpus pipeline, on documents made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

import corpus_pipeline
from geopulse.llm import bpe, duplicates, jobs, language
from geopulse.llm.common import sample_texts

# Columns with names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, _key int, _sha string, _row int, _found string, _doc int, _text int"


def sentence(rng: random.Random, syllables: str, n: int) -> str:
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(9)
    kinds = {"aa": "the ing ough sh and wi", "bb": "eau que ment oi les ai"}
    texts = [(sentence(rng, kinds[lang], rng.randint(60, 200)), lang) for lang in ("aa", "bb") for _ in range(150)]
    texts += [texts[0], texts[0], (texts[1][0] + " end", "aa"), (None, None), ("", "aa"), ("² ½ ①", "aa"), (sentence(rng, kinds["bb"], 20_000), "bb")]
    return [(i, text, lang, f"s{i % 3}", 1, "x", 2, "y", 3, 4) for i, (text, lang) in enumerate(texts)]


def test_stages_keep_change_and_encode(spark, rows, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    identified = stages["language identification"](spark, docs, str(tmp_path))
    kept = {r["doc_id"] for r in identified.collect()}
    assert identified.columns == docs.columns and {303, 304, 305}.isdisjoint(kept) and len(kept) >= 300
    single = stages["exact duplicates"](spark, docs, str(tmp_path))
    assert single.columns == docs.columns and {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in single.collect()} == {0, 300, 303}
    apart = stages["near duplicates"](spark, single, str(tmp_path))
    assert apart.columns == docs.columns and {r["doc_id"] for r in single.collect()} - {r["doc_id"] for r in apart.collect()} == {302}
    mixed = stages["source mixing"](spark, apart, str(tmp_path))
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in apart.collect()}
    ranks = bpe.read_ranks(spark, jobs.ranks_path())
    coder = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = stages["byte-level BPE"](spark, docs, str(tmp_path)).collect()
    assert len(tokens) == len(rows)
    for r in tokens:
        assert r["exact"] and r["token_ids"] == coder.encode_ordinary(rows[r["doc_id"]][1] or "") and r["n_tokens"] == len(r["token_ids"])
    assert corpus_pipeline.run(spark, str(tmp_path)).filter("exact").count() > 300


def test_inexact_round_trips_show(spark):
    ranks = {bytes([b]): b for b in range(256)}
    docs = spark.createDataFrame([("a", "x", "y"), (None, "x", "y")], "text string, _row string, exact string")
    encoded = bpe.encode(docs, ranks, exact="exact")
    assert [tuple(r) for r in encoded.orderBy("text").collect()] == [(None, "x", [], True), ("a", "x", [97], True)]


def test_copies_with_null_keys_go(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "a"), (None, "b"), (None, "b"), (None, None)], "doc_id long, text string")
    kept = duplicates.duplicate_groups(docs).filter("kept").count()
    left = duplicates.drop_duplicates(docs)
    assert left.count() == kept == 4 and left.filter("doc_id = 1").count() == 1


def test_passages_come_from_all_over_the_texts(spark):
    header = "same header " * 100
    docs = spark.createDataFrame([(i, header + f"body{i} " * 1000, "aa") for i in range(60)], "doc_id long, text string, lang string")
    passages = [text for _, text in sample_texts(docs, "lang", 60, chars=500)]
    assert {len(p) for p in passages} == {500} and sum("body" in p for p in passages) > 45
    short = spark.createDataFrame([(1, "short", "aa"), (2, "", "aa")], docs.schema)
    assert sorted(text for _, text in sample_texts(short, "lang", 5, chars=500)) == ["", "short"]


def test_signs_that_only_look_like_letters():
    classifier = language.Classifier({lang: (b"x", b"x") for lang in ("aa", "bb")})
    assert all(classifier.classify(text)[0] == "und" for text in ("²", "½ ①", "٣ 5", "_"))
    assert all(classifier.classify(text)[0] != "und" for text in ("é", "日", "ª"))
