"""Token counts equal the lengths that the tokenizer returns for whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from geopulse.llm import tokencounts

ODD = [
    None,
    "",
    " ",
    "\n\n  \t",
    "it's  we'll  x   y​ z",
    "a<|endoftext|>b <|endoftext|> c",
    "日本語 テキスト 12 345 ½² !?! \U0001f600 é",
    "x\x1c y\x85 z\x0b w",
    "tab\tnew\nline\r\n end ",
    "same text",
    "same text",
    "word " * 60_000,
    "ab" * 50_000,
]


@pytest.fixture(scope="module")
def definition() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_counts_equal_whole_encodings(spark, definition, monkeypatch):
    rng = random.Random(8)
    signs = [" ", " ", "  ", "\n", "\t", "a", "B", "é", "1", "'s", "'", "-", " ", "　", "中", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(500)]
    whole = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string, over_limit string")
    counted = tokencounts.with_token_counts(docs, definition, limit=10)
    assert sorted(counted.columns) == ["doc_id", "n_bytes", "n_tokens", "over_limit", "text"]
    for r in counted.collect():
        text = texts[r["doc_id"]] or ""
        n = len(whole.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 10), text[:50]
    assert tokencounts.with_token_counts(docs.limit(0), definition).count() == 0


def test_forgetting_pieces_changes_nothing(definition, monkeypatch):
    texts = [f"word{i % 50} and {i}" for i in range(300)]
    tokenizer = tokencounts.load_tokenizer(definition)
    first = tokencounts.Counter(tokenizer).count(texts)
    monkeypatch.setattr(tokencounts, "REMEMBERED", 5)
    monkeypatch.setattr(tokencounts, "BATCH_BYTES", 20)
    assert tokencounts.Counter(tokenizer).count(texts) == first


def test_batches_are_balanced_by_bytes():
    groups = list(tokencounts.by_bytes(["aa", "é", "b", "ccccccc", "", "d"], 5))
    assert groups == [["aa", "é", "b"], ["ccccccc"], ["", "d"]]
    assert list(tokencounts.by_bytes([], 5)) == []
