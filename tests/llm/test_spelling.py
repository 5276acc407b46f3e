"""Spelling variants against a search through all single edits, on words made up for these tests."""

from __future__ import annotations

import random

import pytest

from geopulse.llm import spelling


def single_edits(word: str, letters: str) -> set[str]:
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    deleted = {a + b[1:] for a, b in cut if b}
    replaced = {a + c + b[1:] for a, b in cut if b for c in letters}
    inserted = {a + c + b for a, b in cut for c in letters}
    return (deleted | replaced | inserted) - {word}


def expected(counts: dict[str, int], ratio: float) -> dict[str, tuple]:
    letters = "".join(sorted(set("".join(counts))))
    near = {word: [w for w in single_edits(word, letters) if w in counts] for word in counts}
    best = {word: min(found, key=lambda w: (-counts[w], w)) for word, found in near.items() if found}
    form = {word: w for word, w in best.items() if counts[w] >= ratio * counts[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def variants(spark, counts: dict[str, int], ratio: float = 5) -> dict[str, tuple]:
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(words, ratio).collect()}


def test_variants_equal_all_single_edits(spark):
    rng = random.Random(7)
    # Few letters, so that words have many neighbours, repeated letters and ties.
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.choice([1, 1, 2, 5, 10, 30, 200]) for _ in range(400)}
    assert variants(spark, counts) == expected(counts, 5)
    assert variants(spark, counts, 1.5) == expected(counts, 1.5)


def test_forms_are_followed_to_the_last(spark):
    chain = {"a" * (i + 1): 5 ** (9 - i) for i in range(9)}
    assert {root for _, root, *_ in variants(spark, chain).values()} == {"a"}
    with pytest.raises(ValueError, match="above 1"):
        variants(spark, chain, 1)


def test_a_frequent_word_with_many_variants(spark):
    word = "neighbourhood"
    counts = {word: 10**12} | {word[:i] + c + word[i + 1 :]: 1 for i in range(len(word)) for c in "0123456789"}
    assert variants(spark, counts) == expected(counts, 5)


def test_words_of_whole_texts(spark):
    texts = ["Garden garden, GARDEN", None, "", "x " * 30_000 + "garden", "ÀÉgarden àégarden ÀÉGARDEN", "gar1den"]
    docs = spark.createDataFrame([(t, 1, "y") for t in texts], "text string, n int, word string")
    got = {tuple(r) for r in spelling.word_counts(docs, least_count=1).collect()}
    assert got == {("garden", 4), ("ÀÉgarden", 2), ("àégarden", 1)}
    assert spelling.word_counts(docs, least_count=4).count() == 1


def test_no_words(spark):
    assert variants(spark, {}) == {}
