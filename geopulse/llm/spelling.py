"""Group the spellings of a word: misspellings point to the usual form.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Near words are found on permuterm rotations: a terminator marks a word's
end, and every rotation of the marked word is listed. The rotation that ends with the
character to skip turns the rest of the word into a prefix. Words that differ in
that character share this prefix, and a word without the character has the prefix as
a rotation of its own. So near words meet in groups of the sorted list. A group holds
at most one word for each character that can stand in the skipped place, and one
without it: its size is bounded by the alphabet, not by the number of words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import written

# Letters of the Latin alphabet up to U+00FF, and the two signs that stand among them.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Marks the end of a word in its rotations; no word holds it.
END = "\x00"


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, pattern: str = LETTERS) -> DataFrame:
    """``word, n``: the runs of letters in whole texts, A-Z lower-cased, and how often each occurs.

    Shorter and rarer words are left out. Null texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(pattern), 0)).alias("run")).filter(F.length("run") >= least_length)
    # Spellings in capitals are joined after the first count, on distinct runs.
    counts = runs.groupBy("run").count().groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n"))
    return counts.filter(F.col("n") >= least_count)


def _rotation(word: Column, start: Column, skipped: int) -> Column:
    """The marked word from character ``start`` on, then round to the character before, less the last ``skipped``."""
    return F.concat(F.substring(word, start + 1, F.length(word)), F.lit(END), F.substring(word, F.lit(1), start - skipped))


def rotations(words: DataFrame) -> DataFrame:
    """Every word under each prefix at which it can meet near words.

    ``skips`` tells whether a character of the word was skipped. ``leads`` is true
    if it was and differs from the one before it: of a run of equal characters any
    can be deleted with one result, which counts once.
    """
    word, length = F.col("word"), F.length("word")
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(_rotation(word, i, 0).alias("prefix"), F.lit(False).alias("skips"), F.lit(False).alias("leads")))
    skipping = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.struct(
            _rotation(word, i, 1).alias("prefix"),
            F.lit(True).alias("skips"),
            ((i == 1) | (F.substring(word, i, F.lit(1)) != F.substring(word, i - 1, F.lit(1)))).alias("leads"),
        ),
    )
    return words.filter(length > 0).select("word", "n", F.inline(F.concat(whole, skipping)))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, best`` for words that have near ones, from a table of distinct words and counts.

    ``best`` is the near word (``word, n``) with the largest count, of equal ones the first by code point.
    """
    group = Window.partitionBy("prefix")
    # Sorted within its group, each word reads the best of the others off the first two rows.
    order = group.orderBy(F.desc("n"), "word")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    candidate = F.struct((-F.col("n")).alias("rank"), "word")
    met = rotations(words).select(
        "word",
        "n",
        "skips",
        "leads",
        F.count(F.lit(1)).over(group).alias("size"),
        F.count_if("skips").over(group).alias("skipping"),
        F.count_if("leads").over(group).alias("leading"),
        F.when(F.row_number().over(order) == 1, F.nth_value(candidate, 2).over(every)).otherwise(F.first(candidate).over(every)).alias("other"),
    )
    # A word that skips a character meets words with another one there, and perhaps the word without it.
    replaced = F.col("skipping") - 1
    shorter = F.when(F.col("leads"), F.col("size") - F.col("skipping")).otherwise(0)
    near = F.when(F.col("skips"), replaced + shorter).otherwise(F.col("leading"))
    best = F.min("other")
    return (
        met.filter("size > 1")
        .groupBy("word", "n")
        .agg(F.sum(near).alias("n_near"), F.struct(best["word"].alias("word"), (-best["rank"]).alias("n")).alias("best"))
    )


def spelling_variants(words: DataFrame, ratio: float = 5) -> DataFrame:
    """The usual form of each word of a table ``word, n`` of distinct words and their counts.

    ``form`` is the near word with the largest count, if that is at least ``ratio`` times
    the word's own, and ``form_n`` its count; else both are null. ``root`` is where the forms
    lead: the form's form and so on, or the word itself. ``n_near`` counts the near words.
    ``ratio`` must be above 1, so that forms never lead round in a circle. An empty table
    gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = written(words.select("word", "n"), "words")
    is_form = F.col("best.n") >= ratio * F.col("n")
    near = near_words(words).select("word", "n_near", F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n"))
    formed = written(words.join(near, "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0))), "forms")

    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    least, most = formed.agg(F.min("n"), F.max("n")).first()
    # Counts grow by ``ratio`` with every form, which bounds the way to a root; each round doubles the steps taken.
    steps = math.floor(math.log(most / least, ratio) + 1e-9) if least else 0
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
