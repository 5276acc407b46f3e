"""From raw documents to a tokenised training mix.

``STAGES`` names the steps in order. Each takes a session, the documents that the
step before kept, and the folder of landed tables, and returns a DataFrame that
is written before the next step reads it. All but the last return the columns
they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm import bpe, duplicates, jobs, language, mixing, neardup
from geopulse.llm.common import documents, written


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, an unknown language, or several at once."""
    languages = language.learn_languages(docs)
    return docs.filter(language.identify(F.col("text"), languages)["accepted"])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return duplicates.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return neardup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight: a document stands in the mix as often as it is taken."""
    return mixing.mix(docs).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document; ``exact`` tells whether decoding gives its text back."""
    ranks = bpe.read_ranks(spark, jobs.ranks_path())
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks, exact="exact")
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), "exact")


STAGES = [
    ("language identification", keep_identified),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed ``documents``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
