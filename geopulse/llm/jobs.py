"""Jobs that apply the corpus operators to whole landed tables.

Each takes a session and a folder of tables and returns one row per document,
page or query, with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm import bpe, duplicates, infill, language, likelihood, mixing, neardup, neighbours, surrogates, tokencounts, toxicity
from geopulse.llm.common import documents, held_out
from geopulse.llm.names import GIVEN

# A text counts as toxic from this probability on.
TOXIC_FROM = 0.3


def ranks_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_multi_50k.tiktoken"


def pieces_path() -> str:
    """The subword vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenizer_path() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a weighted mix of all sources takes of each document."""
    docs = documents(spark, tables_dir).select("doc_id", "source", "text")
    return mixing.plan_mix(docs).drop("text")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic").filter("toxic is not null")
    out = held_out(F.col("doc_id"), 4, 2)
    model = toxicity.learn(docs.filter(~out).join(labels.dropDuplicates(["doc_id"]), "doc_id"))
    scored = docs.select("doc_id", out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, tables_dir)
    out = held_out(F.col("doc_id"), 3, 1)
    found = language.identify(F.col("text"), language.learn_languages(docs.filter(~out)))
    rows = docs.select("doc_id", out.alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def group_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, and whether it is the one that stays."""
    return duplicates.duplicate_groups(documents(spark, tables_dir))


def encode_documents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and decoded bytes of every document."""
    ranks = bpe.read_ranks(spark, path or ranks_path())
    encoded = bpe.encode(documents(spark, tables_dir).select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one that stays."""
    return neardup.near_duplicates(documents(spark, tables_dir))


def score_likelihood(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every document, by the lattice model and by plain word counts."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    out = held_out(F.col("doc_id"), 7, 2)
    model = likelihood.learn(docs, vocabulary or pieces_path(), ~out)
    scored = likelihood.score_texts(docs, model)
    return scored.select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def replace_personal_data(
    spark: SparkSession, tables_dir: str, key: bytes | None = None, names: tuple[tuple[str, ...], ...] = GIVEN
) -> DataFrame:
    """Every document with its personal data and secrets replaced by surrogates.

    ``key`` decides the surrogates; without one a new key is drawn, so that nobody
    can undo the replacement. ``names`` are the given names to look for, in groups
    of one gender and script.
    """
    found = surrogates.pseudonymise(F.col("text"), key or os.urandom(32), names)
    rows = documents(spark, tables_dir).select("doc_id", found.alias("found"))
    return rows.select("doc_id", "found.text", "found.entities", F.size("found.entities").alias("n_entities"))


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is arranged for learning to fill in its middle, with digests of the result and of the text restored from it."""
    made = documents(spark, tables_dir).select("doc_id", infill.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    restored = infill.restored_digest(F.col("made.text"), F.col("made.form"))
    return made.select(
        "doc_id",
        "made.n",
        "made.form",
        "made.prefix_chars",
        "made.middle_chars",
        F.col("made.sha256").alias("output_sha256"),
        restored.alias("restored_sha256"),
    )


def count_tokens(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of a context."""
    with open(path or tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    return tokencounts.with_token_counts(documents(spark, tables_dir).select("doc_id", "text"), definition).drop("text")
