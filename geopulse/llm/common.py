"""What the corpus operators share: splits, bounded samples, word counts, work tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.session import new_work_folder

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
# Groups of tasks that a sample's keys are ranked in before they are ranked together.
RANKING_GROUPS = 32


def held_out(key: Column, modulo: int, remainder: int) -> Column:
    """True for the rows kept out of training: CRC-32 of the key's text, by remainder.

    A row with a null key is never held out.
    """
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % modulo == remainder, F.lit(False))


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of few rows, since one text may be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: what follows can read the rows several times, and a lost
    executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{new_work_folder(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_texts(
    docs: DataFrame, stratum: str, rows: int, key: str = "doc_id", text: str = "text", chars: int | None = None
) -> list[tuple]:
    """At most ``rows`` texts of every value of ``stratum``, as (value, text) on the driver.

    The rows are those with the smallest hash of their key, so a rerun takes
    the same ones. Only keys are ranked; the chosen keys are then joined to
    the texts. With ``chars`` a passage of at most so many characters is taken of a text,
    from a place that the hash of its key decides. Rows with a null
    key, text or stratum are never taken.
    """
    usable = docs.filter(F.col(text).isNotNull() & F.col(stratum).isNotNull() & F.col(key).isNotNull())
    order = [F.xxhash64("_key"), F.col("_key")]
    keys = usable.select(F.col(stratum).alias("_value"), F.col(key).alias("_key")).distinct()
    # Every task passes on its first keys of a stratum. They meet in groups first,
    # so that a common stratum does not gather those of all tasks at once.
    grouped = keys.withColumn("_group", F.spark_partition_id() % RANKING_GROUPS)
    leading = grouped.withColumn("_rank", F.row_number().over(Window.partitionBy("_value", "_group").orderBy(*order))).filter(F.col("_rank") <= rows)
    final = F.row_number().over(Window.partitionBy("_value").orderBy(*order))
    chosen = leading.select("_value", "_key").withColumn("_rank", final).filter(F.col("_rank") <= rows).drop("_rank")
    taken = F.col(text)
    if chars is not None:
        places = F.greatest(F.length(text) - chars, F.lit(0)) + 1
        taken = F.substring(taken, (F.pmod(F.xxhash64(F.lit("passage"), F.col(key)), places) + 1).cast("int"), F.lit(chars))
    texts = usable.select(F.col(stratum).alias("_value"), F.col(key).alias("_key"), taken.alias("_text"))
    # ``rows`` keys per stratum: small whatever the size of the corpus. Where ``docs`` is itself
    # a join, the optimizer moves the semi-join on the key below it, so that only texts to be
    # taken are shuffled.
    keys_taken = F.broadcast(chosen.select("_key"))
    found = texts.join(keys_taken, "_key", "left_semi").join(F.broadcast(chosen), ["_value", "_key"]).groupBy("_value", "_key").agg(F.min("_text").alias("_text"))
    return [(r["_value"], r["_text"]) for r in found.orderBy("_value", F.xxhash64("_key"), "_key").collect()]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed ``documents`` table."""
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
