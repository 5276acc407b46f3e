"""Positions and ranks over a total order, without a single-task window.

``top_rows`` serves bounded reports (top k, a page): every task keeps its own
best k rows and only those meet in the final step. ``with_position`` numbers
every row of an unbounded result: rows are range-partitioned on the order,
numbered inside their partition and written once; the sizes of the partitions
before them, read from the same table, shift the numbers. The only data
gathered in one place is one count per partition. ``with_previous`` gives every row
the one before it in the same way: what crosses partitions is one row of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.session import new_work_folder

OrderSpec = Sequence[Column]


def top_rows(df: DataFrame, order: OrderSpec, k: int, name: str = "rank", as_long: bool = False) -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based position in ``name``.

    ``order`` must be a total order (end it with a unique column) so that the
    result does not depend on partitioning.
    """
    if k is None:
        return with_position(df, order, name, as_long=as_long)
    best = df.orderBy(*order).limit(int(k))
    pos = F.row_number().over(Window.orderBy(*order))
    return best.withColumn(name, pos.cast("long") if as_long else pos.cast("int"))


def with_position(
    df: DataFrame,
    order: OrderSpec,
    name: str = "pos",
    partitions: int | None = None,
    as_long: bool = True,
) -> DataFrame:
    """Every row of ``df`` with its 1-based position in a total ``order``.

    The order must be total (end it with a unique column). Range partitioning
    splits even a heavily repeated leading key, because the boundaries are
    drawn on the whole order including the unique tail.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Range boundaries are drawn from a sample, so a second run of the shuffle
    # may cut elsewhere. Rows and sizes must come from one run: write it.
    folder = f"{new_work_folder(spark, 'positions')}/rows"
    tagged.write.parquet(folder)
    tagged = spark.read.schema(tagged.schema).parquet(folder)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a size bound known before the job runs.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33) + 1
    pos = F.col("_offset") + local
    return numbered.withColumn(name, pos if as_long else pos.cast("int")).drop("_part", "_mid", "_offset")


def with_previous(df: DataFrame, order: Sequence[str], values: Sequence[str], name: str = "previous", partitions: int | None = None) -> DataFrame:
    """Every row of ``df`` with ``values`` of the row before it in a total ``order``, as a struct.

    The struct is null for the first row. A key that leads the order may hold any
    share of the rows: its rows are cut over several partitions like all others.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows and seams must come from one cut of the order, so it is written.
    folder = f"{new_work_folder(spark, 'neighbours')}/rows"
    df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    row = F.struct(*values)
    last = rows.groupBy("_part").agg(F.max_by(row, F.struct(*order)).alias("_last"))
    # One row per partition, however many rows the table has.
    seams = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before"))
    within = F.lag(row).over(Window.partitionBy("_part").orderBy(*order))
    return rows.withColumn(name, within).join(F.broadcast(seams), "_part").withColumn(name, F.coalesce(name, "_before")).drop("_part", "_before")


def ranked_counts(
    counts: DataFrame,
    value: str,
    k: int | None,
    n: str = "n",
    name: str = "rank",
) -> DataFrame:
    """Rank counted values: ``n`` descending, then value ascending by code point."""
    order = [F.col(n).desc(), F.col(value).asc()]
    if k is None:
        return with_position(counts, order, name, as_long=False)
    return top_rows(counts, order, k, name)
