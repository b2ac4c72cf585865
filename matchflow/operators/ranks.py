"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.checkpoints import checkpoint_dir


def with_ranks(rows: DataFrame, column: str) -> DataFrame:
    """`rows` with `lower` and `higher`, the number of rows with a smaller and a greater value, and `total`, that of all rows.

    Rows are counted per value first, so a value that very many rows share is one row from there on. The values are then dealt
    by range: each partition counts within itself, and adds what the partitions before it hold. Nulls
    rank as one value below all others.
    """
    checkpoint_dir(rows.sparkSession)
    counts = rows.groupBy(column).agg(F.count("*").alias("equal"))
    # The ranges come from a sample of the values. They are fixed here, so that no later step sees others.
    dealt = counts.repartitionByRange(F.col(column).asc_nulls_first()).withColumn("part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("part").orderBy(F.col(column).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this window stays small in a single task.
    parts = dealt.groupBy("part").agg(F.sum("equal").alias("size"))
    before = Window.partitionBy(F.lit(0)).orderBy("part")
    offsets = parts.select(
        "part", F.coalesce(F.sum("size").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.sum("size").over(before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    places = dealt.withColumn("inside", F.coalesce(F.sum("equal").over(within), F.lit(0))).join(offsets, "part").select(
        F.col(column).alias("ranked_value"), (F.col("offset") + F.col("inside")).alias("lower"), "equal", "total")
    return rows.join(places, F.col(column).eqNullSafe(F.col("ranked_value"))).select(
        *rows.columns, "lower", (F.col("total") - F.col("lower") - F.col("equal")).alias("higher"), "total")
