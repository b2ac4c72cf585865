"""Players active between any two months, from one stored summary per month.

A summary is a sketch of the players' names. Sketches can be united and intersected, so any span of months is
answered from the summaries alone, and new matches of a month change only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.plans.deliveries import name_uses

#: Sketches keep up to 2**14 names exactly, and estimate beyond with a standard error of 0.8%.
LOG_ENTRIES = 14
SUMMARY_SCHEMA = "players BINARY, month DATE"


def month_summaries(balls: DataFrame) -> DataFrame:
    """One sketch of the names of batters, bowlers and non-strikers per calendar month of play."""
    uses = name_uses(balls.where("match_date is not null"), F.trunc("match_date", "month").alias("month"))
    return uses.groupBy("month").agg(F.theta_sketch_agg("name", LOG_ENTRIES).alias("players"))


def store_summaries(balls: DataFrame, path: str) -> None:
    """Write the summaries of the months in `balls`, replacing those months' earlier summaries and no others."""
    month_summaries(balls).select("players", "month").repartition("month").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def players_between(summaries: DataFrame) -> DataFrame:
    """For every two months: players of all months from one to the other, and players that both months have.

    Each month's sketch goes to all months before it, and a running union grows from each of these on. There is one
    summary per calendar month, so pairs stay few however many matches there are.
    """
    earlier = Window.partitionBy(F.lit(0)).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = summaries.select("month", F.collect_list("month").over(earlier).alias("starts"))
    pairs = starts.select("month", F.explode("starts").alias("from_month")).join(summaries, "month")
    since = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pairs.select(
        "from_month", F.col("month").alias("to_month"),
        F.theta_sketch_estimate(F.theta_union_agg("players", LOG_ENTRIES).over(since)).cast("double").alias("players"),
        F.theta_sketch_estimate(F.theta_intersection(F.first("players").over(since), F.col("players"))).cast("double").alias("in_both"))
