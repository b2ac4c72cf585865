"""Sketch-based and sampled summaries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.checkpoints import checkpoint_dir


def approx_distinct_players(balls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct player names per gender (HyperLogLog++, relative std. error `rsd`).

    Each task keeps one fixed-size sketch per gender, so the shuffle carries sketches, not names.
    """
    roles = F.array(F.col("batter"), F.col("bowler"), F.col("non_striker"))
    names = balls.select("gender", F.explode(roles).alias("name")).where(
        F.col("name").isNotNull() & F.col("gender").isNotNull()
    )
    return names.groupBy("gender").agg(F.approx_count_distinct("name", rsd).cast("double").alias("players"))


def approx_innings_quantiles(innings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile innings totals per innings position.

    `percentile_approx` returns values present in the data with rank error at most n / accuracy.
    """
    q = F.percentile_approx("runs", [0.1, 0.5, 0.9], accuracy)
    return (
        innings.groupBy("innings")
        .agg(q.alias("q"))
        .select(
            "innings",
            F.col("q")[0].cast("bigint").alias("p10"),
            F.col("q")[1].cast("bigint").alias("p50"),
            F.col("q")[2].cast("bigint").alias("p90"),
        )
    )


def heavy_batters(balls: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Batters who faced at least `min_share` of all rows with a batter, with their row counts.

    Counts come from a partial-then-final group-by (exact, so never above the true count). The
    per-batter table (one small row per batter) is checkpointed, so the deliveries are read once;
    the total N is the sum of its counts, brought back as one number for the threshold.
    """
    checkpoint_dir(balls.sparkSession)
    per_batter = (
        balls.where(F.col("batter").isNotNull())
        .groupBy("batter")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .checkpoint()
    )
    total = per_batter.agg(F.sum("deliveries")).first()[0] or 0
    return per_batter.where(F.col("deliveries") >= F.lit(min_share * total)).select("batter", "deliveries")
