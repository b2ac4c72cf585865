"""Delivery-level analytics over the typed ball table of every innings.

Input everywhere is `flatten.ball_by_ball_all_innings(...)` (columns match_id, innings, overs, ball,
first_team, ..., batter, bowler, non_striker, batter_runs, total_runs, extras, batting_team).
Padded rows (ball NULL) stand for overs with no deliveries. Names compare exactly as written.
All aggregates are plain group-bys, so Spark combines partial aggregates map-side before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.deploy import ensure_on_executors
from matchflow.schema import STORED_NAMES


def _sum0(c: str):
    """Sum skipping NULLs, 0 when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def delivery_rows(balls: DataFrame) -> DataFrame:
    """Real deliveries only (padded rows for empty overs removed)."""
    return balls.where(F.col("ball").isNotNull())


def innings_totals(balls: DataFrame) -> DataFrame:
    """Runs, extras, deliveries and overs of every innings with at least one row."""
    return balls.groupBy("match_id", "innings").agg(
        F.first("batting_team", ignorenulls=True).alias("batting_team"),
        _sum0("total_runs").alias("runs"),
        _sum0("extras").alias("extras"),
        F.count("ball").alias("deliveries"),
        # Over positions run 0..k-1 and every over gives at least one row (an empty over gives
        # its padded row), so the number of distinct overs is the greatest position plus one.
        (F.max("overs") + 1).cast("bigint").alias("overs"),
    )


def batter_totals(balls: DataFrame) -> DataFrame:
    """Career runs, balls faced, matches and strike rate per batter."""
    return (
        delivery_rows(balls)
        .where(F.col("batter").isNotNull())
        .groupBy("batter")
        .agg(
            _sum0("batter_runs").alias("runs"),
            F.count(F.lit(1)).alias("balls"),
            F.count_distinct("match_id").alias("matches"),
        )
        .withColumn("strike_rate", F.lit(100.0) * F.col("runs") / F.col("balls"))
    )


def bowler_totals(balls: DataFrame) -> DataFrame:
    """Deliveries, runs conceded, extras, dot balls and matches per bowler."""
    return (
        delivery_rows(balls)
        .where(F.col("bowler").isNotNull())
        .groupBy("bowler")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            _sum0("total_runs").alias("runs_conceded"),
            _sum0("extras").alias("extras"),
            F.count(F.when(F.col("total_runs") == 0, F.lit(1))).alias("dot_balls"),
            F.count_distinct("match_id").alias("matches"),
        )
        .withColumn("dot_share", F.col("dot_balls") / F.col("deliveries"))
    )


def top_batters(balls: DataFrame, top: int = 10) -> DataFrame:
    """The `top` highest run scorers per gender; everyone tied at the cut is kept.

    Runs are aggregated per (gender, batter) first, so the ranking window only sees one row per
    batter; `rank() <= top` is planned as a per-partition group limit before the shuffle.
    """
    per_batter = (
        delivery_rows(balls)
        .where(F.col("batter").isNotNull() & F.col("gender").isNotNull())
        .groupBy("gender", "batter")
        .agg(_sum0("batter_runs").alias("runs"))
    )
    by_runs = Window.partitionBy("gender").orderBy(F.col("runs").desc())
    return per_batter.withColumn("rank", F.rank().over(by_runs)).where(F.col("rank") <= top)


def batting_pairs(balls: DataFrame) -> DataFrame:
    """Runs, deliveries and matches per unordered pair of batters at the crease together."""
    pairs = delivery_rows(balls).where(
        F.col("batter").isNotNull() & F.col("non_striker").isNotNull() & (F.col("batter") != F.col("non_striker"))
    )
    # Strings order by code point (binary UTF-8 order), so least/greatest give the unordered pair.
    return (
        pairs.withColumn("player_a", F.least("batter", "non_striker"))
        .withColumn("player_b", F.greatest("batter", "non_striker"))
        .groupBy("player_a", "player_b")
        .agg(
            _sum0("total_runs").alias("runs"),
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("match_id").alias("matches"),
        )
    )


def over_run_profile(balls: DataFrame) -> DataFrame:
    """Matches having each (innings, over position), their runs, and runs per match."""
    return (
        balls.groupBy("innings", "overs")
        .agg(F.count_distinct("match_id").alias("instances"), _sum0("total_runs").alias("runs"))
        .withColumn("avg_runs", F.col("runs") / F.col("instances"))
    )


def cumulative_score(balls: DataFrame) -> DataFrame:
    """Running score and delivery count after every delivery of every innings.

    The window is partitioned by (match_id, innings): one innings is a few hundred rows, so no
    partition can grow with the data.
    """
    upto_here = (
        Window.partitionBy("match_id", "innings")
        .orderBy("overs", "ball")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return delivery_rows(balls).select(
        "match_id",
        "innings",
        "overs",
        "ball",
        "total_runs",
        F.sum(F.coalesce(F.col("total_runs"), F.lit(0))).over(upto_here).cast("bigint").alias("cumulative_runs"),
        F.count(F.lit(1)).over(upto_here).alias("deliveries_so_far"),
    )


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Groups of rows equal in all stored columns (NULLs equal), with their size, when 2 or more."""
    return (
        rows.groupBy(*STORED_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def player_team_roster(balls: DataFrame) -> DataFrame:
    """Which batters batted for which team: matches and first and last match dates."""
    return (
        delivery_rows(balls)
        .where(F.col("batter").isNotNull() & F.col("batting_team").isNotNull())
        .groupBy("batting_team", "batter")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )


def name_uses(balls: DataFrame, *keep: Column) -> DataFrame:
    """Every non-NULL batter, bowler and non-striker name, once per appearance, as `name`, with the `keep` columns."""
    roles = F.array(F.col("batter"), F.col("bowler"), F.col("non_striker"))
    return balls.select(*keep, F.explode(roles).alias("name")).where(F.col("name").isNotNull())


@F.pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """Trimmed of surrounding white space, NFC-normalised and lower-cased.

    Spark SQL has no Unicode normalisation function, so this runs as an Arrow-batched pandas UDF;
    callers apply it to distinct written forms only, never per delivery.
    """
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower())


def name_variants(balls: DataFrame) -> DataFrame:
    """Names written in more than one way (spacing, case or Unicode composition), with use counts.

    Uses are counted per written form first (a small aggregate), then forms are compared within
    each canonical name.
    """
    ensure_on_executors(balls.sparkSession)
    forms = (
        name_uses(balls)
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("uses"))
        .withColumn("canonical", canonical_name(F.col("name")))
    )
    # A window over the canonical name holds only that name's distinct written forms (a handful),
    # so counting them needs no second pass over the ball table.
    per_canonical = Window.partitionBy("canonical")
    return (
        forms.withColumn("forms", F.count(F.lit(1)).over(per_canonical))
        .where(F.col("forms") >= 2)
        .select("canonical", F.col("name").alias("written"), "uses")
    )


def runs_mismatch(balls: DataFrame) -> DataFrame:
    """Deliveries whose total differs from batter runs plus extras."""
    return (
        balls.where(
            F.col("batter_runs").isNotNull()
            & F.col("extras").isNotNull()
            & F.col("total_runs").isNotNull()
            & (F.col("total_runs") != F.col("batter_runs") + F.col("extras"))
        )
        .select(
            "match_id", "innings", "overs", "ball", "batter_runs", "extras", "total_runs",
            (F.col("total_runs") - F.col("batter_runs") - F.col("extras")).alias("difference"),
        )
    )


def empty_overs(balls: DataFrame) -> DataFrame:
    """Overs recorded with no deliveries (the padded rows), with the batting team."""
    return balls.where(F.col("ball").isNull()).select("match_id", "innings", "overs", "batting_team")
