"""Wickets and extras of each delivery, which the ball table leaves out.

These reports read two more delivery fields, `wickets` (who was out and how) and `extras` (runs
by kind: wides, noballs, byes, legbyes). The document parse keeps both as JSON text, which is read here
for the few deliveries that have any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators import flatten

EXTRAS_SCHEMA = "MAP<STRING, INT>"
WICKETS_SCHEMA = "ARRAY<STRUCT<player_out: STRING, kind: STRING>>"

# Extras that make a delivery illegal (it is bowled again), and extras not charged to the bowler.
ILLEGAL_EXTRAS = ["wides", "noballs"]
FIELDING_EXTRAS = ["byes", "legbyes"]

# Dismissals credited to the bowler under the laws of cricket.
BOWLER_CREDITED = ["caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket"]

# Batters who leave the field these ways are not out.
NOT_OUT = ["retired hurt", "retired not out"]


def is_legal(extras: Column) -> Column:
    """Whether a delivery with these extras (a map from kind to runs) has neither wides nor no-balls. A null counts as none."""
    kinds = F.map_keys(F.map_filter(extras, lambda _, runs: runs.isNotNull()))
    return ~F.coalesce(F.arrays_overlap(kinds, F.array(*map(F.lit, ILLEGAL_EXTRAS))), F.lit(False))


def delivery_events(valid: DataFrame) -> DataFrame:
    """One row per delivery of every innings of valid documents: match_id, innings, batting_team, overs,
    ball, batter, non_striker, bowler, total_runs, extras (map) and wickets (array).

    Positions are 0-based array positions, as in the typed ball table, so rows line up with its key.
    """
    return flatten.deliveries(valid, all_innings=True).where(F.col("ball").isNotNull()).select(
        "match_id", "innings", "batting_team", "overs", "ball", "batter", "non_striker", "bowler", "total_runs",
        F.from_json("extras_json", EXTRAS_SCHEMA).alias("extras"), F.from_json("wickets_json", WICKETS_SCHEMA).alias("wickets"),
    )


def bowler_wickets(events: DataFrame) -> DataFrame:
    """Wickets credited to each bowler, per kind of dismissal (run outs, retirements and other ways out excluded)."""
    wickets = events.where(F.col("bowler").isNotNull()).select("bowler", F.explode("wickets").alias("w"))
    return (
        wickets.where(F.col("w.kind").isin(BOWLER_CREDITED))
        .groupBy("bowler", F.col("w.kind").alias("kind"))
        .agg(F.count(F.lit(1)).alias("wickets"))
    )


def extras_by_kind(events: DataFrame) -> DataFrame:
    """Extras per innings and kind: runs (nulls skipped, 0 if none) and deliveries carrying that kind."""
    kinds = events.select("match_id", "innings", "batting_team", F.explode("extras").alias("kind", "runs"))
    return kinds.groupBy("match_id", "innings", "batting_team", "kind").agg(
        F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def bowler_economy(events: DataFrame) -> DataFrame:
    """Per bowler: legal deliveries, runs charged and runs per six legal deliveries.

    A delivery is legal unless its extras include wides or noballs. Runs charged are the total
    minus byes and leg-byes (nulls counted as 0). Economy is NULL for a bowler with no legal delivery.
    """
    extras = F.coalesce(F.col("extras"), F.create_map().cast("map<string,int>"))
    fielding = F.aggregate(
        F.map_values(F.map_filter(extras, lambda k, v: k.isin(FIELDING_EXTRAS))),
        F.lit(0),
        lambda acc, v: acc + F.coalesce(v, F.lit(0)),
    )
    charged = F.coalesce(F.col("total_runs"), F.lit(0)) - fielding
    per_bowler = (
        events.where(F.col("bowler").isNotNull())
        .groupBy("bowler")
        .agg(
            F.count(F.when(is_legal(F.col("extras")), F.lit(1))).alias("legal_deliveries"),
            F.sum(charged).cast("bigint").alias("runs_charged"),
        )
    )
    return per_bowler.withColumn(
        "economy",
        F.when(F.col("legal_deliveries") > 0, F.lit(6.0) * F.col("runs_charged") / F.col("legal_deliveries")),
    )


def partnerships(events: DataFrame) -> DataFrame:
    """Runs and deliveries of each partnership: the stand between two falls of wicket in an innings.

    A delivery belongs to partnership k when k wickets fell on earlier deliveries of its innings
    (a running count over a window per innings, which holds one innings at most). Per partnership:
    runs (nulls as 0), deliveries, and the distinct batters who were at the crease, in code point
    order; `ended_by_wicket` tells whether a wicket closed it.
    """
    earlier = (
        Window.partitionBy("match_id", "innings")
        .orderBy("overs", "ball")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out = F.filter("wickets", lambda w: ~F.coalesce(w["kind"].isin(NOT_OUT), F.lit(False)))
    fell = F.when(F.col("wickets").isNull(), F.lit(0)).otherwise(F.size(out))
    numbered = events.withColumn("fell", fell).withColumn(
        "partnership", F.coalesce(F.sum("fell").over(earlier), F.lit(0)).cast("int")
    )
    at_crease = F.array_compact(F.array("batter", "non_striker"))
    return (
        numbered.groupBy("match_id", "innings", "batting_team", "partnership")
        .agg(
            F.coalesce(F.sum("total_runs"), F.lit(0)).cast("bigint").alias("runs"),
            F.count(F.lit(1)).alias("deliveries"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(at_crease)))).alias("batters"),
            (F.sum("fell") > 0).alias("ended_by_wicket"),
        )
    )


def innings_run_rate(events: DataFrame) -> DataFrame:
    """Per innings: runs, legal deliveries, runs per six legal deliveries, and the target.

    Deliveries with wides or no-balls aren't legal; runs sum the totals (nulls
    as 0). The second innings carries the target, one more than the first innings' runs; other
    innings have none. Innings are totalled first, so the window that finds the first innings'
    runs holds only the few innings of one match.
    """
    per_innings = events.groupBy("match_id", "innings", "batting_team").agg(
        F.coalesce(F.sum("total_runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.count(F.when(is_legal(F.col("extras")), F.lit(1))).alias("legal_deliveries"),
    )
    first_runs = F.max(F.when(F.col("innings") == 0, F.col("runs"))).over(Window.partitionBy("match_id"))
    return per_innings.select(
        "match_id",
        "innings",
        "batting_team",
        "runs",
        "legal_deliveries",
        F.when(F.col("legal_deliveries") > 0, F.lit(6.0) * F.col("runs") / F.col("legal_deliveries")).alias("run_rate"),
        F.when(F.col("innings") == 1, first_runs + 1).alias("target"),
    )
