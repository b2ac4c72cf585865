"""Run rates that depend on the overs allotted to a match: the rate a chase still needs, and net run rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators import flatten
from matchflow.plans.dismissals import NOT_OUT, is_legal

ALL_OUT_WICKETS = 10


def _total(runs: Column) -> Column:
    return F.coalesce(F.sum(runs), F.lit(0)).cast("bigint")


def first_two_innings(valid: DataFrame, allotted: DataFrame) -> DataFrame:
    """Deliveries of the first two innings with `legal`, `fell` (wickets) and `allotted_balls`.

    A delivery is legal unless it has wides or no-balls. `allotted` has match_id and overs; balls
    are null where a match has no overs there, or fewer than one. Of repeated rows the most overs count.
    """
    balls = flatten.deliveries(valid, all_innings=True).where("innings < 2 and ball is not null")
    kinds = F.from_json("wickets_json", "ARRAY<STRUCT<kind: STRING>>")
    out = F.filter(kinds, lambda w: ~F.coalesce(w["kind"].isin(NOT_OUT), F.lit(False)))
    overs = allotted.where("overs >= 1").groupBy("match_id").agg((6 * F.max("overs")).alias("allotted_balls"))
    return balls.select(
        "match_id", "innings", "overs", "ball", "batting_team", "event_name", "gender", "winner_team", "total_runs",
        is_legal(F.from_json("extras_json", "MAP<STRING, STRING>")).alias("legal"),
        F.coalesce(F.size(F.coalesce(out, F.array())), F.lit(0)).alias("fell"),
    ).join(overs, "match_id", "left")


def required_run_rate(valid: DataFrame, allotted: DataFrame) -> DataFrame:
    """After every ball of the second innings: runs needed to win, balls left and runs needed per six balls.

    Both counts stop at 0. The rate is 0 once the target is reached, and null without known balls left.
    """
    match = Window.partitionBy("match_id")
    so_far = Window.partitionBy("match_id", "innings").orderBy("overs", "ball").rowsBetween(Window.unboundedPreceding, 0)
    target = F.coalesce(F.sum(F.when(F.col("innings") == 0, F.col("total_runs"))).over(match), F.lit(0)) + 1
    scored = F.coalesce(F.sum("total_runs").over(so_far), F.lit(0))
    bowled = F.count(F.when(F.col("legal"), 1)).over(so_far)
    states = first_two_innings(valid, allotted).withColumns({
        "runs_needed": F.greatest(target - scored, F.lit(0)).cast("bigint"),
        "balls_left": F.when(F.col("allotted_balls").isNotNull(), F.greatest(F.col("allotted_balls") - bowled, F.lit(0))).cast("bigint"),
    })
    rate = F.when(F.col("runs_needed") == 0, F.lit(0.0)).otherwise(F.try_divide(6.0 * F.col("runs_needed"), F.col("balls_left")))
    return states.where("innings = 1").select("match_id", "overs", "ball", "runs_needed", "balls_left", rate.alias("required_rate"))


def event_net_run_rate(valid: DataFrame, allotted: DataFrame) -> DataFrame:
    """Per event, gender and team: runs scored per six balls less runs conceded per six balls.

    Only matches with a result and two innings by different teams count. A side that is all out is
    taken to have faced all its allotted balls, where those are known.
    """
    innings = first_two_innings(valid, allotted).where("event_name is not null and winner_team != 'no result'").groupBy(
        "match_id", "innings", "event_name", "gender", "batting_team", "allotted_balls").agg(
        _total(F.col("total_runs")).alias("runs"), F.count(F.when(F.col("legal"), 1)).alias("legal"), F.sum("fell").alias("fell"))
    balls = F.when(F.col("fell") >= ALL_OUT_WICKETS, F.coalesce("allotted_balls", "legal")).otherwise(F.col("legal"))
    side = F.struct(F.col("batting_team").alias("team"), "runs", balls.cast("bigint").alias("balls"))
    games = innings.groupBy("match_id", "event_name", "gender").agg(
        F.max(F.when(F.col("innings") == 0, side)).alias("a"), F.max(F.when(F.col("innings") == 1, side)).alias("b")).where("a.team != b.team")
    sides = games.select("event_name", "gender", F.explode(F.array(
        F.struct(F.col("a").alias("own"), F.col("b").alias("other")), F.struct(F.col("b").alias("own"), F.col("a").alias("other")))).alias("s"))
    totals = sides.groupBy("event_name", "gender", F.col("s.own.team").alias("team")).agg(
        F.count("*").alias("matches"),
        F.sum("s.own.runs").alias("runs_for"), F.sum("s.own.balls").alias("balls_for"),
        F.sum("s.other.runs").alias("runs_against"), F.sum("s.other.balls").alias("balls_against"))
    per_six = lambda runs, balls: F.try_divide(6.0 * F.col(runs), F.col(balls))
    return totals.withColumn("net_run_rate", per_six("runs_for", "balls_for") - per_six("runs_against", "balls_against"))
