"""Standings over the ball table: subtotals, a batter's form, ranks of scores, streaks and hat-tricks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.ranks import with_ranks
from matchflow.plans.deliveries import delivery_rows
from matchflow.plans.dismissals import BOWLER_CREDITED

HAT_TRICK = 3
FORM_DAYS = 365


def _sum(column: str):
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def runs_with_subtotals(balls: DataFrame) -> DataFrame:
    """Matches, deliveries and runs by event, city and gender, with all subtotals and the grand total.

    A flag per column tells a subtotal over it (null and true) from a value that is missing (null and false). Balls
    are added up per match first, so only one row per match meets all eight groupings.
    """
    per_match = balls.groupBy("match_id", "event_name", "match_city", "gender").agg(F.count("ball").alias("balls"), _sum("total_runs").alias("scored"))
    return per_match.cube("event_name", "match_city", "gender").agg(
        F.grouping("event_name").cast("boolean").alias("all_events"),
        F.grouping("match_city").cast("boolean").alias("all_cities"),
        F.grouping("gender").cast("boolean").alias("all_genders"),
        F.count("*").alias("matches"),
        F.sum("balls").alias("deliveries"),
        F.sum("scored").alias("runs"),
    )


def batter_form(balls: DataFrame, days: int = FORM_DAYS) -> DataFrame:
    """Runs of each batter in each match, with the runs and matches of the `days` days before it.

    Matches on the same day don't count for each other.
    """
    known = delivery_rows(balls).where("batter is not null and match_date is not null")
    scores = known.groupBy("batter", "match_id", "match_date").agg(_sum("batter_runs").alias("runs"))
    before = Window.partitionBy("batter").orderBy(F.unix_date("match_date")).rangeBetween(-days, -1)
    return scores.select(
        "batter", "match_id", "match_date", "runs",
        F.coalesce(F.sum("runs").over(before), F.lit(0)).alias("form_runs"), F.count("*").over(before).alias("form_matches"))


def score_ranks(balls: DataFrame) -> DataFrame:
    """Every batter's score in every innings, with its rank among all scores and the share of scores below it.

    Equal scores share a rank, and the next lower one skips as many.
    """
    scores = delivery_rows(balls).where("batter is not null").groupBy("match_id", "innings", "batter").agg(_sum("batter_runs").alias("runs"))
    return with_ranks(scores, "runs").select(
        "match_id", "innings", "batter", "runs", (F.col("higher") + 1).alias("rank"), (F.lit(100.0) * F.col("lower") / F.col("total")).alias("percentile"))


def winning_streaks(header: DataFrame) -> DataFrame:
    """Each team's longest possible runs of successive wins, single wins included.

    Matches go by date, then match id; any match that a team didn't win ends its streak. Wins between the same two
    other results share the number of those results before them, which names the streak.
    """
    sides = header.where("match_date is not null").select(
        "match_id", "match_date", "gender", "winner_team", "winned_by", F.explode(F.array_distinct(F.array("team_1", "team_2"))).alias("team"))
    won = F.coalesce(F.col("winned_by").isNotNull() & (F.col("winner_team") == F.col("team")), F.lit(False))
    so_far = Window.partitionBy("team", "gender").orderBy("match_date", "match_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = sides.where("team is not null").withColumn("won", won).withColumn("streak", F.count(F.when(~F.col("won"), 1)).over(so_far))
    order = F.struct("match_date", "match_id")
    streaks = marked.where("won").groupBy("team", "gender", "streak").agg(F.min(order).alias("a"), F.max(order).alias("z"), F.count("*").alias("wins"))
    return streaks.select(
        "team", "gender", F.col("a.match_id").alias("first_match_id"), F.col("z.match_id").alias("last_match_id"),
        F.col("a.match_date").alias("first_date"), F.col("z.match_date").alias("last_date"), "wins")


def hat_tricks(events: DataFrame) -> DataFrame:
    """Bowlers who took a wicket with at least three successive deliveries of their own in one innings.

    `events` are the deliveries with their wickets (see `dismissals.delivery_events`). Wides and no-balls end a run unless a
    wicket fell that is the bowler's.
    """
    took = F.coalesce(F.exists("wickets", lambda w: F.coalesce(w["kind"].isin(BOWLER_CREDITED), F.lit(False))), F.lit(False))
    so_far = Window.partitionBy("match_id", "innings", "bowler").orderBy("overs", "ball").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = events.where("bowler is not null").select("match_id", "innings", "bowler", "overs", "ball", took.alias("took"))
    runs = marked.withColumn("run", F.count(F.when(~F.col("took"), 1)).over(so_far)).where("took").groupBy("match_id", "innings", "bowler", "run").agg(
        F.min(F.struct("overs", "ball")).alias("first"), F.count("*").alias("wickets"))
    return runs.where(F.col("wickets") >= HAT_TRICK).select("match_id", "innings", "bowler", "first.overs", "first.ball", "wickets")
