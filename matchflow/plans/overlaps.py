"""Events that run at the same time and need the same teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Events are compared within stretches of so many days.
DAYS_PER_BIN = 32


def event_overlaps(header: DataFrame, days_per_bin: int = DAYS_PER_BIN) -> DataFrame:
    """Pairs of events of one gender that share a day and a team, with the days and the number of teams they share.

    An event runs from its first to its last match. Its time is cut into bins of equal length, and two events meet once
    for each team in the bin where their shared days begin. So events far apart in time are never compared, and
    no pair is found twice, however long the overlap.
    """
    event = ["gender", "event_name"]
    known = header.where("event_name is not null and gender is not null and match_date is not null")
    # The span and the teams of an event come from one aggregate over its few distinct (team, date range) rows.
    teams = known.select(*event, "match_date", F.explode(F.array("team_1", "team_2")).alias("team")).groupBy(*event, "team").agg(
        F.min("match_date").alias("first"), F.max("match_date").alias("last"))
    spans = teams.groupBy(*event).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    day_bin = lambda day: F.floor(F.unix_date(day) / F.lit(days_per_bin))
    bins = F.explode(F.sequence(day_bin(F.col("first")), day_bin(F.col("last")))).alias("bin")
    binned = teams.where("team is not null").select(*event, "team").join(spans, event).select(*event, "team", "first", "last", bins)
    a = binned.select("gender", "team", "bin", F.col("event_name").alias("event_a"), F.col("first").alias("a_first"), F.col("last").alias("a_last"))
    b = binned.select("gender", "team", "bin", F.col("event_name").alias("event_b"), F.col("first").alias("b_first"), F.col("last").alias("b_last"))
    start, end = F.greatest("a_first", "b_first"), F.least("a_last", "b_last")
    met = a.join(b, ["gender", "team", "bin"]).where((F.col("event_a") < F.col("event_b")) & (start <= end) & (day_bin(start) == F.col("bin")))
    return met.groupBy("gender", "event_a", "event_b").agg(
        F.min(start).alias("overlap_from"), F.min(end).alias("overlap_to"), F.count("*").alias("shared_teams"))
