"""Streaming jobs over landed files: each equals its batch answer, and restarts add nothing."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from cases import landing_rows
from helpers import assert_same_rows, listing
from matchflow.operators import flatten, sinks
from matchflow.operators.validate import parse_files, valid_documents
from matchflow.sources.landing import arrivals, current_files
from matchflow.streaming import landing_stream as ls


def _stage(spark, folder, rows, slices=3):
    """Drop the listing rows into `folder` as `slices` Parquet files, in landing order."""
    df = listing(spark, rows)
    order = sorted({r[2] for r in rows})
    cuts = [order[len(order) * i // slices] for i in range(1, slices)]
    bounds = [None, *cuts, None]
    for low, high in zip(bounds, bounds[1:]):
        part = df
        if low is not None:
            part = part.where(F.col("landed_at") >= F.lit(low).cast("timestamp"))
        if high is not None:
            part = part.where(F.col("landed_at") < F.lit(high).cast("timestamp"))
        part.coalesce(1).write.mode("append").parquet(folder)
    return df


def test_ingest_on_arrival_flattens_each_arrival_once(spark, scratch):
    source = os.path.join(scratch, "in")
    rows = landing_rows()
    df = _stage(spark, source, rows)
    expected = flatten.ball_by_ball(valid_documents(arrivals(df))).collect()
    target, checkpoint = os.path.join(scratch, "balls"), os.path.join(scratch, "cp")
    ls.ingest_on_arrival(ls.landing_stream(spark, source, files_per_trigger=1), target, target + "-rejects", checkpoint)
    assert_same_rows(sinks.read_table(spark, target).collect(), expected)
    # A restart with nothing new adds nothing.
    ls.ingest_on_arrival(ls.landing_stream(spark, source, files_per_trigger=1), target, target + "-rejects", checkpoint)
    assert_same_rows(sinks.read_table(spark, target).collect(), expected)
    # A new file arriving later is picked up on the next run, once.
    extra = listing(spark, [("landing/5000001.json", None, "2024-05-01 00:00:00", rows[0][3])])
    extra.coalesce(1).write.mode("append").parquet(source)
    ls.ingest_on_arrival(ls.landing_stream(spark, source, files_per_trigger=1), target, target + "-rejects", checkpoint)
    more = flatten.ball_by_ball(valid_documents(arrivals(extra))).collect()
    assert_same_rows(sinks.read_table(spark, target).collect(), expected + more)
    rejected = sinks.read_rejects(spark, target + "-rejects").select("match_id").distinct().count()
    assert rejected == parse_files(arrivals(df)).where("reason IS NOT NULL").select("match_id").distinct().count()


def test_many_small_files_are_one_batch(spark, scratch):
    source, checkpoint = os.path.join(scratch, "in"), os.path.join(scratch, "cp")
    listing(spark, landing_rows()[:1] * 800).repartition(80).write.parquet(source)
    assert len(spark.read.parquet(source).inputFiles()) > 64
    query = ls.dedupe_files(ls.landing_stream(spark, source), os.path.join(scratch, "out"), checkpoint)
    assert [progress["batchId"] for progress in query.recentProgress if progress["numInputRows"]] == [0]


def test_dedupe_keeps_one_row_per_landing(spark, scratch):
    source = os.path.join(scratch, "in")
    df = _stage(spark, source, landing_rows())
    sink, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    ls.dedupe_files(ls.landing_stream(spark, source, files_per_trigger=1), sink, checkpoint)
    ls.dedupe_files(ls.landing_stream(spark, source, files_per_trigger=1), sink, checkpoint)
    got = spark.read.schema(ls.LISTING_SCHEMA).parquet(sink).collect()
    assert_same_rows(got, df.dropDuplicates(["path", "landed_at"]).collect())


def test_rejects_by_hour_matches_batch(spark, scratch):
    source = os.path.join(scratch, "in")
    df = _stage(spark, source, landing_rows())
    sink, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    ls.rejects_by_hour(ls.landing_stream(spark, source, files_per_trigger=1), sink, checkpoint)
    expected = (
        parse_files(arrivals(df))
        .groupBy(F.window("landed_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("arrivals"), F.count("reason").alias("rejected"))
        .select("window.start", "window.end", "arrivals", "rejected")
    )
    assert_same_rows(sinks.read_table(spark, sink, ls.HOURS_SCHEMA).collect(), expected.collect())


def test_team_runs_follow_latest_version_whatever_the_arrival_order(spark, scratch):
    source = os.path.join(scratch, "in")
    rows = landing_rows()
    df = _stage(spark, source, rows)
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "cp")
    ls.team_runs(ls.landing_stream(spark, source, files_per_trigger=1), state, checkpoint)
    ls.team_runs(ls.landing_stream(spark, source, files_per_trigger=1), state, checkpoint)
    balls = flatten.ball_by_ball_all_innings(valid_documents(current_files(df)))
    expected = (
        balls.where(F.col("batting_team").isNotNull())
        .groupBy("batting_team")
        .agg(F.coalesce(F.sum("total_runs"), F.lit(0)).cast("bigint").alias("runs"),
             F.count_distinct("match_id").alias("matches"))
    )
    assert_same_rows(ls.team_totals(spark, state).collect(), expected.collect())


def test_hourly_watermarked_counts_close_and_drop_late_files(spark, scratch):
    source = os.path.join(scratch, "in")
    _stage(spark, source, landing_rows())
    sink, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    ls.hourly_watermarked(ls.landing_stream(spark, source, files_per_trigger=1), sink, checkpoint)
    got = spark.read.schema("window_start TIMESTAMP, window_end TIMESTAMP, files BIGINT, bytes BIGINT").parquet(sink)
    for r in got.collect():
        assert r["window_end"] > r["window_start"] and r["files"] >= 1


def test_hourly_watermark_drops_late_files_and_emits_closed_hours(spark, scratch):
    source = os.path.join(scratch, "in")
    body = landing_rows()[0][3]
    first = [(f"landing/{8000000 + i}.json", None, t, body)
             for i, t in enumerate(["2024-06-01 10:00:00", "2024-06-01 10:30:00", "2024-06-01 11:15:00",
                                    "2024-06-01 12:05:00"])]
    # The second listing file holds one landing far behind the watermark and one that moves it on.
    second = [("landing/8000010.json", None, "2024-06-01 06:00:00", body),
              ("landing/8000011.json", None, "2024-06-01 15:00:00", body)]
    third = [("landing/8000020.json", None, "2024-06-01 07:00:00", body)]
    for rows in (first, second, third):
        listing(spark, rows).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1.1)  # distinct modification times keep the files in arrival order
    sink, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    ls.hourly_watermarked(ls.landing_stream(spark, source, files_per_trigger=1), sink, checkpoint)
    got = {
        (r["window_start"].hour, r["files"])
        for r in spark.read.schema("window_start TIMESTAMP, window_end TIMESTAMP, files BIGINT, bytes BIGINT")
        .parquet(sink).collect()
    }
    # Lateness is judged one batch behind: the 06:00 landing, read in the batch right after the
    # watermark reached 10:05, still counts; the 07:00 landing, read a batch later, is dropped. The
    # final watermark (15:00 minus 2 hours) closes the hours up to 13:00; the 15:00 hour stays open.
    assert got == {(6, 1), (10, 2), (11, 1), (12, 1)}


def test_two_streams_feed_one_table(spark, scratch):
    source, target = os.path.join(scratch, "in"), os.path.join(scratch, "balls")
    df = _stage(spark, source, landing_rows(), slices=1)
    expected = flatten.ball_by_ball(valid_documents(arrivals(df))).collect()
    for checkpoint in ("one", "two"):
        ls.ingest_on_arrival(ls.landing_stream(spark, source), target, target + "-rejects", os.path.join(scratch, checkpoint))
    assert_same_rows(sinks.read_table(spark, target).collect(), expected + expected)
