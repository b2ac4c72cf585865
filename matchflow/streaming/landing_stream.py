"""Streaming jobs over landed match files.

The source is any streaming DataFrame of landing rows (path, archive, landed_at, size, content),
for example Parquet listing files dropped into a folder (`landing_stream`). Every job runs with a
checkpoint location, so a restart resumes after the last committed micro-batch, and with
`availableNow`, so it stops once no new input remains. Sinks are either Spark's exactly-once file
sink or `foreachBatch` writes that replace the output of their own batch id, so a replayed batch
never adds rows twice.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from matchflow.checkpoints import checkpoint_dir
from matchflow.operators import flatten, keyed, sinks
from matchflow.operators.validate import parse_files
from matchflow.sources.landing import candidate_files

LISTING_SCHEMA = "path STRING, archive STRING, landed_at TIMESTAMP, size BIGINT, content STRING"

PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PARTITIONS = 32


def landing_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None, bytes_per_trigger: int = 2 << 30) -> DataFrame:
    """Stream the landing rows of Parquet listing files as they appear in `folder`.

    Each micro-batch takes new listing files, oldest first, up to `bytes_per_trigger`, which bounds the work of one batch
    however far the stream has fallen behind. Every batch has fixed costs (state, commits), so their number follows the
    size of the input, not how many files it came in. With `files_per_trigger`, the number of files is the limit instead.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(LISTING_SCHEMA).option(*limit).parquet(folder)


def stream_arrivals(stream: DataFrame) -> DataFrame:
    """Candidate-name landings with exact repeats removed.

    The deduplication state holds one key per (path, landed_at) with no watermark: a repeat is
    dropped however late it comes, and no first arrival is ever dropped for being late.
    """
    return candidate_files(stream).dropDuplicates(["path", "landed_at"])


def run_to_end(writer, checkpoint: str) -> StreamingQuery:
    """Run a stream until its input is used up."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


@contextlib.contextmanager
def compact_state(spark: SparkSession) -> Iterator[None]:
    """Streams first started in this context keep their state in at most `STATE_PARTITIONS` partitions.

    In every micro-batch each task reports to Spark's driver on the state of all partitions, so these reports grow with the
    square of their number. Meant for streams that shuffle small rows only, without file texts. A stream that resumes from its
    checkpoint keeps the number it began with; the session gets its own setting back.
    """
    earlier = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(earlier), STATE_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, earlier)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of this checkpoint; a restart keeps it."""
    return spark.read.schema("id STRING").json(f"{checkpoint.rstrip('/')}/metadata").first()[0]


def ingest_on_arrival(stream: DataFrame, target: str, rejects_path: str, checkpoint: str) -> StreamingQuery:
    """Validate and flatten every arrival on its own; append its rows and rejects per batch.

    A batch's load id names the stream and the batch: a replayed batch replaces its own earlier
    attempt, and several streams can feed one table.
    """

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        load_id = f"stream-{stream_id(spark, checkpoint)}-{epoch_id:010d}"
        parsed = parse_files(batch).drop("content").persist()
        try:
            rows = flatten.ball_by_ball(parsed.where(F.col("reason").isNull()))
            sinks.write_rejects(parsed.where(F.col("reason").isNotNull()), rejects_path, load_id)
            sinks.create_table(spark, target)
            sinks.write_load(rows, target, load_id)
            sinks.commit_load(spark, target, load_id, parsed.select("path", "landed_at", "archive"))
        finally:
            parsed.unpersist()

    return run_to_end(stream_arrivals(stream).writeStream.foreachBatch(load_batch), checkpoint)


def dedupe_files(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Write one row per distinct (path, landed_at) to a Parquet sink (exactly once)."""
    distinct = stream.dropDuplicates(["path", "landed_at"]).select("path", "archive", "landed_at", "size", "content")
    return run_to_end(distinct.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def publish(writer, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep the table `sink` equal to the whole result of a complete-mode stream.

    Each batch commits its result as a replace under an id of its own. So readers see one whole result at any time, and a
    replayed batch replaces its own attempt. `sinks.read_table` reads it.
    """

    def replace(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        sinks.replace(spark, batch, sink, f"stream-{stream_id(spark, checkpoint)}-{epoch_id:010d}")

    return run_to_end(writer.outputMode("complete").foreachBatch(replace), checkpoint)


HOURS_SCHEMA = T.StructType().add("window_start", "timestamp").add("window_end", "timestamp").add("arrivals", "long").add("rejected", "long")


def rejects_by_hour(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Arrivals and rejected arrivals per UTC hour of landing, late arrivals included.

    The hourly counts are kept in state without a watermark (one small row per hour).
    """
    checked = parse_files(stream_arrivals(stream)).select("landed_at", "reason")
    hourly = checked.groupBy(F.window("landed_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count("reason").alias("rejected"),
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "arrivals",
        "rejected",
    )
    return publish(hourly.writeStream, sink, checkpoint)


BURSTS_SCHEMA = (T.StructType().add("archive", "string").add("started_at", "timestamp").add("ended_at", "timestamp")
                 .add("files", "long").add("bytes", "long"))


def landing_bursts(listing: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Files that landed in one go, per archive: a burst ends once nothing landed for longer than `pause`.

    Works on a table and on a stream. A late file can join two bursts into one. Every row counts, repeats included, and files
    of unknown archive form bursts of their own.
    """
    return listing.groupBy("archive", F.session_window("landed_at", pause)).agg(
        F.min("landed_at").alias("started_at"), F.max("landed_at").alias("ended_at"),
        F.count("*").alias("files"), F.sum("size").alias("bytes"),
    ).select("archive", "started_at", "ended_at", "files", "bytes")


def watch_bursts(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep the table of bursts up to date as files land. Bursts stay in state (one small row each), so no file is too late."""
    with compact_state(stream.sparkSession):
        return publish(landing_bursts(stream).writeStream, sink, checkpoint)


TEAM_STATE_SCHEMA = "path STRING, landed_at TIMESTAMP, match_id STRING, batting_team STRING, runs BIGINT"


def team_runs(stream: DataFrame, state_path: str, checkpoint: str, buckets: int | None = None) -> StreamingQuery:
    """Keep per-path team run contributions of the newest landing of each path.

    Each arrival contributes its runs per batting team (nothing if it is invalid) plus one marker
    row, so a newer landing withdraws an older one's runs even when it adds none. Contributions
    are merged into a keyed table by path, keeping only the newest landing, whatever the order in
    which landings arrive.
    """

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_files(batch).drop("content").persist()
        valid = parsed.where(F.col("reason").isNull())
        balls = flatten.deliveries(valid, all_innings=True, carry=("path", "landed_at"))
        runs = (
            balls.where(F.col("batting_team").isNotNull())
            .groupBy("path", "landed_at", "match_id", "batting_team")
            .agg(F.coalesce(F.sum("total_runs"), F.lit(0)).cast("bigint").alias("runs"))
        )
        markers = parsed.select(
            "path", "landed_at", "match_id", F.lit(None).cast("string").alias("batting_team"),
            F.lit(None).cast("bigint").alias("runs"),
        )
        try:
            # The merge reads its updates several times; these few small rows are kept apart from the stream's own plan.
            checkpoint_dir(spark)
            updates = runs.unionByName(markers).checkpoint()
            keyed.merge_latest(spark, updates, state_path, "path", "landed_at", TEAM_STATE_SCHEMA, buckets)
        finally:
            parsed.unpersist()

    return run_to_end(stream_arrivals(stream).writeStream.foreachBatch(merge_batch), checkpoint)


def team_totals(spark: SparkSession, state_path: str) -> DataFrame:
    """Current team totals from the keyed contributions: runs and distinct matches per team."""
    state = keyed.read_keyed(spark, state_path, TEAM_STATE_SCHEMA)
    return (
        state.where(F.col("batting_team").isNotNull())
        .groupBy("batting_team")
        .agg(F.sum("runs").cast("bigint").alias("runs"), F.count_distinct("match_id").alias("matches"))
    )


def hourly_watermarked(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "2 hours") -> StreamingQuery:
    """Hourly landing counts emitted once the watermark closes each hour.

    The watermark trails the greatest landing time seen by `lateness`. Repeated rows of one landing
    count once. A landing older than the watermark is dropped as too late. As the query has two
    stateful steps, Spark judges lateness against the previous batch's watermark, so a late landing
    in the batch right after the watermark moved may still be counted, in an hour emitted at
    once. State only covers open hours, so it stays bounded however long the stream runs.
    """
    late_tolerant = (
        candidate_files(stream)
        .withWatermark("landed_at", lateness)
        .dropDuplicatesWithinWatermark(["path", "landed_at"])
    )
    hourly = late_tolerant.groupBy(F.window("landed_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "files",
        "bytes",
    )
    with compact_state(stream.sparkSession):
        return run_to_end(hourly.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
