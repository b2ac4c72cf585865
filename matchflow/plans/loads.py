"""Load jobs: from the landing folder or downloaded archives into the stored ball table.

Every load validates each document on its own (one bad file never stops the load), writes the
rejects with their reasons, creates the target table if it is missing, and appends (or replaces)
rows as one load partition committed after its rows are written (see `matchflow.operators.sinks`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.checkpoints import checkpoint_dir
from matchflow.operators import flatten, keyed, sinks
from matchflow.operators.validate import parse_files
from matchflow.schema import TYPED_COLUMNS
from matchflow.sources import archives as archive_source
from matchflow.sources.landing import arrivals, current_files


def parsed_for_load(files: DataFrame) -> DataFrame:
    """Parsed documents kept for both outputs of a load (rows and rejects).

    The file text is dropped before caching: after the parse only the document struct, its
    reason and the file's identity are needed, so the cache never holds a second copy of the JSON.
    """
    return parse_files(files).drop("content").persist(StorageLevel.MEMORY_AND_DISK)


def _load_files(
    spark: SparkSession,
    files: DataFrame,
    target: str,
    rejects_path: str,
    load_id: str,
    replace: bool,
    loaded: DataFrame | None = None,
) -> None:
    parsed = parsed_for_load(files)
    try:
        valid = parsed.where(F.col("reason").isNull())
        rows = flatten.ball_by_ball(valid)
        sinks.write_rejects(parsed.where(F.col("reason").isNotNull()).select("match_id", "reason"), rejects_path, load_id)
        if loaded is None:
            loaded = files.select("path", "landed_at", "archive")
        if replace:
            sinks.replace(spark, rows, target, load_id, loaded)
        else:
            sinks.append(spark, rows, target, load_id, loaded)
    finally:
        parsed.unpersist()


def landing_to_table(spark: SparkSession, listing: DataFrame, target: str, rejects_path: str) -> str:
    """Load every current landed file into the target table (appending); returns the load id."""
    files = current_files(listing)
    load_id = sinks.new_load_id()
    sinks.create_table(spark, target)
    _load_files(spark, files, target, rejects_path, load_id, replace=False)
    return load_id


def reload_replace(spark: SparkSession, listing: DataFrame, target: str, rejects_path: str) -> str:
    """Rebuild the target table from the landing folder, replacing every earlier load."""
    files = current_files(listing)
    load_id = sinks.new_load_id()
    _load_files(spark, files, target, rejects_path, load_id, replace=True)
    return load_id


def new_files(spark: SparkSession, listing: DataFrame, load_log: DataFrame, target: str) -> DataFrame:
    """Current files whose path is in neither the given load log nor the target's own commits.

    Logged paths are made distinct first: the partial aggregate collapses a path logged many
    times to one row per map task before the shuffle, so a hot path cannot pile onto one task.
    """
    logged = load_log.select("path")
    if sinks.table_exists(spark, target):
        logged = logged.unionByName(sinks.committed_files(spark, target).select("path"))
    return current_files(listing).join(logged.distinct(), "path", "left_anti")


def incremental_load(spark: SparkSession, listing: DataFrame, load_log: DataFrame, target: str, rejects_path: str) -> str:
    """Load only files not yet logged; record them; reruns and restarts add nothing twice.

    The files loaded are recorded in the target's commit record, written after the rows: a run
    that stops before committing leaves rows no reader sees, and its files count as new again.
    `sinks.load_log(spark, target)` reads those records in the load log's shape; later runs skip
    paths found there as well as in `load_log`.
    """
    files = new_files(spark, listing, load_log, target)
    # The list of files this run loads is fixed before anything is written: it is read from the
    # target's own commit records, which the run itself extends. It holds three small columns
    # per file and goes to the shared checkpoint folder, so a lost executor cannot change it.
    checkpoint_dir(spark)
    loaded = files.select("path", "landed_at", "archive").checkpoint()
    load_id = sinks.new_load_id()
    files = current_files(listing).join(loaded.select("path", "landed_at"), ["path", "landed_at"], "left_semi")
    sinks.create_table(spark, target)
    _load_files(spark, files, target, rejects_path, load_id, replace=False, loaded=loaded)
    return load_id


def skip_loaded(listing: DataFrame, load_log: DataFrame) -> DataFrame:
    """Current files whose path equals no load log path (logged paths made distinct map-side first)."""
    return current_files(listing).join(load_log.select("path").distinct(), "path", "left_anti").select(
        "path", "match_id", "landed_at"
    )


def load_audit(listing: DataFrame, load_log: DataFrame) -> DataFrame:
    """Reconcile current landed files with the load log, path by path."""
    current = current_files(listing).select("path", "landed_at", F.lit(True).alias("in_landing"))
    loads = load_log.groupBy("path").agg(F.count(F.lit(1)).alias("loads"), F.max("loaded_at").alias("last_loaded_at"))
    return current.join(loads, "path", "full_outer").select(
        "path",
        F.coalesce("in_landing", F.lit(False)).alias("in_landing"),
        F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"),
        "last_loaded_at",
        F.coalesce(F.col("landed_at") > F.col("last_loaded_at"), F.lit(False)).alias("changed_since_load"),
    )


# Archives ---------------------------------------------------------------------------------------


def archive_to_table(spark: SparkSession, archives: DataFrame, target: str, rejects_path: str) -> str:
    """Whole load from zip archives: accepted archives only, members unpacked on executors, name
    clashes settled (later archive wins), each winner validated and flattened, rows appended."""
    accepted = archive_source.archive_scan(archives)
    # Each archive is unzipped once; members and unreadable archives both come from this copy.
    unpacked = archive_source.unpack(accepted).persist(StorageLevel.MEMORY_AND_DISK)
    ranked = archive_source.ranked_json_members(unpacked, accepted)
    members = archive_source.pick_latest_members(ranked).select(
        F.concat(F.lit("archive/"), F.col("member")).alias("path"),
        F.regexp_extract("member", r"^(.*)\.json$", 1).alias("match_id"),
        F.col("archive"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.col("content").cast("string").alias("content"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad_archives = archive_source.unreadable(unpacked)
        load_id = sinks.new_load_id()
        parsed = parsed_for_load(members)
        try:
            rows = flatten.ball_by_ball(parsed.where(F.col("reason").isNull()))
            rejects = parsed.where(F.col("reason").isNotNull()).select("match_id", "reason").unionByName(bad_archives)
            sinks.write_rejects(rejects, rejects_path, load_id)
            sinks.append(spark, rows, target, load_id, members.select("path", "landed_at", "archive"))
        finally:
            parsed.unpersist()
    finally:
        members.unpersist()
        unpacked.unpersist()
    return load_id


# Keyed typed table ------------------------------------------------------------------------------

UPSERT_SCHEMA = (
    "match_id STRING, innings INT, overs INT, ball INT, first_team STRING, second_team STRING, "
    "event_name STRING, match_date DATE, match_city STRING, match_number INT, gender STRING, "
    "winner_team STRING, winned_by STRING, batter STRING, bowler STRING, non_striker STRING, "
    "batter_runs INT, total_runs INT, extras INT, version_landed_at TIMESTAMP"
)


def version_rows(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed first-innings rows of the newest valid version of each match, and (match_id, reason)
    of every invalid version, from versions already parsed and validated each on its own.

    The newest valid version per match is picked with `row_number() = 1`, planned as a group limit
    before the shuffle, so a match landing many times sends one version per map task.
    """
    newest_first = Window.partitionBy("match_id").orderBy(F.col("landed_at").desc())
    latest_valid = (
        parsed.where(F.col("reason").isNull())
        .withColumn("_pick", F.row_number().over(newest_first))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )
    balls = flatten.deliveries(latest_valid, all_innings=False, carry=("landed_at",))
    rows = flatten.to_typed(balls.withColumn("version_landed_at", F.col("landed_at")), extra=("version_landed_at",))
    rejected = parsed.where(F.col("reason").isNotNull()).select("match_id", "reason")
    return rows.select(*TYPED_COLUMNS, "version_landed_at"), rejected


def upsert_revised_matches(
    spark: SparkSession, listing: DataFrame, table_path: str, rejects_path: str, buckets: int | None = None
) -> None:
    """Merge each newly landed valid version of a match into the keyed typed table by match_id.

    Versions are parsed once and cached without their text; the rejects, the merge's bucket list
    and the merged rows are all computed from that cache.
    """
    versions = arrivals(listing)
    load_id = sinks.new_load_id()
    parsed = parsed_for_load(versions)
    try:
        rows, rejected = version_rows(parsed)
        sinks.write_rejects(rejected, rejects_path, load_id)
        keyed.merge_latest(spark, rows, table_path, "match_id", "version_landed_at", UPSERT_SCHEMA, buckets)
    finally:
        parsed.unpersist()


def read_upserted(spark: SparkSession, table_path: str) -> DataFrame:
    return keyed.read_keyed(spark, table_path, UPSERT_SCHEMA)


# Clean zone -------------------------------------------------------------------------------------


def clean_zone_export(listing: DataFrame, path: str, mode: str = "create") -> None:
    """Write the ball table of the current landed files to a Parquet folder."""
    from matchflow.operators.validate import valid_documents

    sinks.export_parquet(flatten.ball_by_ball(valid_documents(current_files(listing))), path, mode)
