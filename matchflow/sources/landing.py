"""The landing folder: which landed files the loader reads, and their version history.

A landing listing is a DataFrame with at least `path`, `landed_at`, `size` and `content` (the whole
file text), one row per file seen; a path that lands again appears again with a later `landed_at`,
and rows equal in (path, landed_at) are copies of one landing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A file the loader reads lies directly in `landing/` and ends in lower-case `.json`; the name
# without that suffix is the match id. Upper-case `.JSON`, `.json.part` and subfolders do not match.
CANDIDATE_PATTERN = r"^landing/([^/]*)\.json\z"


def read_landing_folder(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """A landing listing read straight from a folder of files: one row per file, whole text each.

    Files are read as whole texts (a match document does not split), with path, modification
    time and size from the file source's metadata. `path` is made relative to the folder's parent,
    so files directly in a folder named `landing` get paths like `landing/<match_id>.json`.
    Subfolders are listed too; the candidate rules then decide which files load.

    Spark's file sources never list names starting with `_` or `.`, and give no row for an empty
    file. Where those files must be seen (a `_`-named match file still loads, an empty one is
    rejected), read the listing from a complete inventory table instead, with the same columns.
    """
    base = folder.rstrip("/")
    parent = base.rsplit("/", 1)[0] + "/" if "/" in base else ""
    files = (
        spark.read.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .load(base)
        .select(
            F.col("_metadata.file_path").alias("full_path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_size").alias("size"),
            F.col("value").alias("content"),
        )
    )
    # File paths come back as URIs (file:/..., s3://...); keep the part below the parent folder.
    relative = F.regexp_extract(F.col("full_path"), rf"{_uri_tail(parent)}(.*)$", 1)
    return files.select(
        relative.alias("path"), F.lit(archive).cast("string").alias("archive"), "landed_at", "size", "content"
    )


def read_documents_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Match documents of a landing folder with a schema Spark infers from all of them.

    Spark's JSON source reads each `*.json` file directly in the folder as one document and infers
    one schema across every file: keys seen anywhere become nullable fields. Text that is not
    one JSON document lands in `_corrupt_record`. The loader itself parses with an explicit schema
    (see `matchflow.schema`); inference is for exploring documents whose structure is unknown.
    """
    return (
        spark.read.option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", "*.json")
        .option("samplingRatio", 1.0)
        .json(folder)
        .withColumn("match_id", F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.json$", 1))
    )


def _uri_tail(parent: str) -> str:
    """A pattern matching `parent` without its scheme, as it appears inside a file URI."""
    return re.escape("/" + parent.split("://", 1)[-1].lstrip("/"))


def is_candidate(path: Column) -> Column:
    return path.rlike(CANDIDATE_PATTERN)


def match_id_of(path: Column) -> Column:
    return F.regexp_extract(path, CANDIDATE_PATTERN, 1)


def candidate_files(listing: DataFrame) -> DataFrame:
    """Every landing of a candidate file name, with its match id."""
    return listing.where(is_candidate(F.col("path"))).withColumn("match_id", match_id_of(F.col("path")))


def arrivals(listing: DataFrame) -> DataFrame:
    """One row per distinct (path, landed_at) of a candidate name: each landing, copies collapsed.

    Copies share every value, so keeping any one of them is exact. Map-side partial aggregation
    collapses copies before the shuffle, so a path landing many times does not pile onto one task.
    """
    return candidate_files(listing).dropDuplicates(["path", "landed_at"])


def current_files(listing: DataFrame) -> DataFrame:
    """The latest landing of each candidate path: the files the loader reads now.

    `row_number() = 1` over (match id ordered by landed_at desc) is planned as a partial
    per-partition group limit before the shuffle, so each map task sends at most one row per path.
    A candidate path and its match id determine each other, so the window is keyed by match id:
    the rows leave this shuffle hash-partitioned by match id, and every later per-match step
    (innings totals, running scores, per-match features) reuses that partitioning instead of
    shuffling the exploded ball rows again.
    """
    latest_first = Window.partitionBy("match_id").orderBy(F.col("landed_at").desc())
    return (
        candidate_files(listing)
        .withColumn("_version_rank", F.row_number().over(latest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def landing_scan(listing: DataFrame) -> DataFrame:
    """Current files with the landing time and size of their latest version."""
    return current_files(listing).select("path", "match_id", "landed_at", "size")


def latest_file_versions(listing: DataFrame) -> DataFrame:
    """Per path: rows seen, distinct landings, first and latest landing, and the latest size."""
    return listing.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("landed_at").alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("latest_landed_at"),
        F.max_by("size", "landed_at").alias("latest_size"),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def landing_volume(listing: DataFrame) -> DataFrame:
    """Daily landing volume: rows, bytes, distinct paths, exact repeats and revisions.

    Rows are first collapsed to one per (path, landed_at) with their copy count and bytes; a
    revision is a landing whose path landed earlier, found by joining each landing with the first
    landing time of its path (a small per-path aggregate), not by a window over a possibly huge path.
    """
    landings = listing.groupBy("path", "landed_at").agg(
        F.count(F.lit(1)).alias("copies"), F.sum("size").alias("bytes")
    )
    first_landing = landings.groupBy("path").agg(F.min("landed_at").alias("first_landed_at"))
    return (
        landings.join(first_landing, "path")
        .withColumn("day", utc_day(F.col("landed_at")))
        .groupBy("day")
        .agg(
            F.sum("copies").alias("rows"),
            F.sum("bytes").alias("bytes"),
            F.count_distinct("path").alias("paths"),
            F.sum(F.col("copies") - 1).alias("repeat_rows"),
            F.sum(F.when(F.col("landed_at") > F.col("first_landed_at"), F.col("copies")).otherwise(0)).alias(
                "revisions"
            ),
        )
    )
