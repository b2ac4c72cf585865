"""Validation of match documents: each file either loads or gets the first reason it is rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.documents import parse_document, reject_reason
from matchflow.sources.landing import current_files


def parse_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Add the parsed document `doc` and its rejection `reason` (NULL when it loads).

    The parse is the costly step, so it must run once per file. It sits inside a one-element
    generator: the optimizer pushes filters through projections by copying their expressions, which
    would re-parse each document inside every filter on `reason`, but it cannot push a filter on a
    generator's output below the generator.
    """
    keep = [c for c in files.columns if c != content]
    parsed = files.select(*keep, F.col(content), F.explode(F.array(parse_document(F.col(content)))).alias("doc"))
    return parsed.withColumn("reason", reject_reason(F.col("doc")))


def valid_documents(files: DataFrame, content: str = "content") -> DataFrame:
    """Only the files that load, with their parsed document."""
    return parse_files(files, content).where(F.col("reason").isNull())


def rejects(files: DataFrame, content: str = "content") -> DataFrame:
    """(match_id, reason) of every file that does not load."""
    return parse_files(files, content).where(F.col("reason").isNotNull()).select("match_id", "reason")


def validate_documents(listing: DataFrame) -> DataFrame:
    """One row per current landed file: path, match id, whether it loads, and why not."""
    return parse_files(current_files(listing)).select(
        "path", "match_id", F.col("reason").isNull().alias("valid"), "reason"
    )


def reject_summary(listing: DataFrame) -> DataFrame:
    """Number of current files rejected for each reason that occurs."""
    return (
        validate_documents(listing)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("files"))
    )
