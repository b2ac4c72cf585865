"""Whether a folder written by these jobs exists, asked through Spark's own reader."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on the session's file system.

    Spark checks a file source's paths when the DataFrame is defined, so defining a read of the
    folder (no data is read) answers the question on any file system Spark can reach.
    """
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in (error.getCondition() or "") or "Path does not exist" in str(error):
            return False
        raise
    return True
