"""Which version of a landed file each load took."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_at_load(listing: DataFrame, load_log: DataFrame) -> DataFrame:
    """For each load, the version of its file that was current when it ran, and how many came later.

    Versions are the distinct landing times of a path, numbered from 1. Landings and loads of a path are laid out
    in one sequence by time, and each load takes what was counted up to it. So no load is paired with
    every version of its file, and one window per path answers all loads. A landing at the very moment of a
    load counts as landed. The columns of the version are null for a load before the first landing.
    """
    landings = listing.groupBy("path", "landed_at").agg(F.first("size").alias("size"))
    # A path that nothing loaded needs no place in the sequence.
    landings = landings.join(load_log.select("path").distinct(), "path", "left_semi")
    events = landings.select(
        "path", F.col("landed_at").alias("at"), F.lit(False).alias("is_load"), F.struct("landed_at", "size").alias("landing"),
        F.lit(None).cast("bigint").alias("load_id")
    ).unionByName(load_log.select(
        "path", F.col("loaded_at").alias("at"), F.lit(True).alias("is_load"),
        F.lit(None).cast("struct<landed_at: timestamp, size: bigint>").alias("landing"), "load_id"))
    so_far = Window.partitionBy("path").orderBy("at", "is_load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("path").orderBy("at", "is_load").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = events.withColumns({
        "current": F.last("landing", ignorenulls=True).over(so_far),
        "landed": F.count("landing").over(so_far),
        "versions": F.count("landing").over(whole),
    })
    return seen.where("is_load").select(
        "load_id", "path", F.col("at").alias("loaded_at"), "current.landed_at", "current.size",
        F.when(F.col("landed") > 0, F.col("landed")).alias("version"), (F.col("versions") - F.col("landed")).alias("newer_versions"))
