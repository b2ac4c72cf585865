"""A keyed table on Parquet where newer versions of a key replace older ones.

The table is split into hash buckets of the key. A merge reads only the buckets its updates
touch, keeps per key the rows of the greatest version, and writes those buckets again as a new
generation:

    <table>/gen=<g>/key_bucket=<b>/part-*.parquet     bucket b as rewritten by merge g
    <table>/_generations/gen=<g>/...                   commit record: the buckets merge g wrote, and the
                                                       generations (parents) it read for each of them

Readers take the committed generations of a bucket that no other one has as a parent. Usually that is one. Two merges
that ran at once leave two, and both count: a key's greatest version is taken from either, and the next merge
joins them. So no merge waits for another or loses its rows.

Nothing is deleted, so a merge that stops at any point leaves the table as it was, and the merge becomes visible in the
single step of writing its commit record. The number of buckets is fixed when the table is created and kept
with its commit records. Applying the same updates twice leaves the table unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.checkpoints import checkpoint_dir
from matchflow.operators.paths import folder_exists

BUCKET = "key_bucket"
GENERATION = "gen"
GENERATIONS = "_generations"
GENERATION_SCHEMA = f"{BUCKET} INT, buckets INT, parent STRING, key_column STRING, version_column STRING, {GENERATION} STRING"
#: A new table gets a bucket for about so many of the rows it starts with, and at least `FEWEST_BUCKETS`.
ROWS_PER_BUCKET = 50_000
FEWEST_BUCKETS = 64


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    return folder_exists(spark, f"{path.rstrip('/')}/{GENERATIONS}")


def _bucket_count(spark: SparkSession, path: str) -> int | None:
    """The number of buckets of an existing table."""
    if not _exists(spark, path):
        return None
    return spark.read.schema(GENERATION_SCHEMA).parquet(f"{path.rstrip('/')}/{GENERATIONS}").agg(F.max("buckets")).first()[0]


def _records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GENERATION_SCHEMA).parquet(f"{path.rstrip('/')}/{GENERATIONS}")


def _current_generations(spark: SparkSession, path: str) -> DataFrame:
    """(key_bucket, gen) of the committed generations of each bucket that no merge has read and rewritten since."""
    records = _records(spark, path)
    read_since = records.where("parent is not null").select(BUCKET, F.col("parent").alias(GENERATION))
    return records.select(BUCKET, GENERATION).distinct().join(read_since, [BUCKET, GENERATION], "left_anti")


def _latest(rows: DataFrame, key: str, version: str, *then: str) -> DataFrame:
    """Per key the rows of the greatest version; of equal versions those that are greatest in the columns `then`."""
    # Rows are dealt by bucket, so that each bucket is written by one task.
    per_key = Window.partitionBy(BUCKET, key)
    ranked = rows.repartition(BUCKET).withColumn("_rank", F.struct(version, *then))
    return ranked.withColumn("_best", F.max("_rank").over(per_key)).where(F.col("_rank") == F.col("_best")).drop("_rank", "_best")


def _read_generations(spark: SparkSession, path: str, schema: str, generations: DataFrame) -> DataFrame:
    """Rows of the given generations, with their bucket and generation."""
    rows = spark.read.schema(f"{schema}, {GENERATION} STRING, {BUCKET} INT").parquet(path)
    return rows.join(generations, [GENERATION, BUCKET], "left_semi")


def read_keyed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the keyed table (bucket column dropped); empty if it does not exist yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    current = _current_generations(spark, path)
    rows = _read_generations(spark, path, schema, current)
    if not current.groupBy(BUCKET).count().where("count > 1").isEmpty():
        columns = _records(spark, path).select("key_column", "version_column").first()
        rows = _latest(rows, columns.key_column, columns.version_column, GENERATION)
    return rows.drop(BUCKET, GENERATION)


def merge_latest(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: str,
    version: str,
    schema: str,
    buckets: int | None = None,
) -> None:
    """Merge `updates` into the keyed table: per key, only rows of the greatest `version` stay.

    `updates` may hold several rows per (key, version) (for example all balls of one match
    version); rows of one key and version replace all rows of that key with a smaller version.
    `buckets` only counts for a new table.
    """
    updates = updates.select(*[f.split(" ")[0] for f in _fields(schema)])
    buckets = _bucket_count(spark, path) or buckets or max(FEWEST_BUCKETS, updates.count() // ROWS_PER_BUCKET)
    updates = updates.withColumn(BUCKET, bucket_of(key, buckets))
    touched = updates.select(BUCKET).distinct()
    if touched.isEmpty():
        return
    # On a tie the update wins over the stored copy, so applying an update again leaves the table as it was.
    candidates = updates.withColumn("_source", F.lit(1)).withColumn(GENERATION, F.lit(""))
    parents = spark.createDataFrame([], f"{BUCKET} INT, parent STRING")
    if _exists(spark, path):
        # Which generations this merge reads is fixed here: others may commit while it runs.
        checkpoint_dir(spark)
        current = _current_generations(spark, path).join(touched, BUCKET, "left_semi").checkpoint()
        parents = current.withColumnRenamed(GENERATION, "parent")
        candidates = candidates.unionByName(_read_generations(spark, path, schema, current).withColumn("_source", F.lit(0)))
    merged = _latest(candidates, key, version, "_source", GENERATION).drop("_source", GENERATION)
    generation = uuid.uuid4().hex
    merged.write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{path.rstrip('/')}/{GENERATION}={generation}")
    record = touched.join(parents, BUCKET, "left").select(
        BUCKET, F.lit(buckets).cast("int").alias("buckets"), "parent", F.lit(key).alias("key_column"), F.lit(version).alias("version_column"))
    record.repartition(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{GENERATIONS}/{GENERATION}={generation}")


def _fields(schema: str) -> list[str]:
    return [f.strip() for f in schema.split(",") if f.strip()]
