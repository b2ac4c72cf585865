"""Table sinks for the ball table: create, append, replace, Parquet export and catalog tables.

A target table is a Parquet folder on shared storage, laid out one partition per load:

    <target>/load=<id>/part-*.parquet      rows written by load <id>
    <target>/_files/load=<id>/part-*.parquet   the files that load <id> took
    <target>/_loads/load=<id>/...          commit record of load <id>: one row

Rows of a load become visible only once its commit record exists; a load that stopped between
writing rows and committing leaves an uncommitted partition that readers skip, and its files are
simply loaded again by the next run. Every run has an id of its own (`new_load_id`), so no load ever
touches the rows or the record of another.

A replacing load first lists the loads it is to replace, those visible when it starts:

    <target>/_replaced/load=<id>/part-*.parquet   the loads that load <id> replaces

Once it is committed, readers skip the loads on its list. A load that others append meanwhile isn't on the list
and stays. Nothing is deleted, so a replace that stops midway leaves the earlier table exactly as it was, and
the replace itself becomes visible in the single step of writing its commit record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.operators.paths import folder_exists
from matchflow.schema import ALL_TEXT_SCHEMA, STORED_NAMES, STORED_SCHEMA

LOAD_COLUMN = "load"
COMMITS = "_loads"
FILES = "_files"
REPLACED = "_replaced"
COMMIT_SCHEMA = "loaded_at TIMESTAMP, replaces BOOLEAN, load STRING"
FILES_SCHEMA = "path STRING, landed_at TIMESTAMP, archive STRING, load STRING"


def new_load_id() -> str:
    """An id that no other load has."""
    return uuid.uuid4().hex


def _with_load(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(LOAD_COLUMN, T.StringType(), True)])


def write_load(rows: DataFrame, path: str, load_id: str) -> None:
    """Write `rows` as partition `load=<load_id>` of the folder, replacing only that partition."""
    (
        rows.withColumn(LOAD_COLUMN, F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_COLUMN)
        .parquet(path)
    )


def commit_load(
    spark: SparkSession, target: str, load_id: str, files: DataFrame | None = None, replaces: bool = False
) -> None:
    """Record load `load_id` as committed, with the files it loaded (path, landed_at, archive).

    The list of files is written first, in as many parts as it has. The commit itself is one row in
    one file, so it is a single rename. With `replaces`, the load supersedes every earlier one.
    """
    if files is not None:
        write_load(files.select("path", "landed_at", "archive"), f"{target.rstrip('/')}/{FILES}", load_id)
    record = spark.range(1, numPartitions=1).select(F.current_timestamp().alias("loaded_at"), F.lit(replaces).alias("replaces"))
    write_load(record, f"{target.rstrip('/')}/{COMMITS}", load_id)


def _records(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{target.rstrip('/')}/{COMMITS}")


def _visible_ids(spark: SparkSession, target: str) -> DataFrame:
    """Ids (and commit times) of committed loads that no committed replace has on its list."""
    markers = _records(spark, target)
    folder = f"{target.rstrip('/')}/{REPLACED}"
    if folder_exists(spark, folder):
        lists = spark.read.schema(f"replaced STRING, {LOAD_COLUMN} STRING").parquet(folder)
        replaced = lists.join(markers.where("replaces"), LOAD_COLUMN, "left_semi").select(F.col("replaced").alias(LOAD_COLUMN))
        markers = markers.join(replaced, LOAD_COLUMN, "left_anti")
    return markers.select(LOAD_COLUMN, "loaded_at")


def loads_to_replace(spark: SparkSession, target: str, load_id: str) -> DataFrame:
    """List the loads that load `load_id` replaces, and return their ids: those visible now.

    A load that runs again after a stop keeps the list of its first attempt.
    """
    folder = f"{target.rstrip('/')}/{REPLACED}"
    if not folder_exists(spark, f"{folder}/{LOAD_COLUMN}={load_id}"):
        visible = _visible_ids(spark, target).select(F.col(LOAD_COLUMN).alias("replaced"))
        # The null row makes an empty list a list too.
        write_load(visible.union(spark.sql("SELECT CAST(NULL AS STRING)")), folder, load_id)
    listed = spark.read.schema("replaced STRING").parquet(f"{folder}/{LOAD_COLUMN}={load_id}")
    return listed.where("replaced is not null").select(F.col("replaced").alias(LOAD_COLUMN))


def committed_files(spark: SparkSession, target: str, loads: DataFrame | None = None) -> DataFrame:
    """Files of the loads visible in the target, or of `loads` alone: one row per file loaded, with its load id."""
    folder = f"{target.rstrip('/')}/{FILES}"
    if not folder_exists(spark, folder):
        return spark.createDataFrame([], f"{FILES_SCHEMA}, loaded_at TIMESTAMP")
    ids = _visible_ids(spark, target)
    return spark.read.schema(FILES_SCHEMA).parquet(folder).join(ids if loads is None else ids.join(loads, LOAD_COLUMN, "left_semi"), LOAD_COLUMN)


def load_log(spark: SparkSession, target: str) -> DataFrame:
    """The target's loads in the shape of a load log: (load_id, path, archive, loaded_at).

    One row per file a committed load took. `load_id` is a 64-bit hash of the load's id, so logs
    written by this library and logs kept elsewhere can be unioned and compared by path.
    """
    return committed_files(spark, target).select(
        F.xxhash64(LOAD_COLUMN).alias("load_id"), "path", "archive", "loaded_at"
    )


def create_table(spark: SparkSession, target: str, schema: T.StructType = STORED_SCHEMA) -> None:
    """Create the target folder if it is missing: an empty, committed load named `created`."""
    if not table_exists(spark, target):
        write_load(spark.createDataFrame([], schema), target, "created")
        commit_load(spark, target, "created")


def table_exists(spark: SparkSession, target: str) -> bool:
    """Whether the target folder holds a committed table."""
    return folder_exists(spark, f"{target.rstrip('/')}/{COMMITS}")


def read_table(
    spark: SparkSession, target: str, schema: T.StructType = STORED_SCHEMA, loads: DataFrame | None = None
) -> DataFrame:
    """Rows of every visible committed load, or of `loads` alone, in the table's columns (load ids dropped)."""
    rows = spark.read.schema(_with_load(schema)).parquet(target)
    return rows.join(_visible_ids(spark, target) if loads is None else loads, LOAD_COLUMN, "left_semi").select(*schema.names)


def append(spark: SparkSession, rows: DataFrame, target: str, load_id: str, files: DataFrame | None = None) -> None:
    """Append `rows` to the target as load `load_id` (no deduplication), then commit it."""
    create_table(spark, target, T.StructType([f for f in rows.schema.fields]))
    write_load(rows, target, load_id)
    commit_load(spark, target, load_id, files)


def replace(spark: SparkSession, rows: DataFrame, target: str, load_id: str, files: DataFrame | None = None) -> None:
    """Replace the loads visible in the target with `rows` as load `load_id`.

    The rows are written as the load's own partition and the load is committed as a replace;
    earlier loads stay on storage but are no longer read. Rows computed from the table itself must come
    from the loads that `loads_to_replace` listed for this load.
    """
    create_table(spark, target, T.StructType([f for f in rows.schema.fields]))
    loads_to_replace(spark, target, load_id)
    write_load(rows, target, load_id)
    commit_load(spark, target, load_id, files, replaces=True)


def write_rejects(rejects: DataFrame, path: str, load_id: str) -> None:
    """Write (match_id, reason) rows of a load to the rejects folder, replacing that load's rows."""
    write_load(rejects.select("match_id", "reason"), path, load_id)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("match_id STRING, reason STRING, load STRING").parquet(path)


# Parquet clean zone ------------------------------------------------------------------------------


def export_parquet(rows: DataFrame, path: str, mode: str = "create") -> None:
    """Write rows to a Parquet folder: `create` fails if the folder exists, `append` adds files."""
    if mode not in {"create", "append"}:
        raise ValueError("mode must be 'create' or 'append'")
    rows.write.mode("errorifexists" if mode == "create" else "append").parquet(path)


# Catalog tables ---------------------------------------------------------------------------------


def catalog_table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_catalog_table(spark: SparkSession, name: str, schema: T.StructType = STORED_SCHEMA) -> None:
    """CREATE TABLE IF NOT EXISTS with the stored columns, as a Parquet data source table."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet")


def append_catalog_table(rows: DataFrame, name: str) -> None:
    rows.select(*STORED_NAMES).write.mode("append").saveAsTable(name)


def replace_catalog_table(rows: DataFrame, name: str) -> None:
    rows.select(*STORED_NAMES).write.mode("overwrite").saveAsTable(name)


# External databases ------------------------------------------------------------------------------


def write_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    connections: int = 8,
) -> None:
    """Append to (`mode="append"`) or replace (`mode="overwrite"`) a table in an external database.

    Rows go straight from the executors in batched inserts: at most `connections` partitions write
    at once, each sending `batch_size` rows per round trip. The table is created if missing.
    """
    if mode not in {"append", "overwrite"}:
        raise ValueError("mode must be 'append' or 'overwrite'")
    options = {"batchsize": str(batch_size), "numPartitions": str(connections), **(properties or {})}
    rows.select(*STORED_NAMES).write.mode(mode).jdbc(url, table, properties=options)


def empty_accumulator(spark: SparkSession) -> DataFrame:
    """A zero-row table of the 16 stored names, all nullable text."""
    return spark.createDataFrame([], ALL_TEXT_SCHEMA)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    result = batches[0]
    for batch in batches[1:]:
        result = result.unionByName(batch)
    return result
