"""Checking, repairing and typing the stored ball table, which has no key.

A match is taken to be the rows that agree in the nine columns from FIRST_TEAM to WINNED_BY.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.functions.documents import integer_text, iso_date
from matchflow.operators import sinks
from matchflow.schema import STORED_NAMES

MATCH_COLUMNS = STORED_NAMES[1:10]
#: What rows are shuffled by before equal ones are counted. The balls of one bowler in a match are much alike, so they take
#: little room when they stay together, and a match with very many rows is still spread over its bowlers.
TOGETHER = [*MATCH_COLUMNS, "BOWLER"]

#: Columns where the text NULL stands for a missing value.
NULL_TEXT_COLUMNS = ["EVENT_NAME", "MATCH_CITY", "MATCH_NUMBER", "WINNED_BY"]
DECLARED_TYPES = {"overs": T.IntegerType(), "MATCH_DATE": T.DateType(), "MATCH_NUMBER": T.IntegerType()}
DECLARED_SCHEMA = T.StructType([T.StructField(name, DECLARED_TYPES.get(name, T.StringType())) for name in STORED_NAMES])
#: Most characters of a text column; 50 where none is given.
DECLARED_LENGTHS = {"FIRST_TEAM": 30, "SECOND_TEAM": 30, "EVENT_NAME": 60}


def stored_vs_landed(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Per match on either side: its rows in both tables, and how many copies of rows the stored table
    lacks or has too many of. Nulls equal nulls."""
    sides = stored.select(*STORED_NAMES, F.lit(1).alias("s"), F.lit(0).alias("l")).union(
        landed.select(*STORED_NAMES, F.lit(0), F.lit(1)))
    rows = sides.repartition(*TOGETHER).groupBy(*STORED_NAMES).agg(F.sum("s").alias("s"), F.sum("l").alias("l"))
    return rows.groupBy(*MATCH_COLUMNS).agg(
        F.sum("s").alias("stored_rows"), F.sum("l").alias("landed_rows"),
        F.sum(F.greatest(F.col("l") - F.col("s"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("s") - F.col("l"), F.lit(0))).alias("surplus_rows"))


def greatest_common_divisor(values: Column) -> Column:
    """Of an array of positive BIGINTs. Euclid's method takes at most 92 steps for 64-bit numbers."""
    def pair(a: Column, b: Column) -> Column:
        return F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))

    def step(p: Column, _: Column) -> Column:
        return F.when(p["b"] == 0, p).otherwise(pair(p["b"], F.try_mod(p["a"], p["b"])))

    return F.aggregate(values, F.lit(0).cast("bigint"), lambda found, value: F.aggregate(
        F.sequence(F.lit(1), F.lit(92)), pair(value, found), step, lambda p: p["a"]))


def without_repeated_loads(table: DataFrame) -> DataFrame:
    """`table` with each match as if it had been loaded once.

    A rerun appends a match whole, so the number of loads is the largest number that divides the copies
    of every distinct row of the match. Identical balls of one load all stay.
    """
    # Rows are dealt out before they are counted: well-compressed files hold far more distinct rows than one reading task can count.
    # The number of partitions is given, as Spark would merge small ones by their compressed size, and these rows compress well.
    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = table.repartition(partitions, *TOGETHER).groupBy(*STORED_NAMES).agg(F.count("*").alias("copies")).repartition(partitions, *MATCH_COLUMNS)
    loads = greatest_common_divisor(F.collect_set("copies").over(Window.partitionBy(*MATCH_COLUMNS)))
    once = copies.withColumn("loads", loads).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.expr("copies div loads"))))
    return once.select(*STORED_NAMES)


def undo_repeated_loads(spark: SparkSession, target: str) -> None:
    """Replace the contents of a target table by its repaired rows. Readers see the old or the new
    contents, never a mix, and the table still knows which files it has loaded. Loads that others commit meanwhile stay."""
    load_id = sinks.new_load_id()
    loads = sinks.loads_to_replace(spark, target, load_id)
    files = sinks.committed_files(spark, target, loads).select("path", "landed_at", "archive").distinct()
    sinks.replace(spark, without_repeated_loads(sinks.read_table(spark, target, loads=loads)), target, load_id, files)


def declared(table: DataFrame) -> DataFrame:
    """Rows of the stored table with two more columns: `typed`, the row in the declared types, and
    `misfits`, the names of the columns whose values don't fit them. No text is cut or trimmed."""
    typed, misfits = [], []
    for field in DECLARED_SCHEMA:
        name = field.name
        value = F.when(F.col(name) != "NULL", F.col(name)) if name in NULL_TEXT_COLUMNS else F.col(name)
        if name == "overs":
            fitting = value.try_cast("int")
            misfit = fitting.isNull()
        elif isinstance(field.dataType, T.StringType):
            fitting = value
            misfit = F.char_length(value) > DECLARED_LENGTHS.get(name, 50)
        else:
            fitting = iso_date(value) if isinstance(field.dataType, T.DateType) else integer_text(value)
            misfit = value.isNotNull() & fitting.isNull()
        typed.append(fitting.alias(name))
        misfits.append(F.when(misfit, F.lit(name)))
    return table.select(*STORED_NAMES, F.struct(*typed).alias("typed"), F.array_compact(F.array(*misfits)).alias("misfits"))


def load_declared_table(spark: SparkSession, table: DataFrame, target: str, quarantine: str) -> None:
    """Append the rows that fit to the typed table `target`, and the others, as they were stored and with
    their `misfits`, to the folder `quarantine`."""
    rows, load_id = declared(table), sinks.new_load_id()
    sinks.create_table(spark, target, DECLARED_SCHEMA)
    sinks.write_load(rows.where(F.size("misfits") > 0).drop("typed"), quarantine, load_id)
    sinks.append(spark, rows.where(F.size("misfits") == 0).select("typed.*"), target, load_id)
