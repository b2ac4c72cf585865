"""Match records whose fields nobody declared: finding the fields, uniting batches, and what each batch lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.operators.sinks import union_batches
from matchflow.schema import CORRUPT_COLUMN, JSON_OPTIONS
from matchflow.sources.archives import JSON_MEMBER, archive_members
from matchflow.sources.landing import current_files

#: The document is the only element of `d` and `e` follows it, which no text with more than one JSON value gives.
RECORD_SCHEMA = f"d ARRAY<STRUCT<info: VARIANT>>, e INT, {CORRUPT_COLUMN} STRING"
LANDING = "landing"


def _info(content: Column) -> Column:
    """The fields of the `info` object of a text that is one JSON object, each with its value; else null."""
    found = F.from_json(F.concat(F.lit('{"d":['), content, F.lit('],"e":1}')), RECORD_SCHEMA, JSON_OPTIONS)
    one = found[CORRUPT_COLUMN].isNull() & (F.size(found["d"]) == 1) & (found["e"] == 1)
    info = F.get(found["d"], 0)["info"]
    return F.when(one & F.schema_of_variant(info).startswith("OBJECT"), info.cast("map<string, variant>"))


def records(batches: DataFrame) -> DataFrame:
    """Every record of (batch, content) texts, as `fields`, a map from field name to value. Other texts are skipped."""
    return batches.select("batch", F.explode(F.array(_info(F.col("content")))).alias("fields")).where("fields is not null")


def fetched_batches(listing: DataFrame, archives: DataFrame) -> DataFrame:
    """(batch, content): the current landed files, and the JSON members of each accepted archive under its path."""
    landed = current_files(listing).select(F.lit(LANDING).alias("batch"), "content")
    members = archive_members(archives).where(F.col("member").rlike(JSON_MEMBER))
    return union_batches(landed, members.select(F.col("content").cast("string").alias("content"), F.col("archive").alias("batch")))


def field_names(records: DataFrame) -> list[str]:
    """All fields that any record has. They become columns, so they are few enough for a list."""
    return [row.name for row in records.select(F.explode(F.map_keys("fields")).alias("name")).distinct().orderBy("name").collect()]


def united(records: DataFrame, names: list[str]) -> DataFrame:
    """One table of all records: `batch` and a column per field with its JSON text, null where a record lacks it.

    Fields compare exactly, so two columns can differ in letter case alone.
    """
    return records.select("batch", *[F.to_json(F.try_element_at("fields", F.lit(name))).alias(name) for name in names])


def field_report(records: DataFrame) -> DataFrame:
    """Per batch and field of the united table: the batch's records, and how many of them fill the field."""
    records = records.persist()
    names = field_names(records)
    # Columns are counted by place, as names may differ in letter case alone.
    places = [f"field_{at}" for at in range(len(names))]
    table = united(records, names).toDF("batch", *places)
    counts = table.groupBy("batch").agg(F.count("*").alias("records"), *[
        F.count(F.when(F.col(place) != "null", 1)).alias(place) for place in places])
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(place).alias("filled")) for name, place in zip(names, places, strict=True)])
    if not names:
        fields = fields.cast("array<struct<field: string, filled: bigint>>")
    return counts.select("batch", "records", F.explode(fields).alias("f")).select("batch", "f.field", "records", "f.filled")
