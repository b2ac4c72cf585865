"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.checkpoints import work_path
from matchflow.deploy import ensure_on_executors

SLICE_BYTES = 4 << 20
#: Texts can be long, so fewer of them go to Python at a time than Spark's defaults allow.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "16m"}

#: A filter of keys has so many bits for each key, and at most 8 MiB. With more keys than that suits, more other rows pass it.
BITS_PER_KEY = 16
FILTER_BITS = 1 << 26


def ready_for_texts(spark: SparkSession) -> None:
    """Make this package known to the executors, and keep the batches of text sent to Python small."""
    ensure_on_executors(spark)
    for name, value in BATCH_SETTINGS.items():
        spark.conf.set(name, value)


def free_name(frame: DataFrame, base: str) -> str:
    """`base`, lengthened until no column of `frame` has that name in any letter case."""
    taken = {name.lower() for name in frame.columns}
    while base.lower() in taken:
        base += "_"
    return base


def stored(frame: DataFrame, name: str) -> DataFrame:
    """`frame` written as Parquet in the shared work folder and read back: later steps reread it
    instead of computing it again, also after an executor is lost."""
    spark: SparkSession = frame.sparkSession
    path = work_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """`rows` in two parts: those whose `key` (a whole number) may be among the keys of `keys`, and those whose key surely isn't.

    The first part has all rows with such a key and few others, so a join with `keys` needs to shuffle only this part. A small
    bitmap of hashed keys is sent to all tasks for it. `keys` is read twice.
    """
    bits = min(max(keys.count(), 1) * BITS_PER_KEY, FILTER_BITS)
    spot = F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(bits)) + 1
    bucket, bitmap = free_name(rows, "bucket"), free_name(rows, "bitmap")
    filters = keys.groupBy(F.bitmap_bucket_number(spot).alias(bucket)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias(bitmap))
    marked = rows.join(F.broadcast(filters), F.bitmap_bucket_number(spot) == F.col(bucket), "left")
    at = F.bitmap_bit_position(spot)
    byte = F.substring(bitmap, F.floor(at / 8).cast("int") + 1, F.lit(1))
    found = F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (at % 8).cast("int")) == 1, F.lit(False))
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 bytes, at most about `limit` bytes at a time (a longer text comes
    alone), each with the row its slice starts at. Null texts are empty."""
    raw = texts.cast(pa.binary())
    start = size = 0
    part: list[bytes] = []
    for row in range(len(raw)):
        text = raw[row].as_py() or b""
        if part and size + len(text) > limit:
            yield start, part
            start, size, part = row, 0, []
        part.append(text)
        size += len(text)
    if part:
        yield start, part

