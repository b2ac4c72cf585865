"""Downloaded zip archives: choosing them, unpacking them on executors, and pooling their members.

An archives table has `path`, `modified_at`, `length` and `content` (the zip bytes), one row per
file in the downloads folder. Zips do not split, so one archive is unpacked by one task; members
are emitted in bounded Arrow batches and everything after that (validation, parsing, flattening)
is spread over the cluster by ordinary shuffles.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.deploy import ensure_on_executors
from matchflow.schema import ALLOWED_ARCHIVES

MEMBER_SCHEMA = "archive STRING, member STRING, size BIGINT, content BINARY, error STRING"
_ARROW_MEMBERS = pa.schema(
    [("archive", pa.string()), ("member", pa.string()), ("size", pa.int64()), ("content", pa.binary()), ("error", pa.string())]
)
_BATCH_BYTES = 64 * 1024 * 1024
_BATCH_ROWS = 1024

# A member the loader reads: directly in the archive root, ending in lower-case `.json`.
JSON_MEMBER = r"^[^/]*\.json\z"


def read_downloads_folder(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """An archives table read straight from a downloads folder of zip files.

    Spark's binary file source lists the folder (subfolders included) and keeps file names
    matching `glob`; each row is one whole file (path, modified_at, length, content). Zips do not
    split, so one archive is one row and one task downstream.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )


def file_name(path):
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def archive_scan(archives: DataFrame, allowed: list[str] = ALLOWED_ARCHIVES) -> DataFrame:
    """Archives whose file name is exactly one of `allowed` (renamed copies are left out)."""
    return archives.withColumn("name", file_name(F.col("path"))).where(F.col("name").isin(allowed))


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: dict[str, list] = {name: [] for name in _ARROW_MEMBERS.names}
    held = 0

    def flush():
        nonlocal rows, held
        batch = pa.RecordBatch.from_pydict(rows, schema=_ARROW_MEMBERS)
        rows = {name: [] for name in _ARROW_MEMBERS.names}
        held = 0
        return batch

    def add(archive, member, size, content, error):
        nonlocal held
        for key, value in zip(_ARROW_MEMBERS.names, (archive, member, size, content, error)):
            rows[key].append(value)
        held += len(content or b"")

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            data = contents[i].as_py()
            try:
                archive = zipfile.ZipFile(io.BytesIO(data or b""))
                infos = [info for info in archive.infolist() if not info.is_dir()]
            except (zipfile.BadZipFile, OSError, ValueError, EOFError) as exc:
                add(path, None, None, None, f"malformed_archive: {type(exc).__name__}")
                infos = []
                archive = None
            for info in infos:
                try:
                    content = archive.read(info)
                    add(path, info.filename, len(content), content, None)
                except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, ValueError, EOFError, RuntimeError) as exc:
                    add(path, info.filename, None, None, f"malformed_archive: {type(exc).__name__}")
                if held >= _BATCH_BYTES or len(rows["archive"]) >= _BATCH_ROWS:
                    yield flush()
            if len(rows["archive"]) >= _BATCH_ROWS:
                yield flush()
    if rows["archive"]:
        yield flush()


def unpack(archives: DataFrame) -> DataFrame:
    """Every file member of every archive, plus one error row per archive that does not open.

    Columns: archive (the archive path), member, size, content, error (NULL for a good member).
    """
    ensure_on_executors(archives.sparkSession)
    return archives.select("path", "content").mapInArrow(_unzip, MEMBER_SCHEMA)


def archive_members(archives: DataFrame, allowed: list[str] = ALLOWED_ARCHIVES) -> DataFrame:
    """Every file member of each accepted archive that opens, JSON or not."""
    return (
        unpack(archive_scan(archives, allowed))
        .where(F.col("error").isNull())
        .select("archive", "member", "size", "content")
    )


def _pool_rank(accepted: DataFrame, allowed: list[str]):
    return F.array_position(F.array(*[F.lit(a) for a in allowed]), accepted["name"])


def ranked_json_members(unpacked: DataFrame, accepted: DataFrame, allowed: list[str] = ALLOWED_ARCHIVES) -> DataFrame:
    """JSON members of unpacked accepted archives with each archive's pooling order.

    Later archives win a clash: order by position of the archive name in `allowed`, then
    modified_at, then path.
    """
    order = accepted.select("path", "modified_at", _pool_rank(accepted, allowed).alias("name_rank"))
    members = unpacked.where(F.col("error").isNull() & F.col("member").rlike(JSON_MEMBER)).select(
        "archive", "member", "content"
    )
    # One row per accepted archive. Usually tiny, so Spark broadcasts it after checking its size
    # against the broadcast threshold; a downloads folder with very many batches gets a shuffle join.
    return members.join(order, members.archive == order.path).select(
        "archive", "member", "content", F.struct("name_rank", "modified_at", "path").alias("pool_order")
    )


def _ranked_json_members(archives: DataFrame, allowed: list[str]) -> DataFrame:
    accepted = archive_scan(archives, allowed)
    return ranked_json_members(unpack(accepted), accepted, allowed)


def pick_latest_members(ranked: DataFrame) -> DataFrame:
    """One row per member name from ranked members: the copy with the greatest pooling order."""
    latest_first = Window.partitionBy("member").orderBy(F.col("pool_order").desc())
    return (
        ranked.withColumn("_pick", F.row_number().over(latest_first))
        .where(F.col("_pick") == 1)
        .select("member", "archive", "content")
    )


def merge_archives(archives: DataFrame, allowed: list[str] = ALLOWED_ARCHIVES) -> DataFrame:
    """One row per JSON member name: the copy from the last archive in pooling order.

    The latest copy per name is picked with `row_number() = 1`, planned as a per-partition group
    limit before the shuffle, so a name repeated across many archives cannot overload one task.
    """
    return pick_latest_members(_ranked_json_members(archives, allowed))


def archive_clashes(archives: DataFrame, allowed: list[str] = ALLOWED_ARCHIVES) -> DataFrame:
    """Member names found in two or more accepted archives: how many, the winner, and whether all
    copies are byte-identical (compared by SHA-256, so the member bytes are not shuffled)."""
    return (
        _ranked_json_members(archives, allowed)
        .select("archive", "member", "pool_order", F.sha2(F.col("content"), 256).alias("digest"))
        .groupBy("member")
        .agg(
            F.count_distinct("archive").alias("archives"),
            F.max_by("archive", "pool_order").alias("winner"),
            (F.min("digest") == F.max("digest")).alias("same_content"),
        )
        .where(F.col("archives") >= 2)
    )


def archive_rejects(archives: DataFrame, allowed: list[str] = ALLOWED_ARCHIVES) -> DataFrame:
    """(match_id, reason) for accepted archives, or members, that cannot be read: the archive path
    stands in for the match id."""
    return unreadable(unpack(archive_scan(archives, allowed)))


def unreadable(unpacked: DataFrame) -> DataFrame:
    """(match_id, reason) of every unpacked archive with a read error, the path as match id."""
    return (
        unpacked.where(F.col("error").isNotNull())
        .select(F.col("archive").alias("match_id"), F.lit("malformed_archive").alias("reason"))
        .distinct()
    )
