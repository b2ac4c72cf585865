"""Packing documents into training sequences of several permitted lengths.

Documents are dealt into groups of bounded size, and each group is packed on its own. A bin is opened
for the longest document left, with the length that costs least per token once filled, and filled with
the longest documents that still fit. At last each bin shrinks to the shortest length that holds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.columns import ready_for_texts, stored
from matchflow.sources.tables import read_table

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: What a sequence costs besides its length, in tokens.
SEQUENCE_COST = 32
GROUP_PIECES = 50_000

TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
#: A token with the white space after it; the first one also takes that before it.
TOKEN_WITH_SPACE = rf"(?:^\s+)?(?:{TOKEN})\s*"


class Lengths:
    """How many pieces of each length are left, with the longest one up to a bound found fast."""

    def __init__(self, sizes: np.ndarray, longest: int):
        self.left = np.bincount(sizes, minlength=longest + 1).tolist()
        self.next = list(range(-1, longest))  # where to look on from a length that has run out

    def longest(self, bound: int) -> int:
        """The longest length left up to `bound`; 0 if there is none."""
        at = bound
        while at > 0 and not self.left[at]:
            at = self.next[at]
        while bound > at:
            self.next[bound], bound = at, self.next[bound]
        return max(at, 0)

    def fill(self, first: int, room: int) -> list[tuple[int, int]]:
        """Length and number of the pieces that a bin of `room` would take: `first`, then always the
        longest that fits."""
        taken, space, bound = [(first, 1)], room - first, min(first, room - first)
        while size := self.longest(min(space, bound)):
            if count := min(self.left[size] - (size == first), space // size):
                taken.append((size, count))
                space -= size * count
            bound = size - 1
        return taken


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces of the given sizes (1 up to the longest length): bin, offset in it, and its length."""
    order = np.argsort(sizes, kind="stable")
    ends = np.cumsum(np.bincount(sizes, minlength=max(lengths) + 1)).tolist()  # pieces of a size are taken from here down
    left = Lengths(sizes, max(lengths))
    bins, offsets, rooms = (np.zeros(len(sizes), np.int64) for _ in range(3))
    number = 0
    filled = lambda taken: sum(size * count for size, count in taken)
    while first := left.longest(max(lengths)):
        fills = [(room, left.fill(first, room)) for room in lengths if room >= first]
        _, taken = min(fills, key=lambda fill: ((fill[0] + SEQUENCE_COST) / filled(fill[1]), fill[0]))
        room, at = min(length for length in lengths if length >= filled(taken)), 0
        for size, count in taken:
            left.left[size] -= count
            pieces = order[ends[size] - count : ends[size]]
            ends[size] -= count
            bins[pieces], offsets[pieces], rooms[pieces] = number, at + size * np.arange(count), room
            at += size * count
        number += 1
    return bins, offsets, rooms


def token_count(text: Column) -> Column:
    """Words and single other characters, a common stand-in for a tokenizer's count; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("bigint")


def packed(items: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Where each row of `items` (doc_id, n_tokens) goes: one row per piece with doc_id, piece,
    start and n_tokens of the piece, its bin, the offset in the bin, and the bin's length.

    A document longer than the longest permitted length is cut into pieces of that length and a rest;
    every token goes into exactly one bin. A document without tokens keeps one row without a bin.
    Repeated rows are packed each on their own.
    """
    longest, spark = max(lengths), items.sparkSession
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("n_tokens") - 1, F.lit(0)), F.lit(longest).cast("bigint"))
    pieces = stored(items.select("doc_id", "n_tokens", F.posexplode(starts).alias("piece", "start")).select(
        "doc_id", F.col("piece").cast("bigint").alias("piece"), "start", F.least(F.col("n_tokens") - F.col("start"), F.lit(longest)).alias("n_tokens")), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    ready_for_texts(spark)

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sizes = table["n_tokens"].to_numpy()
        some = sizes > 0
        result = np.zeros((3, len(sizes)), np.int64)
        result[:, some] = pack(sizes[some], lengths)
        columns = [pa.array(values, mask=~some) for values in (result[0] * groups + table["group"][0].as_py(), result[1], result[2])]
        for name, column in zip(("bin", "offset", "length"), columns, strict=True):
            table = table.append_column(name, column)
        return table.drop_columns(["group"])

    group = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(groups))
    schema = f"doc_id {items.schema['doc_id'].dataType.simpleString()}, piece bigint, start bigint, n_tokens bigint, bin bigint, offset bigint, length bigint"
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(pack_group, schema)


def sequences(documents: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Training sequences packed from `documents` (doc_id, text): one row each with bin, length, n_tokens and parts.

    `parts` lists the pieces in their order, each with its offset, n_tokens, doc_id, piece and text. The texts of a document's
    pieces joined in order are the document again. Null texts and texts without tokens are in no sequence. Rows
    that repeat a doc_id are packed each on their own, and one without doc_id like any other.
    """
    # Rows equal in this key hold the same text, so each of their places can take it from any of them.
    key = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.md5("text"))
    rows = documents.where("text is not null").select(key.alias("key"), "doc_id", "text")
    places = packed(rows.select(F.col("key").alias("doc_id"), token_count(F.col("text")).alias("n_tokens")), lengths)
    places = places.where("bin is not null").withColumnRenamed("doc_id", "key")
    tokens = F.regexp_extract_all("text", F.lit(TOKEN_WITH_SPACE), F.lit(0))
    is_whole = (F.col("start") == 0) & (F.col("n_tokens") < max(lengths))
    text = F.when(is_whole, F.col("text")).otherwise(F.array_join(F.slice(tokens, (F.col("start") + 1).cast("int"), F.col("n_tokens").cast("int")), ""))
    parts = places.join(rows.dropDuplicates(["key"]), "key").select("bin", "length", F.struct("offset", "n_tokens", "doc_id", "piece", text.alias("text")).alias("part"))
    return parts.groupBy("bin", "length").agg(F.sum("part.n_tokens").alias("n_tokens"), F.sort_array(F.collect_list("part")).alias("parts"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences with the text of all `documents`."""
    return sequences(read_table(spark, tables, "documents"))
