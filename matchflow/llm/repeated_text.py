"""Removing long strings of bytes that occur more than once in the corpus.

Sorting every suffix of a corpus at once would move each byte many times over. Most suffixes can't
matter, and a rule on content finds those that can: the anchor of a string of `REPEAT_BYTES` bytes is its
64-byte piece with the smallest hash, so equal strings have equal anchors at equal offsets.

1. Anchors that occur once are dropped, with all strings around them.
2. Where the whole surroundings of an anchor occur again, every string there repeats.
3. What is left are anchors in different surroundings: the edges of copies, and short passages. Their
   surroundings are gathered by anchor, and suffix sorting with a difference cover finds the strings
   that repeat. Anchors with many surroundings are dealt out in pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.columns import ready_for_texts, stored
from matchflow.llm.near_duplicates import in_blocks, whole_groups
from matchflow.llm.shingles import mixed
from matchflow.llm.suffix_order import repeated_starts
from matchflow.sources.tables import read_table

REPEAT_BYTES = 200
PIECE_BYTES = 64
SURROUNDINGS_BLOCK = 1024
#: Small anchors are searched together up to this many bytes, which a processor's cache holds.
SEARCH_BYTES = 1 << 16

TEXT_KEY = ["document", "version"]
ANCHORS = "array<struct<anchor:bigint,around:bigint,start:int,end:int>>"
_RATE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` neighbouring values."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    from_left = np.minimum.accumulate(padded, axis=1).ravel()
    from_right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(from_right[:count], from_left[width - 1 : width - 1 + count])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor and of its surroundings, and where the surroundings start and end.

    The surroundings are all strings of `REPEAT_BYTES` bytes that have this anchor, so every such string
    of the text lies in the surroundings of exactly one anchor.
    """
    n = len(text)
    if n < REPEAT_BYTES:
        return (np.zeros(0, np.int64),) * 4
    data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(n + 1, _RATE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(data) * powers[:n])])
    back = np.cumprod(np.full(n + 1, _INVERSE))
    hashes = mixed((sums[PIECE_BYTES:] - sums[:-PIECE_BYTES]) * back[: n - PIECE_BYTES + 1])
    # The low half holds the position, so the first of equal pieces is the smallest.
    placed = hashes & _HIGH | np.arange(len(hashes), dtype=np.uint64)
    anchor = (_sliding_least(placed, REPEAT_BYTES - PIECE_BYTES + 1) & ~_HIGH).astype(np.int64)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    end = np.append(start[1:], len(anchor)) - 1 + REPEAT_BYTES
    at = anchor[start]
    around = mixed((sums[end] - sums[start]) * back[start]) + mixed(((at - start) * 1024 + end - at).astype(np.uint64))
    return hashes[at].view(np.int64), around.view(np.int64), start, end


def find_anchors(texts: pa.Array) -> pa.Array:
    found = [anchors(value.as_py() or b"") for value in texts.cast(pa.binary())]
    offsets = np.cumsum([0] + [len(f[0]) for f in found]).astype(np.int32)
    columns = [np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(4)]
    rows = pa.StructArray.from_arrays([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.int32)), pa.array(columns[3].astype(np.int32))],
                                      ["anchor", "around", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets), rows)


def _runs(positions: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal stretches covered by strings of `length` at sorted distinct `positions`."""
    first = np.flatnonzero(np.diff(positions, prepend=-length - 1) > length)
    last = np.flatnonzero(np.diff(positions, append=np.iinfo(np.int64).max) > length)
    return positions[first], positions[last] + length


def _search(tables: list[pa.Table]) -> pa.RecordBatch:
    """Repeated strings in the surroundings of some anchors, as spans of the documents they are in."""
    table = pa.concat_tables(tables)
    parts = table["bytes"].to_pylist()
    sizes = np.array([len(part) for part in parts])
    data = np.frombuffer(b"".join(part + b"\xff" for part in parts), np.uint8)
    inside = np.arange(len(data)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    usable = inside + REPEAT_BYTES <= np.repeat(sizes, sizes + 1)
    ids, document = np.unique(np.stack([table[name].to_numpy() for name in TEXT_KEY], axis=1), axis=0, return_inverse=True)
    place = np.repeat(document.ravel() * (1 << 32) + table["start"].to_numpy(), sizes + 1) + inside
    found = np.unique(place[repeated_starts(data, usable, place, REPEAT_BYTES)])
    start, end = _runs(found, REPEAT_BYTES)
    offset = start & 0xFFFFFFFF
    return pa.record_batch([*ids[start >> 32].T.copy(), offset, offset + end - start], [*TEXT_KEY, "start", "end"])


def search_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for table in whole_groups(batches, ["anchor", "block_a", "block_b"]):
        more = table["bytes"].nbytes + len(table)
        if waiting and size + more > SEARCH_BYTES:
            yield _search(waiting)
            waiting, size = [], 0
        waiting.append(table)
        size += more
    if waiting:
        yield _search(waiting)


def with_text_key(documents: DataFrame) -> DataFrame:
    """doc_id and text of `documents`, with the columns `TEXT_KEY`, which tell texts apart even where rows
    share a doc_id or have none. Rows equal in both share a key, and all their strings repeat alike."""
    return documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("document"),
                            F.xxhash64("text", "doc_id").alias("version"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans (document, version, start, end; in bytes, overlapping) of `texts` (see `with_text_key`) that
    some string of `REPEAT_BYTES` covers which also starts elsewhere."""
    ready_for_texts(texts.sparkSession)
    raw = texts.select(*TEXT_KEY, F.explode(F.arrow_udf(find_anchors, ANCHORS)("text")).alias("a")).select(*TEXT_KEY, "a.*")
    again = raw.groupBy("anchor").count().filter("count > 1").select("anchor")
    found = stored(raw.join(again, "anchor", "left_semi"), "anchors")
    around = stored(found.groupBy("anchor", "around").agg(F.count("*").alias("times"), F.min(F.struct(*TEXT_KEY, "start", "end")).alias("at")), "surroundings")
    whole = found.join(around.filter("times > 1").select("anchor", "around"), ["anchor", "around"], "left_semi").select(*TEXT_KEY, "start", "end")
    mixed_anchors = around.groupBy("anchor").count().filter("count > 1").select("anchor")
    edges = around.join(mixed_anchors, "anchor", "left_semi").select("anchor", "at.*")
    by_text = edges.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("anchor", "start", "end")).alias("edges"))
    once = texts.select(*TEXT_KEY, F.col("text").cast("binary").alias("text")).join(by_text, TEXT_KEY)
    cut = once.select(*TEXT_KEY, "text", F.explode("edges").alias("e")).select(
        *TEXT_KEY, "e.anchor", "e.start", F.substring("text", F.col("e.start") + 1, F.col("e.end") - F.col("e.start")).alias("bytes"))
    keys = ["anchor", "block_a", "block_b"]
    # The start counts too when blocks are dealt, so one long text with a common anchor is spread as well.
    dealt = in_blocks(stored(cut, "edges"), "anchor", [*TEXT_KEY, "start"], SURROUNDINGS_BLOCK).repartition(*keys).sortWithinPartitions(*keys)
    partial = dealt.mapInArrow(search_surroundings, "document bigint, version bigint, start bigint, end bigint")
    return whole.select(*TEXT_KEY, F.col("start").cast("bigint"), F.col("end").cast("bigint")).union(partial)


def remove_spans(table: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(table, spans, strict=True):
        text, merged = text.as_py() or b"", []
        for start, end in sorted((s["start"], s["end"]) for s in own.as_py() or ()):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        kept = b"".join(text[a:b] for a, b in zip([0, *(m[1] for m in merged)], [*(m[0] for m in merged), len(text)], strict=True))
        rows.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(merged), "kept_sha256": hashlib.sha256(kept).hexdigest(),
                     "spans": [{"start": a, "end": b} for a, b in merged]})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()),
                                     ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What every text of `documents` loses when repeated strings go, and the digest of what stays."""
    texts = with_text_key(read_table(spark, tables, "documents"))
    spans = stored(repeated_spans(texts).groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")
    removed = F.arrow_udf(remove_spans, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,spans:array<struct<start:bigint,end:bigint>>>")
    rows = texts.join(spans, TEXT_KEY, "left").select("doc_id", removed(F.col("text").cast("binary"), "spans").alias("found"))
    return rows.select("doc_id", "found.*")
