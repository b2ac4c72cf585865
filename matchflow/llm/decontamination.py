"""Finding benchmark passages in training texts.

Each task indexes its texts a few megabytes at a time (a shard) with an FM-index over words and
searches it for every window of benchmark words at once. Occurrences become spans to remove.
"""

from __future__ import annotations

import math
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.columns import byte_slices, free_name, ready_for_texts
from matchflow.llm.fm_index import FMIndex
from matchflow.sources.tables import read_table

WINDOW_WORDS = 13
#: A text is contaminated when at least one word in this many lies in a benchmark window.
CONTAMINATED_ONE_IN = 20
#: Benchmark text is searched for in blocks of about this many bytes, which bounds what tasks hold.
BLOCK_BYTES = 8 << 20

FOUND = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOLD = bytes(ord(" ") if not _WORD.match(bytes([b]).lower()) else ord(chr(b).lower()) if b < 128 else b for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_FOLD).split()


class Windows:
    """The distinct windows of some benchmark items as rows of word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        owners: dict[tuple[bytes, ...], set[str | None]] = {}
        for item, text in items:
            words = words_of((text or "").encode())
            for k in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
                owners.setdefault(tuple(words[k : k + WINDOW_WORDS]), set()).add(item)
        self.owners = [{x for x in ids if x is not None} for ids in owners.values()]
        self.numbers = {word: k + 1 for k, word in enumerate(sorted({w for window in owners for w in window}))}
        self.lengths = np.array([len(window) for window in owners], np.int64)
        self.patterns = np.zeros((len(owners), WINDOW_WORDS), np.int64)
        for row, window in enumerate(owners):
            self.patterns[row, : len(window)] = [self.numbers[w] for w in window]

    def occurrences(self, words: list[bytes], text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions where windows start, and which windows; `text_ends` lists where each text
        of `words` ends, since no window crosses that."""
        if not len(self.lengths) or not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        # Other words and text ends part the text into stretches of benchmark words. Stretches shorter
        # than every window hold none, so the index leaves them out.
        cuts = np.unique(np.concatenate([np.flatnonzero(numbers == 0), text_ends - 0.5, [-0.5]]))
        starts, ends = np.ceil(cuts + (cuts % 1 == 0)).astype(np.int64), np.append(np.ceil(cuts[1:]), len(words)).astype(np.int64)
        long = ends - starts >= self.lengths.min()
        starts, sizes = starts[long], (ends - starts)[long]
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Each stretch is followed by one separator.
        offsets = np.cumsum(sizes + 1) - sizes - 1
        at = np.arange(offsets[-1] + sizes[-1] + 1) + np.repeat(starts - offsets, sizes + 1)
        symbols = numbers[np.minimum(at, len(words) - 1)]
        symbols[offsets + sizes] = 0
        index = FMIndex(symbols)
        low, high = index.search(self.patterns, self.lengths)
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return at[index.locate(rows)], np.repeat(np.arange(len(counts)), counts)


def char_spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Code-point ranges from the first to the last word of each run of hit words."""
    edges = np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_FOLD))]
    chars = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    return [{"start": int(chars[words[a][0]]), "end": int(chars[words[b - 1][1]])}
            for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True)]


def search_texts(texts: pa.Array, blocks: list[Broadcast]) -> pa.Array:
    found: list[dict] = []
    for _, part in byte_slices(texts):
        words_by_text = [words_of(text) for text in part]
        ends = np.cumsum([len(words) for words in words_by_text])
        words = [word for of_text in words_by_text for word in of_text]
        cover = np.zeros(len(words) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for block in blocks:
            windows = block.value
            starts, which = windows.occurrences(words, ends)
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + windows.lengths[which], -1)
            owner = np.searchsorted(ends, starts, side="right")
            for text, window in np.unique(np.stack([owner, which], axis=1), axis=0).tolist():
                items.setdefault(text, set()).update(windows.owners[window])
        hit = np.cumsum(cover[:-1]) > 0
        for k, text in enumerate(part):
            own = hit[ends[k] - len(words_by_text[k]) : ends[k]]
            found.append({"n_words": len(own), "n_hit": int(own.sum()),
                          "spans": char_spans(text, own) if own.any() else [], "items": sorted(items.get(k, ()))})
    return pa.array(found, _FOUND)


def benchmark_found(text: Column, benchmark: DataFrame) -> Column:
    """A `FOUND` struct for each text: its words, those inside any benchmark window, the spans to
    remove (code points, end exclusive) and the ids of the benchmark items found, sorted as strings.

    `benchmark` has item_id and text. An item shorter than a window is one window; one without words
    has none. A null id still marks words but isn't listed. Null texts have no words.
    """
    spark = benchmark.sparkSession
    ready_for_texts(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(size / BLOCK_BYTES) or 1
    blocks = []
    for k in range(count):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k)
        blocks.append(spark.sparkContext.broadcast(Windows([(r.item_id, r.text) for r in own.toLocalIterator()])))

    def search(texts: pa.Array) -> pa.Array:
        return search_texts(texts, blocks)

    return F.arrow_udf(search, FOUND)(text)


def is_contaminated(found: str) -> Column:
    return (F.col(f"{found}.n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `documents` whose text isn't contaminated, unchanged."""
    found = free_name(documents, "found")
    rows = documents.withColumn(found, benchmark_found(F.col("text"), benchmark))
    return rows.filter(~is_contaminated(found)).select(*documents.columns)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every text of `documents` repeats `benchmark`, and which items."""
    found = benchmark_found(F.col("text"), read_table(spark, tables, "benchmark"))
    rows = read_table(spark, tables, "documents").select("doc_id", found.alias("found"))
    return rows.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated("found").alias("contaminated"), "found.spans")
