"""Grouping spelling variants: words that differ by one edit, each led to its most usual form.

Letters are reduced to a few symbols, so that the one-edit neighbourhood of a word stays small. Two words
one edit apart have reduced words at most one edit apart, so they meet in a join of reduced
neighbourhoods with the reduced vocabulary. The original words then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.columns import ready_for_texts, stored
from matchflow.sources.tables import read_table

WORD = "[A-Za-zÀ-ÿ]+"
SHORTEST_WORD = 6
FEWEST_USES = 5
#: A form must be used so many times as often as its variant.
TIMES_MORE_USUAL = 5
#: One in so many words of a document is taken with one letter left out.
SLIP_EVERY = 199
SYMBOLS = 8
#: Reduced words are compared by the value of a polynomial with this base, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
CELLS_AT_ONCE = 1 << 18


def _lower_a_to_z(word: Column) -> Column:
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word of the texts is used: (word, n), both letters A-Z and a-z as a-z.

    One in `SLIP_EVERY` words, chosen by a checksum of document and word, loses one letter: slips that a
    clean corpus lacks. A missing doc_id counts as empty text in that checksum, a missing text has no words.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"),
                       F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    runs = runs.where(F.char_length("run") >= SHORTEST_WORD).select("doc", _lower_a_to_z(F.col("run")).alias("run"))
    checksum = F.crc32(F.concat("doc", F.lit(":"), "run").cast("binary"))
    at = F.pmod(checksum, F.char_length("run")).cast("int")
    slipped = F.concat(F.substr("run", F.lit(1), at), F.substr("run", at + 2))
    words = runs.select(F.when(checksum % SLIP_EVERY == 0, slipped).otherwise(F.col("run")).alias("word"))
    return words.where(F.char_length("word") >= SHORTEST_WORD).groupBy("word").agg(F.count("*").alias("n"))


def _symbols(words: list[str], length: int) -> np.ndarray:
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), length)
    return (codes % SYMBOLS + 1).astype(np.uint64)


def reduced_keys(words: list[str], length: int) -> np.ndarray:
    """The key of each word's reduced word; all words have the same length."""
    return (_symbols(words, length) * _powers(length)).sum(axis=1, dtype=np.uint64)


def _powers(length: int) -> np.ndarray:
    steps = np.full(length, BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def neighbour_keys(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all one-edit neighbours of the reduced words, and the word that each key belongs to.

    Every edit is made from one of its two ends: the longer word deletes (which is the shorter one's insertion),
    and a symbol is replaced by greater ones only. So two reduced words one edit apart meet exactly once.
    """
    symbols, powers = _symbols(words, length), _powers(length)
    terms = symbols * powers
    whole = terms.sum(axis=1, dtype=np.uint64)[:, None]
    found = [(whole + (np.uint64(new) - symbols) * powers, symbols < new) for new in range(2, SYMBOLS + 1)]
    if length > 1:
        before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
        shifted = symbols[:, 1:] * powers[:-1]
        after = np.zeros_like(symbols)
        after[:, :-1] = np.cumsum(shifted[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        # Deleting any symbol of a run of equal ones gives the same word: only its last one counts.
        last = np.ones(symbols.shape, bool)
        last[:, :-1] = symbols[:, :-1] != symbols[:, 1:]
        found.append((before + after, last))
    rows = np.arange(len(words))[:, None]
    return (np.concatenate([keys[use] for keys, use in found]),
            np.concatenate([np.broadcast_to(rows, use.shape)[use] for _, use in found]))


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of words of equal length, few enough at a time for their neighbours to fit in memory."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        step = max(1, CELLS_AT_ONCE // int(length))
        for start in range(0, len(same), step):
            yield int(length), same[start : start + step]


def _keys(batches: Iterator[pa.RecordBatch], neighbours: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, ids = batch.column("word").to_pylist(), batch.column("id").to_numpy()
        for length, at in _by_length(words):
            same = [words[k] for k in at]
            keys, owner = neighbour_keys(same, length) if neighbours else (reduced_keys(same, length), np.arange(len(same)))
            yield pa.record_batch({"key": keys.view(np.int64), "id": ids[at[owner]]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of words one inserted, deleted or replaced code point apart, once: (word, n, other, other_n).

    `vocabulary` has each `word` once, not empty, with its count `n`.
    """
    ready_for_texts(vocabulary.sparkSession)
    words = stored(vocabulary.select("word", "n").withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    own = words.mapInArrow(lambda batches: _keys(batches, False), "key bigint, id bigint")
    around = words.mapInArrow(lambda batches: _keys(batches, True), "key bigint, id bigint")
    other = own.select("key", F.col("id").alias("other_id"))
    pairs = around.join(other, "key").unionByName(own.join(other, "key").where("id < other_id")).where("id != other_id")
    others = words.select(F.col("id").alias("other_id"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    full = pairs.select("id", "other_id").join(words, "id").join(others, "other_id")
    return full.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")


def roots(links: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that starts at each word of `links` (word, form) ends.

    Each round doubles the steps taken. A form is used several times as often as its variant, so chains are short.
    """
    reached = stored(links.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if further.where("moved").isEmpty():
            return further.select("word", "root")
        reached = further.select("word", "root")


def spelling_forms(vocabulary: DataFrame) -> DataFrame:
    """Each word's usual form, if it has one, and the root that its chain of forms leads to.

    A word's form is the most used of the words one edit away (of equally used ones, the first by code point), if that
    is used at least `TIMES_MORE_USUAL` times as often. Columns: word, form, root, n, n_near, form_n. Words
    without a form have null there and are their own root. An empty vocabulary gives no rows.
    """
    words = stored(vocabulary.select("word", "n"), "words")
    pairs = near_words(words)
    sides = pairs.select(F.explode(F.array(
        F.struct("word", "n", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("s")).select("s.*")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = sides.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= TIMES_MORE_USUAL * F.col("n")
    formed = stored(near.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                                F.when(usual, -F.col("best.less")).alias("form_n")), "near")
    ends = roots(formed.where("form is not null"))
    return words.join(formed, "word", "left").join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Usual forms of the words of all documents that have enough letters and uses."""
    counts = word_counts(read_table(spark, tables, "documents"))
    return spelling_forms(counts.where(F.col("n") >= FEWEST_USES))
