"""Quality rules whose thresholds follow the corpus.

Every text is measured once. Mergeable KLL sketches then summarise each measure per language and
source, and a text is rejected when a measure lies far outside what is usual for its own language
and source. The fewer texts a group has, the more the merged sketch of its language counts, and for
languages with few texts that of the whole corpus.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.columns import free_name, ready_for_texts, stored
from matchflow.sources.tables import read_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A group with so many texts is judged by its own sketch alone; with fewer, the next wider one counts for the rest.
OWN_TEXTS = 200
#: A measure is unusual beyond the median plus this many times the distance between median and quartile.
SPREADS = 8.0
#: The shares judged, and the least distance between median and quartile that they are taken to have: where
#: all texts of a group are alike, a little more is no sign of junk.
JUDGED = {"symbol_share": 0.002, "duplicate_line_share": 0.02}
SKETCHED = (*JUDGED, "mark_share")

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_marks bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint"
_FIELDS = [part.split()[0] for part in MEASURES.split(", ")]

_WORD_CHAR = np.ones(256, np.uint8)
_WORD_CHAR[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = 0
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[list(b"#*$%&|<>")] = 1
_MARK = np.zeros(256, np.uint8)
_MARK[list(string.punctuation.encode())] = 1


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words inside windows of `width` words that occur at least twice in the text."""
    n = len(words)
    if n <= width:
        return 0
    windows = np.zeros(n - width + 1, np.uint64)
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n - width + 1 + k]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    return int(np.minimum(np.diff(starts, append=n), width).sum())


def measure_texts(texts: pa.Array) -> pa.Array:
    rows = np.zeros((len(texts), len(_FIELDS)), np.int64)
    for row, raw in enumerate(texts.cast(pa.binary())):
        text = raw.as_py()
        if not text:
            continue
        data = np.frombuffer(text, np.uint8)
        words = text.split()
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        rows[row] = (
            len(words), np.count_nonzero(_WORD_CHAR[data]), np.count_nonzero(_SYMBOL[data]), np.count_nonzero(_MARK[data]),
            len(lines), len(lines) - len(set(lines)), repeated_words(words),
        )
    return pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(len(_FIELDS))], _FIELDS)


def measured(text: Column) -> Column:
    """A struct of `MEASURES` for each text; all zero for a null or empty one.

    Declared nondeterministic, so that Spark doesn't measure again in every filter on the result.
    """
    return F.arrow_udf(measure_texts, f"struct<{MEASURES.replace(' bigint', ':bigint')}>").asNondeterministic()(text)


def _shares(at: str) -> dict[str, Column]:
    part = lambda top, whole: F.coalesce(F.try_divide(F.col(f"{at}.{top}"), F.col(f"{at}.{whole}")), F.lit(0.0))
    return {
        "symbol_share": part("n_symbols", "word_chars"),
        "duplicate_line_share": part("n_dup_lines", "n_lines"),
        "mark_share": part("n_marks", "word_chars"),
    }


def base_failed(at: str) -> Column:
    """Too short, or too much of it repeats: these rules hold whatever the corpus looks like."""
    return (F.col(f"{at}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{at}.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"{at}.n_words"))


def quartiles(sketch: str) -> Column:
    """What a sketch says: its number of texts, the median, and how far the quartiles lie below and above it.
    Null for an empty sketch."""
    size = F.kll_sketch_get_n_double(sketch)
    low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.5, 0.75))
    return F.when(size > 0, F.struct(
        size.cast("double").alias("n"), middle.alias("middle"), (middle - low).alias("below"), (high - middle).alias("above")))


def blended(own: Column, wider: Column) -> Column:
    """The quartiles `own`, completed by `wider` as far as they rest on fewer than `OWN_TEXTS` texts."""
    weight = F.least(own["n"] / OWN_TEXTS, F.lit(1.0))
    part = lambda name: (weight * own[name] + (1 - weight) * wider[name]).alias(name)
    return F.when(own.isNull(), wider).otherwise(F.struct(own["n"].alias("n"), *[part(name) for name in ("middle", "below", "above")]))


def thresholds(measures: DataFrame) -> DataFrame:
    """One row per language and source of `measures` (lang, source, m): the highest usual value of
    each share in `JUDGED`. Only texts that pass the base rules shape the sketches.

    Most texts have no symbols at all, so their spread is taken from all punctuation: symbols may take as
    much room as punctuation usually varies by. Repeated lines are compared among the texts that have any.

    Junk lies above the median and so can move only the upper quartile, once it passes a quarter of a
    group. The upper quartile therefore counts only as far from the median as in the whole language and corpus.
    """
    shares = _shares("m")
    shares["duplicate_line_share"] = F.nullif(shares["duplicate_line_share"], F.lit(0.0))
    sound = measures.filter(~base_failed("m")).select("lang", "source", *[shares[n].alias(n) for n in SKETCHED])
    by_source = stored(sound.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(n).alias(n) for n in SKETCHED]), "quality-sketches")
    merged = [F.kll_merge_agg_double(n).alias(n) for n in SKETCHED]
    corpus = by_source.agg(*merged).select(*[quartiles(n).alias(n) for n in SKETCHED]).first()
    language = by_source.groupBy("lang").agg(*merged).select(
        F.col("lang").alias("of_lang"), F.struct(*[quartiles(n).alias(n) for n in SKETCHED]).alias("language"))
    joined = by_source.select("lang", "source", *[quartiles(n).alias(n) for n in SKETCHED]).join(
        language, F.col("lang").eqNullSafe(F.col("of_lang")), "left")

    def usual(name: str) -> tuple[Column, Column]:
        """The median, and the distance from it to a quartile."""
        found = corpus[name] or dict.fromkeys(("n", "middle", "below", "above"))
        whole = F.struct(*[F.lit(found[part]).cast("double").alias(part) for part in ("n", "middle", "below", "above")])
        of_language = blended(F.col(f"language.{name}"), whole)
        own = blended(F.col(name), of_language)
        return own["middle"], F.greatest(F.least(own["above"], of_language["above"], whole["above"]), own["below"])

    spread_of = {"symbol_share": "mark_share", "duplicate_line_share": "duplicate_line_share"}
    return joined.select("lang", "source", *[
        (usual(n)[0] + SPREADS * F.greatest(usual(spread_of[n])[1], F.lit(least))).alias(n) for n, least in JUDGED.items()])


def with_verdict(rows: DataFrame, measures: str, limits: DataFrame, verdict: str) -> DataFrame:
    """`rows` (with lang, source and a struct column `measures`) plus a boolean column `verdict`.

    `limits` has one row per language and source. Spark broadcasts it only while it is small and
    else splits skewed partitions of the join, so one source may hold a third of all rows.
    """
    name = free_name(rows, "limits")
    limits = limits.select(F.struct(*limits.columns).alias(name))
    joined = rows.join(limits, rows["lang"].eqNullSafe(limits[f"{name}.lang"])
                       & rows["source"].eqNullSafe(limits[f"{name}.source"]), "left")
    usual = ~base_failed(measures)
    for share in JUDGED:
        usual = usual & F.coalesce(_shares(measures)[share] <= F.col(f"{name}.{share}"), F.lit(True))
    return joined.withColumn(verdict, usual).drop(name)


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of `documents` (text, lang, source and any other columns) that pass, unchanged.

    Null and empty texts fail. Null languages and sources form groups of their own. Repeated rows
    are judged alike.
    """
    ready_for_texts(documents.sparkSession)
    limits = stored(thresholds(stored(
        documents.select("lang", "source", measured(F.col("text")).alias("m")), "quality-measures")), "quality-limits")
    measures = free_name(documents, "measures")
    rows = documents.withColumn(measures, measured(F.col("text")))
    verdict = free_name(rows, "kept")
    return with_verdict(rows, measures, limits, verdict).filter(F.col(verdict)).select(*documents.columns)


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every text of `documents`, with the measures behind it."""
    ready_for_texts(spark)
    measures = stored(read_table(spark, tables, "documents").select(
        "doc_id", "lang", "source", measured(F.col("text")).alias("m")), "quality-measures")
    verdicts = with_verdict(measures, "m", stored(thresholds(measures), "quality-limits"), "kept")
    return verdicts.select(
        "doc_id", *[F.col(f"m.{n}").alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed("m").alias("base_failed"), "kept", *[c.alias(n) for n, c in _shares("m").items()])
