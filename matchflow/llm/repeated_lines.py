"""Removing lines that many documents share, such as menus and notices.

What is known of the lines lies in sorted runs, one for each batch of documents, in levels: once a level has
`RUNS_PER_LEVEL` runs, they are merged into one run of the next. Runs are tables bucketed and sorted by line, so a new
batch is compared with them by merge joins that don't move them. A line that the runs already know to be common
adds nothing more to them.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.checkpoints import work_path
from matchflow.llm.columns import free_name, ready_for_texts, stored
from matchflow.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SHORTEST_LINE = 20
FEWEST_DOCUMENTS = 3
BATCHES = 8
RUNS_PER_LEVEL = 4
#: A line with a greater share of a batch's lines than this is joined apart. A batch has at most 1,000 of them.
HOT_SHARE = 0.001
NO_DOCUMENT = -(1 << 63)
RUN_SCHEMA = "key binary, docs bigint, last bigint"


class LineRuns:
    """Sorted runs of lines: key, docs (documents of the run with this line) and last (the greatest of their numbers)."""

    def __init__(self, spark: SparkSession, fewest: int = FEWEST_DOCUMENTS):
        self.spark, self.fewest = spark, fewest
        self.levels: list[list[str]] = [[]]
        self.folder = work_path(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        run.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key").option(
            "path", f"{self.folder}/{name}").saveAsTable(name)
        return name

    def _merged(self, names: list[str]) -> DataFrame:
        # The files are read without their buckets: Spark 4.1 takes a union of bucketed tables for bucketed, but deals
        # its rows otherwise, so that groups come apart.
        runs = self.spark.read.schema(RUN_SCHEMA).parquet(*[f"{self.folder}/{name}" for name in names])
        return runs.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def add(self, batch: DataFrame) -> None:
        """Add the lines of new documents (key, docs, last), less those already common in a run by later documents."""
        for name in [name for level in self.levels for name in level]:
            known = self.spark.table(name).where(F.col("docs") >= self.fewest).select("key", F.col("last").alias("known_last"))
            batch = batch.join(known, (batch["key"] == known["key"]) & (batch["last"] <= known["known_last"]), "left_anti")
        self.levels[0].append(self._write(batch))
        for at, names in enumerate(self.levels):
            if len(names) < RUNS_PER_LEVEL:
                break
            if at + 1 == len(self.levels):
                self.levels.append([])
            self.levels[at + 1].append(self._write(self._merged(names)))
            self._forget(names)
            self.levels[at] = []

    def common(self) -> DataFrame:
        """Every line found in enough documents, stored: key and last, the greatest document that has it."""
        names = [name for level in self.levels for name in level]
        found = stored(self._merged(names).where(F.col("docs") >= self.fewest).select("key", "last"), "common-lines")
        self._forget(names)
        return found

    def _forget(self, names: list[str]) -> None:
        """Take runs that this object made out of the catalog; their files stay in the work folder."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")


def line_keys(text: Column) -> Column:
    """Digests of the different long lines of a text, without white space around them and with A-Z in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    lines = F.transform(F.split(F.translate(text, upper, lower), "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(F.array_distinct(F.filter(lines, lambda line: F.char_length(line) >= SHORTEST_LINE)), lambda line: F.unhex(F.md5(line)))


def common_lines(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Common lines of stored pairs (batch, key, doc), and the few lines hot enough to be joined apart.

    Batches go in from the latest documents to the earliest, so a common line's keeper is known early.
    """
    counts = stored(pairs.groupBy("batch", "key").agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("last")), "line-counts")
    sizes = counts.groupBy("batch").agg(F.sum("docs").alias("size"))
    hot = counts.join(F.broadcast(sizes), "batch").where(F.col("docs") > HOT_SHARE * F.col("size")).select("key").distinct()
    runs = LineRuns(pairs.sparkSession)
    for batch in reversed(range(BATCHES)):
        runs.add(counts.where(F.col("batch") == batch).drop("batch"))
    return runs.common(), stored(hot, "hot-lines")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, keys): the lines that each document loses."""
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_DOCUMENT))
    docs = docs.select(doc.alias("doc"), "text")
    edges = docs.approxQuantile("doc", [k / BATCHES for k in range(1, BATCHES)], 0.01) or [0.0]
    batch = reduce(Column.__add__, [(F.col("doc") > edge).cast("int") for edge in edges])
    pairs = stored(docs.select(batch.alias("batch"), "doc", F.explode(line_keys(F.col("text"))).alias("key")), "line-keys")
    common, hot = common_lines(pairs)
    pairs = pairs.select("key", "doc")
    is_hot = F.broadcast(hot)
    lost = pairs.join(F.broadcast(common.join(is_hot, "key", "left_semi")), "key").unionByName(
        pairs.join(is_hot, "key", "left_anti").join(common.join(is_hot, "key", "left_anti"), "key"))
    return lost.where("doc < last").groupBy("doc").agg(F.collect_set("key").alias("keys"))


@F.pandas_udf(T.StructType().add("text", T.StringType()).add("n_lines", T.LongType()).add("n_dropped", T.LongType()))
def _without_lines(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
    def cleaned(text: str | None, lost: list[bytes] | None) -> tuple[str | None, int, int]:
        if text is None or lost is None:
            return text, (text or "").count("\n") + 1, 0
        lost, lines = set(lost), text.split("\n")
        # Lower-casing bytes changes the letters A-Z alone.
        kept = [line for line in lines if hashlib.md5(line.strip(WHITE_SPACE).encode().lower()).digest() not in lost]
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    return pd.DataFrame([cleaned(*pair) for pair in zip(texts, keys, strict=True)], columns=["text", "n_lines", "n_dropped"])


def without_repeated_lines(docs: DataFrame, report: str | None = None) -> DataFrame:
    """`docs` without the lines of at least `SHORTEST_LINE` code points that `FEWEST_DOCUMENTS` documents share.

    The document with the greatest doc_id keeps such a line, as often as it has it. Case of A-Z and white space around a line
    make no difference. Rows that share a doc_id count as one document, and rows without one as one document before
    all others. A null text stays null. Other columns stay as they are. With `report`, a column of that name is added with
    n_lines (before dropping) and n_dropped; a null text counts as one empty line.
    """
    ready_for_texts(docs.sparkSession)
    lost = repeated_lines(docs)
    doc, keys, result = (free_name(docs, name) for name in ("doc", "lost_lines", "without_lines"))
    joined = docs.withColumn(doc, F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_DOCUMENT))).join(
        lost.select(F.col("doc").alias(doc), F.col("keys").alias(keys)), doc, "left")
    cleaned = joined.withColumn(result, _without_lines("text", keys))
    columns = [F.col(f"{result}.text").alias(name) if name == "text" else F.col(f"`{name}`") for name in docs.columns]
    return cleaned.select(*columns, *([F.struct(f"{result}.n_lines", f"{result}.n_dropped").alias(report)] if report else []))


def line_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines every document loses, and a digest of what it keeps."""
    cleaned = without_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"), "lines")
    return cleaned.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
