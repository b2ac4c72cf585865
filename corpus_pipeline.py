"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before kept, and the folder of input
tables. Its result is written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.checkpoints import work_path
from matchflow.llm import decontamination, near_duplicates, packing, personal_data, quality
from matchflow.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def personal_data_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences, each with the texts packed into it."""
    return packing.sequences(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("personal data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over `documents`; the result of the last one."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
