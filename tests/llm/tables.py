"""Writing small tables for tests in the layout that the jobs read."""

from __future__ import annotations

from pyspark.sql import SparkSession

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_documents(spark: SparkSession, folder: str, texts: dict[int, str | None], lang: str = "en",
                    source: str = "web") -> str:
    rows = [(doc_id, text, lang, source, len(text or "")) for doc_id, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    return folder
