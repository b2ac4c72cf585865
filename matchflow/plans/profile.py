"""Profiling the structure of landed documents."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.deploy import ensure_on_executors
from matchflow.functions.json_shape import field_types, parse_object


def _shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        fields, types = [], []
        for text in files["content"]:
            document = parse_object(text)
            if document is None:
                continue
            for field, kind in field_types(document):
                fields.append(field)
                types.append(kind)
        yield pd.DataFrame({"field": fields, "json_type": types})


def json_schema_profile(files: DataFrame) -> DataFrame:
    """Every field path and JSON type seen in the files, with the number of files using it.

    Each file is walked once on an executor, emitting each (field, type) it holds once; the
    counts are then a plain group-by with map-side partial counts. `files` must hold one row per
    file (such as the current landed files).
    """
    ensure_on_executors(files.sparkSession)
    return (
        files.select("content")
        .mapInPandas(_shapes, "field STRING, json_type STRING")
        .groupBy("field", "json_type")
        .agg(F.count(F.lit(1)).alias("files"))
    )
