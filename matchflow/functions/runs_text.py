"""Reading per-ball runs stored as text such as '{extras=0, total=4, batter=4}'.

Values are found by label, never by position, so any key order reads correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_LABELS = ["extras", "total", "batter"]


def labelled_int(text: Column, label: str) -> Column:
    """The integer after '<label>=' in a '{k=v, ...}' text; NULL if the label is missing or its
    value (surrounding spaces ignored) is not an integer."""
    raw = F.regexp_extract(text, rf"(?:^|[{{,])\s*{label}\s*=([^,}}]*)", 1)
    value = F.trim(raw)
    found = text.rlike(rf"(?:^|[{{,])\s*{label}\s*=")
    return F.when(found & value.rlike(r"^-?[0-9]+$"), value.try_cast("int"))


def parse_runs_text(text: Column) -> list[Column]:
    """extras, total and batter columns read from runs text by label."""
    return [labelled_int(text, label).alias(label) for label in RUN_LABELS]
