"""Landings watched until a deadline: files that no load took in time, and matches that no revision reopened.

Both jobs wait until their streams have passed a deadline before they report, and then forget it, so their state covers
only what is still open. Rows may come up to `lateness` out of order. What is due when the input ends is reported once a
last row with a much later time has landed (see `closing_time`).
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from matchflow.deploy import ensure_on_executors
from matchflow.session import SETTINGS
from matchflow.sources.landing import candidate_files
from matchflow.streaming.landing_stream import compact_state, run_to_end

LATENESS = datetime.timedelta(days=60)
LOAD_WITHIN = datetime.timedelta(hours=168)
SETTLE_AFTER = datetime.timedelta(hours=720)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

MISSED_SCHEMA = "path STRING, landed_at TIMESTAMP, size BIGINT"
SETTLED_SCHEMA = "match_id STRING, landed_at TIMESTAMP, settled_at TIMESTAMP, versions BIGINT"


def _interval(length: datetime.timedelta) -> str:
    return f"{int(length.total_seconds())} seconds"


def closing_time(last: datetime.datetime, lateness: datetime.timedelta = LATENESS) -> datetime.datetime:
    """The time of a last row that lets everything due by `last` be reported."""
    return last + lateness + datetime.timedelta(seconds=1)


def missed_loads(
    landings: DataFrame, loads: DataFrame, sink: str, checkpoint: str,
    within: datetime.timedelta = LOAD_WITHIN, lateness: datetime.timedelta = LATENESS,
) -> StreamingQuery:
    """Write each landing (path, landed_at, size) that no load of its path took within the time `within`.

    Copies of a landing are one landing. A load takes a landing from the moment it landed up to the deadline, both included.
    """
    landed = candidate_files(landings.withWatermark("landed_at", _interval(lateness))).dropDuplicates(["path", "landed_at"])
    taken = loads.withWatermark("loaded_at", _interval(lateness)).select(F.col("path").alias("taken_path"), "loaded_at")
    in_time = F.expr(f"path = taken_path and loaded_at >= landed_at and loaded_at <= landed_at + interval {_interval(within)}")
    missed = landed.select("path", "landed_at", "size").join(taken, in_time, "left_outer").where("taken_path is null").select("path", "landed_at", "size")
    with compact_state(landings.sparkSession):
        return run_to_end(missed.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


class Settling(StatefulProcessor):
    """Keeps the open landings of one match, in microseconds, and reports those that stayed the latest long enough."""

    def __init__(self, settle_after: datetime.timedelta):
        self.wait = settle_after // datetime.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # `closed` landings are no longer in `open`; the last of them was at `until`.
        self.state = handle.getValueState("landings", "open array<bigint>, closed bigint, until bigint")

    def _read(self) -> tuple[list[int], int, int]:
        found = self.state.get()
        return ([], 0, -(1 << 62)) if found is None else (list(found[0]), found[1], found[2])

    def _deadline(self, landed: int) -> int:
        """The first millisecond after the waiting time."""
        return (landed + self.wait) // 1000 + 1

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        still_open, closed, until = self._read()
        new = {row.landed for row in rows if row.landed > until} - set(still_open)
        for landed in new:
            self.handle.registerTimer(self._deadline(landed))
        self.state.update((sorted({*still_open, *new}), closed, until))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        still_open, closed, until = self._read()
        settled = []
        while still_open and self._deadline(still_open[0]) <= expiredTimerInfo.getExpiryTimeInMs():
            until, *still_open = still_open
            closed += 1
            if not still_open or still_open[0] - until > self.wait:
                settled.append(Row(match_id=key[0], landed=until, versions=closed))
        self.state.update((still_open, closed, until))
        return iter(settled)

    def close(self) -> None:
        pass


def settled_matches(
    landings: DataFrame, sink: str, checkpoint: str,
    settle_after: datetime.timedelta = SETTLE_AFTER, lateness: datetime.timedelta = LATENESS,
) -> StreamingQuery:
    """Write each landing that no other landing of its match followed within the time `settle_after`.

    Columns: match_id, landed_at, settled_at, and versions, the match's landings up to this one. A later revision opens a match
    again, which can then settle once more.
    """
    spark = landings.sparkSession
    ensure_on_executors(spark)
    landed = candidate_files(landings.withWatermark("landed_at", _interval(lateness))).select(
        "match_id", "landed_at", F.unix_micros("landed_at").alias("landed"))
    settled = landed.groupBy("match_id").transformWithState(
        Settling(settle_after), "match_id string, landed bigint, versions bigint", outputMode="append", timeMode="eventTime")
    report = settled.select(
        "match_id", F.timestamp_micros("landed").alias("landed_at"),
        F.timestamp_micros(F.col("landed") + settle_after // datetime.timedelta(microseconds=1)).alias("settled_at"), "versions")
    # Timers need this state store. The stream keeps the setting it starts with; the session gets its own back.
    earlier = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, SETTINGS[STATE_STORE])
    try:
        with compact_state(spark):
            return run_to_end(report.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    finally:
        spark.conf.set(STATE_STORE, earlier)
