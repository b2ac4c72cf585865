"""The command line runs a report and a load in the current session."""

from __future__ import annotations

import os

from matchflow.__main__ import main, report_names
from matchflow.operators import sinks


def test_report_and_load(spark, sf_small, scratch):
    assert "ball_by_ball" in report_names() and "batter_totals" in report_names()
    out = os.path.join(scratch, "batter_totals")
    assert main(["report", "batter_totals", sf_small, out]) == 0
    assert spark.read.parquet(out).count() > 0
    target = os.path.join(scratch, "balls")
    assert main(["load", "landing_to_table", sf_small, target, target + "-rejects"]) == 0
    assert sinks.read_table(spark, target).count() > 0
