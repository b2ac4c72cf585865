"""Command line: run one report over a tables folder and write it as Parquet, or run a load.

    python -m matchflow report batter_totals <tables> <output>
    python -m matchflow load landing_to_table <tables> <target> <rejects>

Under spark-submit the session comes from the submit settings; run directly, a local session is
started. Reports write in create mode, so an existing output folder is never replaced.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from matchflow import jobs
from matchflow.plans import loads
from matchflow.session import tuned
from matchflow.sources.tables import read_table

LOADS = {
    "landing_to_table": lambda spark, tables, target, rejects: loads.landing_to_table(
        spark, read_table(spark, tables, "match_files"), target, rejects
    ),
    "reload_replace": lambda spark, tables, target, rejects: loads.reload_replace(
        spark, read_table(spark, tables, "match_files"), target, rejects
    ),
    "incremental_load": lambda spark, tables, target, rejects: loads.incremental_load(
        spark, read_table(spark, tables, "match_files"), read_table(spark, tables, "load_log"), target, rejects
    ),
    "archive_to_table": lambda spark, tables, target, rejects: loads.archive_to_table(
        spark, read_table(spark, tables, "archives"), target, rejects
    ),
    "upsert_revised_matches": lambda spark, tables, target, rejects: loads.upsert_revised_matches(
        spark, read_table(spark, tables, "match_files"), target, rejects
    ),
}


def report_names() -> list[str]:
    """Public functions of `matchflow.jobs` that take (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="matchflow", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="run a report and write it as Parquet")
    report.add_argument("name", choices=report_names())
    report.add_argument("tables")
    report.add_argument("output")
    load = commands.add_parser("load", help="run a load job into a target table")
    load.add_argument("name", choices=sorted(LOADS))
    load.add_argument("tables")
    load.add_argument("target")
    load.add_argument("rejects")
    args = parser.parse_args(argv)

    spark = tuned(SparkSession.builder.appName(f"matchflow-{args.name}")).getOrCreate()
    if args.command == "report":
        getattr(jobs, args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.output)
    else:
        load_id = LOADS[args.name](spark, args.tables, args.target, args.rejects)
        if load_id:
            print(f"load {load_id} committed to {args.target}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
