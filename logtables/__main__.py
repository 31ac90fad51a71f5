"""Run one report or job over a folder of tables and save its result.

    python -m logtables <name> <data_dir> <output> [--format parquet|csv|json] [--checkpoint-dir DIR]

``<name>`` is any function of ``logtables.plans.folder_jobs`` that takes (spark, data_dir), such as
``service_metrics`` or ``run_backfill``; ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from logtables.plans import folder_jobs

_HELPERS = {"table_path", "log_store", "metric_rows", "log_messages", "log_documents", "topic_stream"}


def runnable() -> dict[str, object]:
    """The reports and jobs that take (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(folder_jobs, inspect.isfunction):
        if fn.__module__ != folder_jobs.__name__ or name.startswith("_") or name in _HELPERS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logtables", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job tables")
    parser.add_argument("--list", action="store_true", help="print the runnable names")
    args = parser.parse_args(argv)
    jobs = runnable()
    if args.list or not args.name:
        print("\n".join(sorted(jobs)))
        return 0
    if args.name not in jobs or not args.data_dir or not args.output:
        parser.error("give a runnable name, a data folder and an output path (see --list)")
    builder = SparkSession.builder.appName(f"logtables-{args.name}").config("spark.sql.session.timeZone", "UTC")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = jobs[args.name](spark, args.data_dir)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
