"""Run one job over a dataset folder and write its result.

    spark-submit -m postpulse post_report /data/posts_dataset /data/out/report
    python -m postpulse post_report_lines /data/posts_dataset /data/out/lines --format lines

Output formats: parquet (default), csv, json, or lines for one-column text
jobs. The output folder must not exist.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import jobs
from .sources.sinks import write_lines, write_table


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="postpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("dataset", help="folder holding the input tables")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "lines"])
    parser.add_argument("--single-file", action="store_true", help="write one part file")
    parser.add_argument("--run-folder", help="where a stream job keeps its progress; name it again to go on from there")
    args = parser.parse_args(argv)
    options = {"run_folder": args.run_folder} if args.run_folder else {}
    if options and "run_folder" not in inspect.signature(catalog[args.job]).parameters:
        parser.error(f"{args.job} is not a stream job and keeps no progress")

    spark = SparkSession.builder.appName(f"postpulse-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.dataset, **options)
    if args.format == "lines":
        write_lines(result, args.output, single_file=args.single_file or args.job == "post_report_lines")
    else:
        write_table(result, args.output, fmt=args.format, single_file=args.single_file)


if __name__ == "__main__":
    main()
