"""Command line: run a job or print a query over a data directory.

    python -m civicpay clean --data /data/extracts
    python -m civicpay query avg_salary_by_department --data /data/extracts --show 50
    python -m civicpay stream-history --landing /data/landing/nyc_payroll --checkpoint /chk/history

The Spark session comes from the submitting environment (master, memory, warehouse, checkpoint
folder); `civicpay.session` fills in recommended settings the environment leaves unset.
"""

from __future__ import annotations

import argparse
import sys

from civicpay.plans import (
    cleaning,
    cohorts,
    comparisons,
    corrections,
    dashboard,
    estimates,
    harmonize,
    jobs,
    postings,
    profiling,
    titles,
    trends,
    workforce,
)
from civicpay.session import build_session
from civicpay.streaming import payroll as payroll_streams
from civicpay.streaming import postings as postings_streams
from civicpay.sources.catalog import DEFAULT_DATABASE, Publisher

JOBS = {
    "ingest": jobs.ingest_raw_extracts,
    "clean-csv": jobs.clean_city_csv_files,
    "clean": jobs.clean_all_sources,
    "compare": jobs.compare_cities,
    "profile": profiling.profile_sources,
    "dashboard": jobs.refresh_dashboard,
    "corrections": corrections.take_in_correction_files,
    "reload-year": jobs.reload_published_year,
    "merge-postings": postings.merge_postings,
    "quarantine": jobs.quarantine_bad_payroll_rows,
}

# Each takes (publisher, landed stream, checkpoint folder) and returns the table it keeps.
STREAMS = {
    "stream-history": payroll_streams.stream_history,
    "stream-budget": payroll_streams.stream_budget,
    "stream-headcount": payroll_streams.stream_headcount,
    "stream-postings": postings_streams.stream_latest,
}

QUERY_MODULES = (cleaning, cohorts, comparisons, dashboard, estimates, harmonize, postings, profiling, titles, trends, workforce)


def find_query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicpay", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in JOBS:
        p = sub.add_parser(name, help=f"run the {name} job")
        held = "the cities' files as CSV" if name == "clean-csv" else "the raw tables as Parquet"
        p.add_argument("--data", required=True, help=f"folder holding {held}")
        if name == "reload-year":
            p.add_argument("--year", default=cleaning.NYC_YEAR, help="fiscal year to reload")
        p.add_argument("--root", help="folder for published tables and copies (default: under the warehouse)")
        p.add_argument("--database", default=DEFAULT_DATABASE)
    for name in STREAMS:
        p = sub.add_parser(name, help=f"process every extract landed so far ({name})")
        p.add_argument("--landing", required=True, help="folder where extract files land as Parquet")
        p.add_argument("--checkpoint", required=True, help="the stream's checkpoint folder (shared storage)")
        p.add_argument("--files-per-batch", type=int, help="files in a micro-batch (default: as many as make up 1 GiB)")
        p.add_argument("--root", help="folder for published tables (default: under the warehouse)")
        p.add_argument("--database", default=DEFAULT_DATABASE)
    q = sub.add_parser("query", help="print a query's result")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of rows")
    args = parser.parse_args(argv)

    spark = build_session(f"civicpay-{args.command}")
    if args.command == "query":
        df = find_query(args.name)(spark, args.data)
        if args.explain:
            df.explain("formatted")
        else:
            df.show(args.show, truncate=False)
        return 0
    publisher = Publisher.for_session(spark, args.root, args.database)
    if args.command in STREAMS:
        schema = spark.read.parquet(args.landing).schema
        landed = payroll_streams.read_landings(spark, args.landing, schema, args.files_per_batch)
        STREAMS[args.command](publisher, landed, args.checkpoint).show(20, truncate=False)
        return 0
    options = {"year": args.year} if args.command == "reload-year" else {}
    result = JOBS[args.command](spark, args.data, publisher, **options)
    result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
