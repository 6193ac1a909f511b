"""Command line: build the warehouse or run one report.

    python -m clinistar land --source DIR --raw RAW
    python -m clinistar ingest --root ROOT
    python -m clinistar refresh --root ROOT --out OUT [--database NAME]
    python -m clinistar build --raw RAW --out OUT [--database NAME]
    python -m clinistar report NAME --source DIR --out OUT [--format parquet]
    python -m clinistar list

``land`` writes the Parquet source tables in DIR to RAW as CSV extracts. ``ingest``
loads the files that arrived under ROOT/raw since its last run. ``refresh`` rebuilds the
star over everything ingested and switches the catalog to it. ``build`` reads the six landed CSV extracts under RAW and publishes the star
under OUT with catalog entries. ``report`` runs one job of ``clinistar.jobs``
over the Parquet source tables in DIR and writes its result to OUT.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clinistar import jobs
from clinistar.plans import warehouse
from clinistar.session import build_session
from clinistar.sinks.files import write_table
from clinistar.sinks.landing import land_tables
from clinistar.sources.tables import read_sources
from clinistar.streaming import refresh


def _reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinistar")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="raw CSV extracts to the published, catalogued star")
    build.add_argument("--raw", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--database", default=jobs.WAREHOUSE_DATABASE)
    report = sub.add_parser("report", help="run one report over Parquet source tables")
    report.add_argument("name")
    report.add_argument("--source", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    land = sub.add_parser("land", help="Parquet source tables to raw CSV extracts")
    land.add_argument("--source", required=True)
    land.add_argument("--raw", required=True)
    ingest = sub.add_parser("ingest", help="load raw files that have arrived since the last run")
    ingest.add_argument("--root", required=True)
    update = sub.add_parser("refresh", help="rebuild the star over all ingested rows and switch the catalog to it")
    update.add_argument("--root", required=True)
    update.add_argument("--out", required=True)
    update.add_argument("--database", default=jobs.WAREHOUSE_DATABASE)
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_reports().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session()
    if args.command == "build":
        counts = warehouse.run_star_etl(spark, args.raw, args.out, args.database)
        counts.show(30, truncate=False)
    elif args.command == "land":
        status = land_tables(read_sources(spark, args.source), args.raw).collect()
        for row in status:
            print(row.table_name, row.status, row.row_count if row.error is None else row.error)
        return int(any(row.status != "ok" for row in status))
    elif args.command == "ingest":
        refresh.ingest_pass(spark, args.root)
    elif args.command == "refresh":
        refresh.refresh_catalog(spark, args.root, args.out, args.database).show(30, truncate=False)
    else:
        reports = _reports()
        if args.name not in reports:
            parser.error(f"unknown report {args.name!r}; see 'list'")
        write_table(reports[args.name](spark, args.source), args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
