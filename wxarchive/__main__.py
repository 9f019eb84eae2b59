"""Command line: run one job over a folder of input tables and show or save its rows.

    python -m wxarchive list
    python -m wxarchive recommend_destinations /data/inputs --show 20
    python -m wxarchive run_ingest /data/inputs --database weather_archive
    python -m wxarchive snowpack_trend /data/inputs --weather-table /data/weather_by_year --out /data/out/snowpack

Load jobs publish into the session catalog (``--database``, default one named after
the input folder); reports can read a published clustered weather table instead of
parsing the raw observation rows again (``--weather-table``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wxarchive.plans import loading, reports

LOAD_JOBS = (
    "load_countries", "load_states", "load_stations", "load_stations_lenient", "ingest_observations",
    "ingest_observations_strict", "run_ingest", "write_clustered_weather", "document_tables", "tag_tables",
    "data_dictionary", "upsert_observations",
)


def report_jobs() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ == reports.__name__ and not name.startswith("_"):
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wxarchive", description="Run a weather archive job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder of input tables")
    parser.add_argument("--database", help="catalog database for load jobs")
    parser.add_argument("--weather-table", help="published clustered weather folder for reports")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("load jobs:", " ".join(LOAD_JOBS))
        print("reports:", " ".join(report_jobs()))
        return 0
    if not args.folder:
        parser.error("a folder of input tables is needed")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"wxarchive {args.job}").getOrCreate()
    if args.job in LOAD_JOBS:
        from wxarchive.sinks.tables import Warehouse

        wh = Warehouse(spark, database=args.database) if args.database else None
        df = getattr(loading, args.job)(spark, args.folder, wh)
    elif args.job in report_jobs():
        df = getattr(reports, args.job)(spark, args.folder, weather_table=args.weather_table)
    else:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
