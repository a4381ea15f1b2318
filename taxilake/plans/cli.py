"""Command line for the load jobs, for ``spark-submit`` or ``python -m``.

Examples::

    spark-submit --py-files taxilake.zip taxilake/plans/cli.py month --tables /lake/tables \\
        --output /lake/out --feed yellow-trip-data --year 2024 --month 01 --table trip_stage
    python -m taxilake.plans.cli backfill --tables /lake/tables --output /lake/out
    python -m taxilake.plans.cli month --files /lake --zones /lake/taxi_zones.csv ...
    python -m taxilake.plans.cli ingest --tables /lake/tables --output /lake/out \\
        --notices /lake/notices --checkpoint /lake/checkpoints/ingest

``--tables`` names a folder of keyed feed tables; ``--files`` a lake root of
raw files (``raw/<feed>/year=YYYY/month=MM/``). The run id defaults to a new
UUID and the run time to now (UTC).
"""

from __future__ import annotations

import argparse
import json
import sys
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from taxilake.plans.monthly import backfill, lake_for, lake_for_files, run_month
from taxilake.session import apply_job_settings


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="taxilake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("month", "backfill", "ingest"):
        p = sub.add_parser(name)
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--tables", help="folder of keyed feed tables and taxi_zones")
        src.add_argument("--files", help="lake root holding raw/<feed>/year=YYYY/month=MM/")
        p.add_argument("--zones", help="zone lookup path (required with --files)")
        p.add_argument("--output", required=True, help="root for stage, results and log")
        p.add_argument("--table", help="catalog name for the stage table")
        p.add_argument("--run-id", default=None)
        p.add_argument("--run-time", default=None)
        if name == "month":
            p.add_argument("--feed", required=True)
            p.add_argument("--year", required=True)
            p.add_argument("--month", required=True)
        if name == "ingest":
            p.add_argument("--notices", required=True, help="folder where notice files land")
            p.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
    return parser


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = apply_job_settings(SparkSession.builder.appName(f"taxilake-{args.command}").getOrCreate())
    if args.files:
        if not args.zones:
            raise SystemExit("--zones is required with --files")
        lake = lake_for_files(args.files, args.zones, args.output, args.table)
    else:
        lake = lake_for(args.tables, args.output, args.table)
    run_id = args.run_id or uuid.uuid4().hex
    run_time = args.run_time or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    if args.command == "month":
        run = run_month(spark, lake, args.feed, args.year, args.month, run_id, run_time)
        report = {"months": run.months, "written": run.written, "status": run.status,
                  "counts": run.counts}
    elif args.command == "backfill":
        run = backfill(spark, lake, run_id, run_time)
        report = {"months": run.months, "written": run.written, "status": run.status,
                  "counts": run.counts}
    else:
        from taxilake.sources.arrivals import read_arrivals_stream
        from taxilake.streaming.ingest import start_ingest

        notices = read_arrivals_stream(spark, args.notices)
        start_ingest(spark, notices, lake, args.checkpoint, f"{args.output}/skipped-notices",
                     run_id, run_time).awaitTermination()
        report = {"stage": lake.stage}
    print(json.dumps(report, default=str))
    return report


if __name__ == "__main__":
    main(sys.argv[1:])
