"""Command line: run one query, the daily refresh, or one step of it, as a Spark application.

    python -m clinicflow list
    spark-submit --py-files clinicflow.zip clinicflow/__main__.py query billing_analysis_report \
        --root s3a://bucket/raw --out s3a://bucket/out/billing_analysis_report
    python -m clinicflow query patient_appointment_summary --root s3a://bucket/raw --out s3a://bucket/out/pas
    python -m clinicflow query total_billed --root /data/raw --out /data/out/total_billed --format csv
    python -m clinicflow refresh --root /data/raw --snapshot /data/snapshot --database healthcare --reports /data/reports
    python -m clinicflow extract --root /data/raw --snapshot /data/snapshot
    python -m clinicflow warehouse --snapshot /data/snapshot --database healthcare
    python -m clinicflow reports --database healthcare --reports /data/reports

`--root` holds the eight source tables as `<table>.parquet` (or folders with `--suffix ""`). The
session's `spark.checkpoint.dir` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clinicflow.plans import jobs
from clinicflow.plans import queries as runs
from clinicflow.session import build_session
from clinicflow.sources.sinks import csv_sink, snapshot_sink
from clinicflow.sources.tables import read_sources


def query_names() -> list[str]:
    """The runnable queries: public functions of (spark, root) in `clinicflow.plans.queries`."""
    return sorted(
        name
        for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if fn.__module__ == runs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def describe(name: str) -> str:
    """First docstring line of the function that implements query `name`."""
    from clinicflow.operators import (
        analytics,
        anonymity,
        approx,
        billing,
        curated,
        models,
        network,
        pairs,
        patients,
        patterns,
        planning,
        prescribing,
        quality,
        reports,
        visits,
    )
    from clinicflow.streaming import deadlines
    from clinicflow.streaming import jobs as streams

    for module in (curated, analytics, reports, quality, billing, visits, patients, approx, pairs, network,
                   models, prescribing, patterns, planning, anonymity, streams, deadlines, jobs, runs):
        fn = getattr(module, name, None)
        if callable(fn) and fn.__doc__:
            return " ".join(fn.__doc__.strip().split("\n\n")[0].split())
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinicflow", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="print the runnable query names")
    q = commands.add_parser("query", help="run one query and write its result")
    q.add_argument("name", choices=query_names())
    q.add_argument("--root", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    r = commands.add_parser("refresh", help="snapshot, warehouse and report export in one run")
    r.add_argument("--root", required=True)
    r.add_argument("--suffix", default=".parquet")
    r.add_argument("--snapshot", required=True)
    r.add_argument("--database", required=True)
    r.add_argument("--reports", required=True)
    r.add_argument("--database-location")
    e = commands.add_parser("extract", help="the refresh's first step alone: copy the source tables into a snapshot")
    e.add_argument("--root", required=True)
    e.add_argument("--suffix", default=".parquet")
    e.add_argument("--snapshot", required=True)
    w = commands.add_parser("warehouse", help="the second step alone: curated tables from the snapshot")
    w.add_argument("--snapshot", required=True)
    w.add_argument("--database", required=True)
    w.add_argument("--database-location")
    x = commands.add_parser("reports", help="the third step alone: CSV reports from the curated tables")
    x.add_argument("--database", required=True)
    x.add_argument("--reports", required=True)
    for sub in (q, r, e, w, x):
        sub.add_argument("--checkpoint-dir", help="shared folder for staged outputs, when the cluster names none")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in query_names():
            print(f"{name}\t{describe(name)}")
        return 0
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(app_name=f"clinicflow-{args.command}", **extra)
    if args.command == "query":
        result = getattr(runs, args.name)(spark, args.root)
        if args.format == "csv":
            written = csv_sink(result, args.out, args.name, skip_empty=False)
        else:
            written = snapshot_sink(result, args.out, args.name, skip_empty=False)
        print(f"{written.dataset}\t{written.status}\t{written.rows}")
    else:
        if args.command == "refresh":
            sources = read_sources(spark, args.root, args.suffix)
            manifest = jobs.full_refresh(sources, args.snapshot, args.database, args.reports, args.database_location)
        elif args.command == "extract":
            manifest = jobs.extract_snapshot(read_sources(spark, args.root, args.suffix), args.snapshot, skip_empty=False)
        elif args.command == "warehouse":
            manifest = jobs.build_warehouse(spark, args.snapshot, args.database, args.database_location)
        else:
            manifest = jobs.export_warehouse_reports(spark, args.database, args.reports, skip_empty=False)
        for row in manifest.collect():
            print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
