"""Run a named job and write its result as Parquet.

    python -m indexlens list
    python -m indexlens run annualised_volatility /data/index /data/out/volatility

On a cluster, submit the module with ``spark-submit``; the session it creates
keeps the submitted settings and adds the defaults the jobs rely on.
"""

from __future__ import annotations

import argparse
import sys

from indexlens.plans import analysis, history_reports, loads, quality_checks, refresh, risk_reports, snapshots
from indexlens.session import build_session, remove_work_dirs

_MODULES = (analysis, quality_checks, loads, snapshots, refresh, risk_reports, history_reports)


def jobs() -> dict:
    """Every job function ``<name>_job`` of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job"):
                found[attr[:-4]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m indexlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding the raw tables")
    run.add_argument("output", help="Parquet folder for the result (must not exist)")
    run.add_argument("--keep-tables", action="store_true",
                     help="keep the tables that the job stored under spark.checkpoint.dir")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(args.master, app_name=f"indexlens-{args.job}")
    registry[args.job](spark, args.tables_dir).write.mode("error").parquet(args.output)
    if not args.keep_tables:
        remove_work_dirs(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
