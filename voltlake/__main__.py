"""Command line: run the pipeline or one job over a folder of raw feeds.

    python -m voltlake run  --raw /data/raw --out /data/warehouse
    python -m voltlake job  city_daily_demand --raw /data/raw --out /data/marts/city_daily_demand
    python -m voltlake list
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs, pipeline
from .session import build_session


def _job_table() -> dict:
    table = {}
    for module in (jobs, pipeline):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                table[name] = fn
    return table


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="voltlake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run every pipeline stage, stopping at the first failure")
    run.add_argument("--raw", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--master", default=None)
    one = sub.add_parser("job", help="run one job and write its result as Parquet")
    one.add_argument("name")
    one.add_argument("--raw", required=True)
    one.add_argument("--out", required=True)
    one.add_argument("--master", default=None)
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)
    table = _job_table()
    if args.command == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(master=args.master) if args.master else build_session()
    if args.command == "run":
        statuses = pipeline.Pipeline(spark, args.raw, args.out).run()
        statuses.show(truncate=False)
        return 0 if statuses.where("status = 'failed'").count() == 0 else 1
    table[args.name](spark, args.raw).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
