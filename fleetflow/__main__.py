"""Command line: run one job on a data folder and print or save its result.

    python -m fleetflow list
    python -m fleetflow run cdc_sync_report /data/fleet [--master local[8]] [--show 20]
    python -m fleetflow run slowlog_digest /data/fleet --save /warehouse/digest
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from fleetflow.plans import PLAN_MODULES, find_job
from fleetflow.session import build_session


def _jobs() -> list[str]:
    names = []
    for module_name in PLAN_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module_name and params == ["spark", "data_dir"] and fn.__doc__:
                names.append(name)
    return sorted(names)


def main() -> None:
    parser = argparse.ArgumentParser(prog="fleetflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--save", help="write the result as Parquet to this folder")
    args = parser.parse_args()
    if args.command == "list":
        print("\n".join(_jobs()))
        return
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
