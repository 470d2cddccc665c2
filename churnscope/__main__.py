"""Command line: list the jobs, or run one over a folder of tables.

    python -m churnscope list
    python -m churnscope run report_churn_by_segment_contract /data/retention --show 20
    python -m churnscope run train_churn_models /data/retention --master local[8]

A job is any public function of the plan modules whose first two
parameters are the session and the table folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["warehouse", "profiles", "models", "exports", "forecast", "maintenance", "refresh", "streams", "approximate"]


def jobs() -> dict[str, object]:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"churnscope.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "location"]:
                found[attr] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and print its result")
    run.add_argument("job")
    run.add_argument("location", help="folder holding <table>.parquet files")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: the cluster's")
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see: python -m churnscope list", file=sys.stderr)
        return 2
    from churnscope.session import build_session

    spark = build_session(f"churnscope-{args.job}", master=args.master)
    result = registry[args.job](spark, args.location)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.count()
    return 0


if __name__ == "__main__":
    sys.exit(main())
