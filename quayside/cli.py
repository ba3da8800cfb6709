"""Command line: run one warehouse job over a delivery folder.

    python -m quayside list
    python -m quayside run NAME FOLDER [--set PARAMETER=VALUE ...] [--warehouse DIR] [--master URL] [--show N] [--out DIR]
    python -m quayside stored {inspect,check,rebuild-daily-revenue} --warehouse DIR [--master URL] [--show N]

`run` prints the first rows of the job's result (--show) or writes the whole result as
Parquet (--out). Jobs that write tables use --warehouse, else the session's
spark.quayside.warehouse.dir, else a folder inside spark.checkpoint.dir. --set gives a job one of
its parameters, such as the seed of generated tables or the name of a stream to resume. `stored`
needs no extracts, only the folder of a warehouse.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quayside import apps
from quayside.plans import jobs as stored_jobs
from quayside.plans.warehouse import Warehouse


def jobs() -> dict:
    """Every public function of apps that takes (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(apps, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != apps.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def parameters(job, settings: list[str]) -> dict:
    """The values of PARAMETER=VALUE settings, typed as the job declares them."""
    declared = list(inspect.signature(job).parameters.values())[2:]
    kinds = {p.name: str(p.annotation).split(" |")[0] for p in declared}
    out = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in kinds:
            raise ValueError(f"{job.__name__} has no parameter {name!r}, only {sorted(kinds)}")
        out[name] = value.lower() == "true" if kinds[name] == "bool" else {"int": int, "float": float}.get(kinds[name], str)(value)
    return out


def _stored(spark, command: str, root: str) -> dict:
    """Results of a command over a stored warehouse, by title."""
    if command == "inspect":
        return stored_jobs.inspect_stored_warehouse(spark, root)
    if command == "check":
        return {"checks": stored_jobs.check_stored_warehouse(spark, root)}
    return {"rpt_daily_revenue": stored_jobs.rebuild_daily_revenue(Warehouse(spark, root))}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quayside")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name")
    run.add_argument("folder")
    run.add_argument("--warehouse")
    run.add_argument("--master")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    run.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    stored = sub.add_parser("stored", help="look into, check or update a stored warehouse")
    stored.add_argument("name", choices=["inspect", "check", "rebuild-daily-revenue"])
    stored.add_argument("--warehouse", required=True)
    stored.add_argument("--master")
    stored.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    from quayside.session import build_session

    if args.command == "stored":
        spark = build_session(master=args.master, conf={"spark.quayside.warehouse.dir": args.warehouse})
        for title, result in _stored(spark, args.name, args.warehouse).items():
            print(title)
            result.show(args.show, truncate=False)
        return 0
    if args.name not in registry:
        print(f"unknown job {args.name!r}; see `python -m quayside list`", file=sys.stderr)
        return 2
    try:
        given = parameters(registry[args.name], args.set)
    except ValueError as wrong:
        print(wrong, file=sys.stderr)
        return 2

    conf = {"spark.quayside.warehouse.dir": args.warehouse} if args.warehouse else {}
    spark = build_session(master=args.master, conf=conf)
    result = registry[args.name](spark, args.folder, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
