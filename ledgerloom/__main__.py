"""Command line: list the reports or run one and write its result.

    python -m ledgerloom list
    python -m ledgerloom run <report> <base_dir> <out_path> [--mode overwrite|append]
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["balances", "staking", "assets", "usage", "holdings", "ledger", "graph",
                "streams", "lake",
                "dashboard"]
HELPERS = {"upsert_table", "keyed_table", "bronze", "graph_stream", "dump_table", "refresh",
           "payment_pairs"}


def reports() -> dict:
    """Plan functions of the form f(spark, base) by name."""
    found = {}
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"ledgerloom.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == mod.__name__ and not name.startswith("_")
                    and name not in HELPERS and params[:2] == ["spark", "base"]):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="ledgerloom")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("report")
    run.add_argument("base_dir")
    run.add_argument("out_path")
    run.add_argument("--mode", default="overwrite", choices=["overwrite", "append"])
    args = parser.parse_args()
    table = reports()
    if args.cmd == "list":
        for name, fn in sorted(table.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    from ledgerloom.session import build_session
    from ledgerloom.sinks.tables import write_table
    spark = build_session(f"ledgerloom-{args.report}")
    write_table(table[args.report](spark, args.base_dir), args.out_path, args.mode)
    spark.stop()


if __name__ == "__main__":
    main()
