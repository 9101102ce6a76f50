"""Run one job from the command line and write its result.

    python -m vigilo <module>.<job> <tables root> <output path> [--format parquet|csv|json] [--param name=value ...]
    python -m vigilo --list

Example: ``python -m vigilo activity.activity_spikes /lake/landing /lake/gold/spikes --param factor=2``.
"""

from __future__ import annotations

import argparse
import importlib
import json

from vigilo.session import build_session
from vigilo.sources.files import write_csv, write_json


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


MODULES = ("activity", "api_calls", "directory", "capacity", "catalog", "governance", "sharing")


def jobs() -> list[str]:
    """Every ``module.job`` taking (spark, root) with defaults for the other parameters."""
    import inspect

    found = []
    for module in MODULES:
        mod = importlib.import_module(f"vigilo.plans.{module}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if fn.__module__ == mod.__name__ and [p.name for p in params[:2]] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                found.append(f"{module}.{name}")
    return found


def main(argv=None) -> None:
    import sys

    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["--list"]:
        print("\n".join(jobs()))
        return
    parser = argparse.ArgumentParser(prog="vigilo")
    parser.add_argument("job", help="module.function under vigilo.plans, for example api_calls.api_call_kpis")
    parser.add_argument("root", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--param", action="append", default=[], help="name=value (JSON values accepted)")
    args = parser.parse_args(argv)
    module, name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"vigilo.plans.{module}"), name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"vigilo {args.job}")
    df = job(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.format == "csv":
        write_csv(df, args.output)
    elif args.format == "json":
        write_json(df, args.output)
    else:
        df.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
