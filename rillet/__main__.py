"""Run a job from the command line.

    python -m rillet list
    python -m rillet <job> <tables_dir> [--show N] [--out PATH]

``<tables_dir>`` holds one ``<table>.parquet`` per input table.  With
``--out`` the result is written as Parquet; otherwise the first rows are
printed.
"""

from __future__ import annotations

import argparse
import inspect

from rillet.plans import (
    app_events, delivery, early_warning, envelopes, forecast, log_search, logs, names, numbers, protocol, research, site_alerts, text,
    timed_lines, unfinished, vitals,
)
from rillet.session import local_session

MODULES = [
    vitals, forecast, early_warning, research, envelopes, app_events, logs, log_search, timed_lines, protocol, numbers, text, names,
    site_alerts, delivery, unfinished,
]


def jobs() -> dict:
    """Every job function of the plan modules: public functions taking
    ``(spark, tables)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rillet")
    parser.add_argument("job")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available or not args.tables:
        parser.error("unknown job or missing tables folder; try: python -m rillet list")
    spark = local_session()
    df = available[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
