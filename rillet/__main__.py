"""Run a job from the command line and save its result.

    python -m rillet JOB TABLES_FOLDER OUTPUT [--cutoff YYYY-MM-DD] [--format parquet]
    python -m rillet --list

TABLES_FOLDER holds the recorded tables (order_topic.parquet, ...). The
result is written to OUTPUT (Parquet by default); `--format show` prints
the first rows instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rillet.plans import batch, pipelines, recovery, tables
from rillet.session import get_session

# Building blocks that take (spark, folder) but are not jobs of their own.
_HELPERS = {"table", "start_day", "recorded_stream", "order_messages", "word_messages", "accepted_orders", "accepted_lines"}

JOBS = {
    name: fn
    for module in (batch, tables, pipelines, recovery)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__
    and not name.startswith("_")
    and name not in _HELPERS
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
}


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="rillet", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", nargs="?")
    ap.add_argument("tables", nargs="?")
    ap.add_argument("output", nargs="?")
    ap.add_argument("--cutoff")
    ap.add_argument("--format", default="parquet")
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    fn = JOBS[args.job]
    kwargs = {}
    if args.cutoff and "cutoff" in inspect.signature(fn).parameters:
        kwargs["cutoff"] = args.cutoff
    spark = get_session()
    df = fn(spark, args.tables, **kwargs)
    if args.format == "show":
        df.show(20, truncate=False)
    else:
        df.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
