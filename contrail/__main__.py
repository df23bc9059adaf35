"""Run one job from the command line and write its result.

    python -m contrail <job> <source_dir> <output_path> [--format parquet|csv|json]
    python -m contrail --list

The session comes from spark-submit or the environment; spark.checkpoint.dir must
name a folder every executor can reach when jobs build a warehouse.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from contrail.plans import jobs
from contrail.session import build_session


def available() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if callable(fn) and not name.startswith("_") and not name.endswith("_warehouse")
            and getattr(fn, "__module__", "") == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.job:
        print("\n".join(sorted(names)))
        return 0
    if args.job not in names or not args.source_dir or not args.output:
        parser.error("give a job name from --list, the source folder and an output path")
    spark = build_session(f"contrail-{args.job}")
    result = names[args.job](spark, args.source_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
