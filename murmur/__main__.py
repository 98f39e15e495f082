"""Run one job and display its result.

    python -m murmur <job> <table-folder> [--rows N]

``job`` is any job of ``murmur.plans`` (for example ``historical_rollup`` or
``live_comparison``). The newest or first ``N`` rows (default 50) are shown
untruncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from murmur.plans import collect, history, live, models, statuses

MODULES = (history, statuses, models, live, collect)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m murmur", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"murmur-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.root)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
