"""Command line: run the daily refresh or write one job's result.

    python -m stormfare refresh --data-dir DIR --root OUT --date 2026-03-14
    python -m stormfare run surge_by_hour_of_day --data-dir DIR --out OUT
"""

from __future__ import annotations

import argparse
import sys
import warnings

from stormfare.plans import jobs, reports, streams
from stormfare.session import build_session

MODULES = (reports, jobs, streams)


def _job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stormfare")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="drain both topics, replace one silver date, rebuild marts, run checks")
    refresh.add_argument("--data-dir", required=True, help="folder holding trip_messages and weather_messages")
    refresh.add_argument("--root", required=True, help="storage root for bronze, silver and gold tables")
    refresh.add_argument("--date", required=True, help="pickup date to rebuild, yyyy-MM-dd")
    refresh.add_argument("--at", default=None, help="drain instant (default: now)")
    run = sub.add_parser("run", help="run one job over a data folder and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True)
    run.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        from stormfare.plans.inputs import trip_topic, weather_topic

        result = jobs.daily_refresh(
            spark,
            trip_topic(spark, args.data_dir),
            weather_topic(spark, args.data_dir),
            args.root,
            args.date,
            args.at,
            raise_on_failure=False,
        )
        result.report.show(truncate=False)
        return 0 if result.passed else 1
    with warnings.catch_warnings(record=True) as given:
        warnings.simplefilter("always")
        _job(args.job)(spark, args.data_dir).write.mode("overwrite").parquet(args.out)
    for warning in given:
        print(warning.message, file=sys.stderr)
    return int(any(issubclass(w.category, jobs.FailedRun) for w in given))


if __name__ == "__main__":
    sys.exit(main())
