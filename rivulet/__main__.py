"""Run one job from the command line.

    spark-submit -m rivulet hotel.hotel_top3_prices /data/tables --output /data/out/top3
    python -m rivulet --list

The job is ``<module>.<function>`` of :mod:`rivulet.plans`; its result is
written as Parquet to ``--output`` (a new folder) or shown when no output is
given.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import rivulet.plans as plans
from rivulet.session import build_session


# Functions with the job signature that return a job's input (cleaned or as a
# stream) rather than a result.
INPUT_HELPERS = {"sensors.readings", "sensor_streams.readings_stream", "relay.messages_stream"}


def available_jobs() -> list[str]:
    """``module.function`` names of every job taking ``(spark, data_dir)``."""
    names = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"rivulet.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            qualified = f"{info.name}.{name}"
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"] and qualified not in INPUT_HELPERS:
                names.append(qualified)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet", description="Run a rivulet job over a folder of input tables.")
    parser.add_argument("job", nargs="?", help="module.function, e.g. hotel.hotel_top3_prices")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="new folder for the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available_jobs()))
        return 0
    if args.job not in available_jobs():
        parser.error(f"unknown job {args.job}; see --list")
    module_name, fn_name = args.job.split(".", 1)
    job = getattr(importlib.import_module(f"rivulet.plans.{module_name}"), fn_name)
    spark = build_session(app_name=f"rivulet {args.job}")
    result = job(spark, args.data_dir)
    if hasattr(result, "frame"):
        print(result.report)
        result = result.frame
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
