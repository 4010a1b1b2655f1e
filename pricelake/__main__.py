"""Run one job from the command line.

    python -m pricelake JOB DATA_DIR [--output PATH] [--show N]

JOB is a function of ``pricelake.plans.jobs`` (for example ``full_refresh``,
``mart_coin_summary`` or ``stream_daily_returns``). The result is written as
Parquet to PATH (replacing it) or, without ``--output``, its first rows are
printed. Submit with ``spark-submit -m pricelake`` or run under any session
configuration; the job uses the active session.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pricelake.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m pricelake", description="Run one pricelake job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding the raw tables as Parquet")
    parser.add_argument("--output", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pricelake-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
