"""Run one job and write its result as Parquet.

    python -m pixelmill scenes.dedup_images --tables /data/tables --out /data/out/survivors \\
        --checkpoint-dir hdfs:///shared/checkpoints --param seed=7

JOB is ``module.function`` from ``pixelmill.plans`` or ``pixelmill.streaming``. Parameters are
``name=value`` pairs; values are read as JSON when they parse (numbers, true/false, lists), else
kept as text.
"""

from __future__ import annotations

import argparse
import importlib
import json

from .session import build_session

JOB_PACKAGES = ("pixelmill.plans", "pixelmill.streaming")


def find_job(name: str):
    module_name, _, function = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"job {name!r} must be written as module.function")
    for package in JOB_PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        job = getattr(module, function, None)
        if callable(job) and not function.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"parameter {pair!r} must be name=value")
        try:
            params[key] = json.loads(value)
        except json.JSONDecodeError:
            params[key] = value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pixelmill", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True,
                        help="where to write the result as Parquet; must not exist yet")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if unset")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = job(spark, args.tables, **parse_params(args.param))
    result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
