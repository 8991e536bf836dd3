"""Run one job from the command line.

    python -m rentlens list
    python -m rentlens run market.hourly_quartiles s3a://bucket/tables --show 20
    python -m rentlens run training_data.training_set /data/tables --output /data/out/training_set

A job is ``<module>.<function>`` from ``rentlens.plans`` (or ``streams.<function>``
for the streaming jobs); it is called with (spark, data_dir). The result is
shown, or written as Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = {
    "ingest": "rentlens.plans.ingest",
    "market": "rentlens.plans.market",
    "training_data": "rentlens.plans.training_data",
    "models": "rentlens.plans.models",
    "scoring": "rentlens.plans.scoring",
    "monitoring": "rentlens.plans.monitoring",
    "streams": "rentlens.streaming.jobs",
}


def jobs() -> dict[str, object]:
    """Every public function of the job modules that takes (spark, data_dir) and returns a DataFrame."""
    found = {}
    for short, path in MODULES.items():
        module = importlib.import_module(path)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != path:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and signature.return_annotation == "DataFrame":
                found[f"{short}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rentlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rentlens {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
