"""Run one job from the command line and write its result.

    python -m quarry <module>.<job> --root <raw tables folder> --out <folder> [--format parquet|csv|json]
    python -m quarry list

``<module>.<job>`` names a ``<job>_job`` function in ``quarry.plans.<module>``,
for example ``sales.monthly_revenue`` or ``weather.ingest_weather_observations``.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import quarry.plans
from quarry.session import build_session


def job_names() -> list[str]:
    names = []
    for mod in pkgutil.iter_modules(quarry.plans.__path__):
        module = importlib.import_module(f"quarry.plans.{mod.name}")
        names += [f"{mod.name}.{n[:-4]}" for n in dir(module) if n.endswith("_job") and callable(getattr(module, n))]
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<job>, or 'list'")
    parser.add_argument("--root", help="folder holding <table>.parquet raw tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return
    if not (args.root and args.out):
        parser.error("--root and --out are required")
    module_name, job = args.job.split(".", 1)
    fn = getattr(importlib.import_module(f"quarry.plans.{module_name}"), f"{job}_job")
    spark = build_session(args.master) if args.master else build_session()
    writer = fn(spark, args.root).write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
