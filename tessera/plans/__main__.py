"""Run one job over a folder of tables and write its result as Parquet.

    python -m tessera.plans <job> <folder of tables> <output folder>

``<job>`` is a module and function of ``tessera.plans``, such as
``cards.sliding_count`` or ``providers.provider_referrals``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera.plans", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function in tessera.plans, e.g. cards.sliding_count")
    parser.add_argument("folder", help="folder holding one Parquet file per input table")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tessera.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    job(spark, args.folder).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
