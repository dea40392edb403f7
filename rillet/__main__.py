"""Run one job and write its result as Parquet.

    python -m rillet orders.order_window_stats <base_dir> <output_dir> [--master local[8]]

The job is ``rillet.plans.<module>.<function>``; it reads the input tables
under ``<base_dir>``.  Under spark-submit the session comes from the cluster.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rillet", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under rillet.plans, e.g. orders.order_window_stats")
    parser.add_argument("base_dir", help="folder holding the input tables")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"rillet.plans.{module_name}"), func_name)

    from pyspark.sql import SparkSession

    from rillet.session import DEFAULT_CONF, build_session

    if args.master:
        spark = build_session(args.master, app_name=f"rillet {args.job}")
    else:
        builder = SparkSession.builder.appName(f"rillet {args.job}")
        for key, value in DEFAULT_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    job(spark, args.base_dir).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
