"""Run one job from the command line and write its result.

    python -m orchard shop.page_conversion /data/tables /data/out/page_conversion
    spark-submit orchard/__main__.py ads.ad_delivery_report /data/tables /data/out/report --format csv

The session comes from `build_session` (adaptive execution, UTC, RocksDB
state store); `spark.checkpoint.dir` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import importlib

from orchard.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orchard", description="Run one orchard job.")
    parser.add_argument("job", help="module.function under orchard.plans, e.g. shop.page_conversion")
    parser.add_argument("tables", help="folder holding the stored tables")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "tsv", "json", "orc"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"orchard.plans.{module_name}"), func_name)
    spark = build_session(f"orchard-{func_name}", master=args.master)
    from orchard.sources.files import write_files
    write_files(job(spark, args.tables), args.format, args.output, mode="overwrite")


if __name__ == "__main__":
    main()
