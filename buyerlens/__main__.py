"""Command-line entry for ``spark-submit``: the daily jobs as programs.

    spark-submit --py-files buyerlens.zip buyerlens/__main__.py process-data \\
        --reviews PATH --purchases PATH --database analytics --run-id 2024-01-01
    spark-submit --py-files buyerlens.zip buyerlens/__main__.py refresh \\
        --reviews PATH --purchases PATH --root s3a://bucket/analytics \\
        --database analytics --run-date 2024-01-01

Inputs are Parquet datasets unless ``--format csv`` is given.  The session is
stopped when the job ends, whether it succeeded or failed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from buyerlens.plans import jobs
from buyerlens.session import Workspace


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="buyerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("process-data", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--reviews", required=True, help="review input (folder or file)")
        p.add_argument("--purchases", required=True, help="purchase input (folder or file)")
        p.add_argument("--database", required=True, help="catalog database for the tables")
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        p.add_argument("--root", default=None, help="folder for table files and dated copies")
    sub.choices["process-data"].add_argument("--run-id", required=True)
    sub.choices["refresh"].add_argument("--run-date", required=True)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"buyerlens-{args.command}").getOrCreate()
    try:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {args.database}")
        if args.command == "process-data":
            reviews = jobs.read_input(spark, args.reviews, args.format, "movie_review_raw")
            purchases = jobs.read_input(spark, args.purchases, args.format, "user_purchase")
            jobs.process_data_job(spark, reviews, purchases, args.database, args.run_id, args.root).show()
        else:
            root = args.root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + f"/{args.database}_files"
            inputs = jobs.RefreshInputs(reviews=args.reviews, purchases=args.purchases, fmt=args.format)
            jobs.full_refresh(spark, inputs, Workspace(root=root, database=args.database), args.run_date).show()
        return 0
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
