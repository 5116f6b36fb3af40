"""Command line: run a publishing job against a folder of input tables.

    python -m sluice clean-orders      --tables DIR --out DIR [--drop-type TYPE] [--keep-iso-return] [--upper-codes]
    python -m sluice clean-orders-incremental --tables DIR --out DIR
    python -m sluice user-exports      --tables DIR --out DIR [--as-of ISO-INSTANT]
    python -m sluice bank-report       --tables DIR --out DIR [--as-of ISO-INSTANT] [--page-size N] [--source-order]
    python -m sluice user-profiles     --tables DIR --out DIR
    python -m sluice refresh           --tables DIR --out DIR [--as-of ISO-INSTANT]
    python -m sluice packed-feed       --source DIR --out DIR [--continuous]
    python -m sluice fetch             --tables DIR --out DIR

The Spark session comes from the environment (``spark-submit`` or ``pyspark``);
``spark.checkpoint.dir`` should name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("clean-orders", "clean-orders-incremental", "user-exports", "user-profiles", "bank-report", "refresh", "fetch"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
        p.add_argument("--out", required=True, help="output folder")
        if name in ("user-exports", "bank-report", "refresh"):
            p.add_argument("--as-of", default=None, help="stamp instant, e.g. 2021-03-11T03:14:39Z (default: now)")
        if name == "bank-report":
            p.add_argument("--page-size", type=int, default=50)
            p.add_argument("--source-order", action="store_true", help="keep the pages' own row order")
        if name == "clean-orders":
            p.add_argument("--drop-type", action="append", default=[], help="remove lines with this raw ticket type")
            p.add_argument("--keep-iso-return", action="store_true", help="read ISO return dates too")
            p.add_argument("--upper-codes", action="store_true", help="upper-case the code columns")
    feed = sub.add_parser("packed-feed")
    feed.add_argument("--source", required=True, help="folder the packed order files arrive in")
    feed.add_argument("--out", required=True, help="output folder (data and checkpoint)")
    feed.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sluice-{args.job}").getOrCreate()
    if args.job == "clean-orders":
        from sluice.plans.orders import clean_orders, publish_clean_orders
        from sluice.tables import read_table

        cleaned = clean_orders(
            read_table(spark, args.tables, "order_lines"),
            drop_ticket_types=tuple(args.drop_type),
            keep_iso_return=args.keep_iso_return,
            upper_codes=args.upper_codes,
        )
        publish_clean_orders(cleaned, os.path.join(args.out, "orders"))
    elif args.job == "clean-orders-incremental":
        from sluice.streaming.incremental import run_incremental
        from sluice.tables import read_table

        run_incremental(read_table(spark, args.tables, "order_lines"), args.out)
    elif args.job == "user-exports":
        from sluice.plans.users import run_user_exports

        run_user_exports(spark, args.tables, args.out, args.as_of)
    elif args.job == "bank-report":
        from sluice.plans.banks import run_bank_report

        run_bank_report(spark, args.tables, args.out, args.as_of, args.page_size, sort=not args.source_order)
    elif args.job == "user-profiles":
        from sluice.plans.profiles import run_user_profiles

        run_user_profiles(spark, args.tables, args.out)
    elif args.job == "refresh":
        from sluice.plans.refresh import refresh_reports
        from sluice.tables import read_table

        refresh_reports(read_table(spark, args.tables, "fetch_targets"), args.out, as_of=args.as_of)
    elif args.job == "fetch":
        from sluice.plans.fetches import fetch_urls_job
        from sluice.sources.fetch import land_fetches

        land_fetches(fetch_urls_job(spark, args.tables), os.path.join(args.out, "fetched"))
    elif args.job == "packed-feed":
        from sluice.streaming.packed_feed import feed_stream, start_clean_feed

        query = start_clean_feed(
            feed_stream(spark, args.source),
            os.path.join(args.out, "orders"),
            os.path.join(args.out, "_checkpoint"),
            available_now=not args.continuous,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
