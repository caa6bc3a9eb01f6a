"""Command line: run a job over a folder of source tables, or publish one feed run.

    python -m feedwright list
    python -m feedwright run <job> <source_dir> [--show N] [--out PATH]
    python -m feedwright feed transactions <source_dir> <shared_root> --start T --end T --run-ts T
    python -m feedwright feed service      <source_dir> <shared_root> --start T --end T
    python -m feedwright feed loyalty      <source_dir> <shared_root> --batch-ts T
    python -m feedwright feed pets         <source_dir> <shared_root> --batch-ts T
    python -m feedwright nightly <database> <shared_root> --first D --last D
    python -m feedwright missed-loyalty <source_dir> <shared_root> --first D --last D

``nightly`` runs all feeds for each night from tables of the catalog. ``missed-loyalty``
loads nights that the loyalty target missed without undoing newer rows.

Times are UTC, 'yyyy-MM-dd HH:mm:ss'. A feed run keeps its target under
``<shared_root>/targets`` and writes its export under ``<shared_root>/exports``,
so consecutive nightly runs with the same shared root upsert into one target.
"""

from __future__ import annotations

import argparse
import logging
import sys


def _feed(args) -> int:
    from pyspark.sql import SparkSession

    from feedwright.plans import loyalty, pets, service, transactions
    from feedwright.sources.tables import Sources

    spark = SparkSession.builder.appName(f"feedwright {args.feed} feed").getOrCreate()
    sources = Sources(spark, args.source_dir)
    if args.feed == "transactions":
        paths = transactions.TransactionPaths(args.shared_root)
        result = transactions.run_transaction_details(spark, sources, paths, args.start, args.end, args.run_ts or args.end)
    elif args.feed == "service":
        result = service.run_service_booking(spark, sources, service.ServicePaths(args.shared_root), args.start, args.end)
    elif args.feed == "loyalty":
        result = loyalty.run_loyalty_summary(spark, sources, loyalty.LoyaltyPaths(args.shared_root), args.batch_ts)
    else:
        result = pets.run_pet_profile(spark, sources, pets.PetPaths(args.shared_root), args.batch_ts)
    print(f"{result.rows} rows published; target version {result.target_version}; export {result.export_path}")
    return 0


def _nights(args) -> int:
    from pyspark.sql import SparkSession

    from feedwright.plans import loyalty, nightly
    from feedwright.sources.tables import CatalogSources, Sources

    spark = SparkSession.builder.appName(f"feedwright {args.cmd}").getOrCreate()
    if args.cmd == "nightly":
        report = nightly.run_nights(spark, lambda: CatalogSources(spark, args.source), args.shared_root, args.first, args.last)
        for row in report:
            print(*row)
        return int(any(row[2] == "failed" for row in report))
    result = loyalty.load_missed_nights(spark, Sources(spark, args.source), loyalty.LoyaltyPaths(args.shared_root), args.first, args.last)
    print(f"{len(result.applied)} nights loaded" + ("" if result.first_failed is None else f"; night {result.first_failed + 1} conflicts with the target"))
    return int(result.first_failed is not None)


def main(argv: list[str] | None = None) -> int:
    """Parses the command line and runs the chosen command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="feedwright")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the result as Parquet to this folder")
    feed = sub.add_parser("feed")
    feed.add_argument("feed", choices=["transactions", "service", "loyalty", "pets"])
    feed.add_argument("source_dir")
    feed.add_argument("shared_root")
    feed.add_argument("--start")
    feed.add_argument("--end")
    feed.add_argument("--run-ts")
    feed.add_argument("--batch-ts")
    for name, source in (("nightly", "catalog database; '' for temporary views"), ("missed-loyalty", "folder of source tables")):
        nights = sub.add_parser(name)
        nights.add_argument("source", help=source)
        nights.add_argument("shared_root")
        nights.add_argument("--first", required=True, help="first night, yyyy-MM-dd")
        nights.add_argument("--last", required=True, help="last night, yyyy-MM-dd")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")

    if args.cmd == "feed":
        return _feed(args)
    if args.cmd in ("nightly", "missed-loyalty"):
        return _nights(args)

    from feedwright.catalog import JOBS

    if args.cmd == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"feedwright {args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.source_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
