"""Command line: list the jobs, or run one and show or write its result.

    python -m deliverylens list
    python -m deliverylens run yearly_performance --data /data/marketplace --show 20
    python -m deliverylens run seller_scorecard --data /data/marketplace --out /out/scorecard
    python -m deliverylens import-csv --out /data/marketplace \
        --table shop_orders=/exports/orders.csv --table order_items=/exports/items.csv ...
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from deliverylens import jobs


def job_table() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def session(args: argparse.Namespace) -> SparkSession:
    builder = (
        SparkSession.builder.appName(f"deliverylens-{args.job}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if args.master:
        builder = builder.master(args.master)
    if args.shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="deliverylens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the raw tables as Parquet")
    run.add_argument("--out", help="write the result to this new folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master")
    run.add_argument("--shuffle-partitions", type=int)
    run.add_argument("--checkpoint-dir", help="shared folder for written layers, if the cluster names none")
    run.add_argument("--size-to-input", action="store_true",
                     help="size shuffle and scan partitions to the raw tables' total bytes")
    imp = sub.add_parser("import-csv", help="convert raw CSV exports into the Parquet tables the jobs read")
    imp.add_argument("--table", action="append", required=True, metavar="NAME=CSV_PATH")
    imp.add_argument("--out", required=True)
    imp.add_argument("--master")
    current = sub.add_parser("current-export", help="print the folder of the latest BI export")
    current.add_argument("job", choices=["orders_master", "aggregated_summary"])
    current.add_argument("--table", help="also let this table of the catalog show it")
    current.add_argument("--master")
    current.add_argument("--checkpoint-dir", help="shared folder for written layers, if the cluster names none")
    args = parser.parse_args(argv)

    table = job_table()
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.command == "import-csv":
        from deliverylens.sources.csv_files import import_raw_exports
        from deliverylens.sources.raw import RAW_SCHEMAS

        exports = dict(item.split("=", 1) for item in args.table)
        unknown = set(exports) - set(RAW_SCHEMAS)
        if unknown:
            parser.error(f"unknown tables {sorted(unknown)}; expected some of {sorted(RAW_SCHEMAS)}")
        args.job, args.shuffle_partitions, args.checkpoint_dir = "import", None, None
        import_raw_exports(session(args), exports, args.out).show(truncate=False)
        return
    if args.command == "current-export":
        from deliverylens.plans import layers

        args.shuffle_partitions = None
        spark = session(args)
        print(layers.current_export(spark, args.job))
        if args.table:
            layers.publish_table(spark, args.job, args.table)
        return
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = session(args)
    if args.size_to_input:
        from deliverylens import settings

        settings.apply(spark, settings.recommended_conf(settings.input_bytes(spark, args.data)))
    result = table[args.job](spark, args.data)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
