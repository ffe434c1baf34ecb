"""Command line: run a warehouse refresh with spark-submit or ``python -m mobiflux``.

Examples::

    python -m mobiflux rebuild --tables /data/extracts --warehouse /data/warehouse
    python -m mobiflux rebuild --raw /data/raw --lookup /data/province_lookup.csv \\
        --keys /data/iss_provinces.txt --warehouse /data/warehouse --datasets movement_adm population_adm
    python -m mobiflux open --warehouse /data/warehouse
    python -m mobiflux refresh --tables /data/extracts --warehouse /data/warehouse --cutoff 2020-07-01T00:00:00Z

The report of each run (relation, kind, row count) is printed as a table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from mobiflux.datasets import DEFAULT_ENABLED, MOVEMENT_ADM
from mobiflux.plans import refresh
from mobiflux.session import apply_recommended_conf
from mobiflux.sources.tables import RawFolder, RawTables


def _source(spark: SparkSession, args):
    if args.tables:
        return RawTables(spark, args.tables)
    if not (args.raw and args.lookup and args.keys):
        raise SystemExit("give --tables, or --raw with --lookup and --keys")
    return RawFolder(spark, args.raw, args.lookup, args.keys)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mobiflux", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("rebuild", "load", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--tables", help="folder of stored line tables (movement_rows.parquet, ...)")
        p.add_argument("--raw", help="provider folder holding the dataset folders and iss_data")
        p.add_argument("--lookup", help="crosswalk CSV")
        p.add_argument("--keys", help="health key list (one comma-separated line)")
        p.add_argument("--warehouse", required=True)
        if name != "refresh":
            p.add_argument("--datasets", nargs="*", default=list(DEFAULT_ENABLED))
        else:
            p.add_argument("--cutoff", required=True, help="ISO-8601 instant with offset")
    p = sub.add_parser("prepare")
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("open")
    p.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"mobiflux-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "rebuild":
        report = refresh.rebuild_warehouse(spark, _source(spark, args), args.warehouse, tuple(args.datasets))
    elif args.command == "load":
        report = refresh.load_raw_extracts(spark, _source(spark, args), args.warehouse, tuple(args.datasets))
    elif args.command == "prepare":
        report = refresh.prepare_province_tables(spark, args.warehouse)
    elif args.command == "open":
        report = refresh.open_warehouse(spark, args.warehouse)
    else:
        source = _source(spark, args)
        stored = refresh.incremental_refresh_movement_prov(
            spark, source.lines(MOVEMENT_ADM), source.listing(), args.warehouse, args.cutoff, source.root
        )
        report = spark.createDataFrame([("movement_prov", "table", stored.count())], "name string, kind string, n_rows bigint")
    report.show(100, truncate=False)


if __name__ == "__main__":
    main()
