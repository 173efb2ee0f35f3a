"""Command-line entry point for the batch jobs.

    python -m patrimonia etl --tables /data/holdings
    python -m patrimonia etl-files --deliveries /data/deliveries
    python -m patrimonia segment --tables /data/holdings
    python -m patrimonia report --warehouse /data/warehouse --clients 1000000001 --start 2024-01-01

With ``--warehouse``, ``etl`` and ``etl-files`` fill a warehouse at that path,
which ``report`` and later sessions open by the path alone; deliveries are added
to what is there.

The session is built with the web UI off, adaptive execution, skew-join
splitting and a RocksDB state store; other settings given with
``spark-submit --conf`` win.
"""

from __future__ import annotations

import argparse
import logging
from datetime import date

from pyspark.sql import SparkSession

# Session settings applied unless the submitter already set them.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def session(app: str) -> SparkSession:
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            try:
                spark.conf.set(key, value)
            except Exception:
                logging.getLogger(__name__).warning("could not set %s", key)
    return spark


def main(argv: list[str] | None = None) -> None:
    from patrimonia.operators.reports import client_report
    from patrimonia.plans import etl, from_tables, stored
    from patrimonia.plans.segmentation import run_segmentation
    from patrimonia.sources.csv_files import delivery_lines
    from patrimonia.sources.stored import Warehouse
    from patrimonia.sources.tables import RawTables, read_table

    parser = argparse.ArgumentParser(prog="patrimonia")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("etl", help="raw feeds and catalogs (Parquet) to final tables and views")
    p.add_argument("--tables", required=True, help="folder holding {table}.parquet")
    p.add_argument("--warehouse", help="path of the warehouse to fill")
    p = sub.add_parser("etl-files", help="delivered CSV folders to raw, then final tables and views")
    p.add_argument("--deliveries", required=True, help="folder of <delivery>/<file>.csv")
    p.add_argument("--warehouse", help="path of the warehouse that takes the deliveries")
    p = sub.add_parser("report", help="the report of chosen clients and dates, from a warehouse")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--clients", nargs="+", type=int, help="client ids; all clients if left out")
    p.add_argument("--start", type=date.fromisoformat, help="first date, YYYY-MM-DD")
    p.add_argument("--end", type=date.fromisoformat, help="last date, YYYY-MM-DD")
    p = sub.add_parser("segment", help="latest-date metrics to stored client segments")
    p.add_argument("--tables", required=True, help="folder holding {table}.parquet")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = session(f"patrimonia-{args.command}")
    if args.command == "report":
        total = stored.stored_views(Warehouse(spark, args.warehouse), args.clients)["vw_portafolio_total"]
        report = client_report(total, args.start, args.end, args.clients)
        lines = report.orderBy("id_sistema_cliente", "seccion", "orden").toLocalIterator()
        print(*report.columns, sep="\t")
        for line in lines:
            print(*["" if x is None else x for x in line], sep="\t")
    elif args.command == "etl" and args.warehouse:
        warehouse = Warehouse(spark, args.warehouse)
        stored.fill_from_tables(warehouse, RawTables.read(spark, args.tables))
        stored.contents(warehouse).show(truncate=False)
    elif args.command == "etl-files" and args.warehouse:
        stored.take_deliveries(Warehouse(spark, args.warehouse), delivery_lines(spark, args.deliveries)).show(truncate=False)
    elif args.command == "etl":
        etl.run_etl(spark, RawTables.read(spark, args.tables)).show(truncate=False)
    elif args.command == "etl-files":
        etl.run_etl_from_files(spark, args.deliveries).show(truncate=False)
    else:
        metrics = from_tables.client_metrics(spark, args.tables)
        stored = read_table(spark, args.tables, "cliente_segmento")
        run_segmentation(metrics, stored).groupBy("segmento").count().show()


if __name__ == "__main__":
    main()
