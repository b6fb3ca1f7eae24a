"""The batch job: raw orders and catalogue in, sales report, price-change log and catalogue out.

Steps:

1. Load orders and products from their source paths under the declared
   schemas (an undeclared dataset is an error) in the configured source format.
2. Remove exact repeated order rows and write the result once as a staging
   table under the session's checkpoint folder, range-partitioned in
   price-log order.  Both reports read it: the deduplicating shuffle runs once,
   the price log scans it without writing the orders again, and a lost executor
   costs a re-read of the table rather than a recomputation of the shuffle.
3. Write the product sales report, then the price-change log, then the
   structured catalogue, each overwriting its target in the configured format.

Run from the command line::

    python -m orderlens.plans.batch_job --orders-source-file PATH --products-source-file PATH \\
        [--target-path PATH] [--target-price-behavior-path PATH] [--target-products-path PATH] \\
        [--target-file-format parquet] [--source-file-format json] [--single-file] [--local-mode]
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens.datasets import JobSettings, dataset_schema
from orderlens.operators.dedup import dedup_rows
from orderlens.operators.prices import price_changes, segment_for_prices
from orderlens.operators.sales import product_sales_report
from orderlens.plans.maintenance import structure_catalogue
from orderlens.session import scratch_path
from orderlens.sources.json_lines import read_dataset, write_table

# Default output locations of the job.
DEFAULT_SETTINGS = JobSettings(
    target_path="/tmp/aggregated-data/",
    target_price_behavior_path="/tmp/price-behavior/",
    target_products_path="/tmp/products",
)


@dataclass(frozen=True)
class BatchJobOutputs:
    """Where the job wrote its three tables."""

    sales_report: str
    price_changes: str
    products: str


def run_batch_job(
    spark: SparkSession,
    orders_path: str | list[str],
    products_path: str | list[str],
    settings: JobSettings = DEFAULT_SETTINGS,
) -> BatchJobOutputs:
    """Run the batch job and return where its outputs are."""
    # Fail before reading anything when a dataset is not declared.
    dataset_schema("orders", settings.declarations)
    dataset_schema("products", settings.declarations)

    orders = read_dataset(spark, "orders", orders_path, settings.source_format, settings.declarations)
    staging = scratch_path(spark, "clean-orders")
    try:
        staged = segment_for_prices(dedup_rows(orders), path=staging)
        clean = staged.drop("_seg")
        write_table(product_sales_report(clean), settings.target_path, settings.target_format, settings.single_file)
        write_table(
            price_changes(clean, segmented=staged),
            settings.target_price_behavior_path,
            settings.target_format,
            settings.single_file,
        )
    finally:
        _remove_own_folder(spark, staging)

    structure_catalogue(
        spark,
        products_path,
        settings.target_products_path,
        settings.source_format,
        settings.target_format,
        settings.single_file,
        settings.declarations,
    )
    return BatchJobOutputs(settings.target_path, settings.target_price_behavior_path, settings.target_products_path)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete the staging folder this run created, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def read_outputs(spark: SparkSession, outputs: BatchJobOutputs, target_format: str = "parquet") -> dict[str, DataFrame]:
    """Read the three written tables back."""
    return {
        "sales_report": spark.read.format(target_format).load(outputs.sales_report),
        "price_changes": spark.read.format(target_format).load(outputs.price_changes),
        "products": spark.read.format(target_format).load(outputs.products),
    }


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="orderlens-batch", description=__doc__.splitlines()[0])
    parser.add_argument("--orders-source-file", required=True, help="path of the order JSON-lines files")
    parser.add_argument("--products-source-file", required=True, help="path of the catalogue JSON-lines files")
    parser.add_argument("-l", "--local-mode", action="store_true", help="run on a local[*] master")
    parser.add_argument("--target-path")
    parser.add_argument("--target-price-behavior-path")
    parser.add_argument("--target-products-path")
    parser.add_argument("--target-file-format")
    parser.add_argument("--source-file-format")
    parser.add_argument("--single-file", action="store_true", default=None)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    settings = DEFAULT_SETTINGS.with_overrides(
        target_path=args.target_path,
        target_price_behavior_path=args.target_price_behavior_path,
        target_products_path=args.target_products_path,
        target_format=args.target_file_format,
        source_format=args.source_file_format,
        single_file=args.single_file,
    )
    builder = SparkSession.builder.appName("orderlens-batch")
    if args.local_mode:
        builder = builder.master("local[*]")
    spark = builder.getOrCreate()
    run_batch_job(spark, args.orders_source_file, args.products_source_file, settings)
    return 0


if __name__ == "__main__":
    sys.exit(main())
