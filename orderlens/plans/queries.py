"""Ready-to-run analyses over a folder of order tables.

Each function takes a SparkSession and the folder holding the Parquet tables
``order_rows``, ``order_messages``, ``order_files`` and ``product_files`` (one
``<name>.parquet`` each) and returns the result as a DataFrame.  Most only plan the
work; ordered scans and the functions that write tables do so when called.  They are the reports a data team schedules; the operators they compose live
in :mod:`orderlens.operators`.

Unless stated otherwise, order analyses first remove rows that repeat another
row in every column, as the batch job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.datasets import ORDER_COLUMNS
from orderlens.functions.orders import order_instant
from orderlens.operators import  customers, dedup, locations, messages, prices, sales, stats
from orderlens.session import scratch_path
from orderlens.sources.json_lines import load_dataset_lines, write_table
from orderlens.sources.tables import read_table


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_rows").select(*ORDER_COLUMNS)


def _clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_rows(_orders(spark, folder))


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_messages")


# --- loading and structuring -------------------------------------------------


def load_orders_json(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order JSON lines loaded under the declared ``orders`` schema, bad records as NULL rows."""
    return load_dataset_lines(read_table(spark, folder, "order_files"), "orders")


# --- row-level views ---------------------------------------------------------


def dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows without exact repeats."""
    return _clean_orders(spark, folder)


def duplicate_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows that arrived more than once, with their number of copies."""
    return dedup.duplicate_rows(_orders(spark, folder))


def net_sales_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row (repeats kept) with what it adds to net totals."""
    return stats.net_sales_flags(_orders(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first orders: how many of those customers order in each later month."""
    return stats.customer_retention(_orders(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the ten other products that the most of its customers bought."""
    return customers.bought_together(_orders(spark, folder))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day, about how many customers ordered in the last 1, 7 and 30 days, from stored daily summaries."""
    summaries = scratch_path(spark, "daily-customers")
    write_table(customers.daily_customers(_orders(spark, folder)), summaries)
    return customers.active_customers(spark.read.parquet(summaries))


def standard_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a location with the standard name of its place; also writes the orders with these names."""
    orders, target = _orders(spark, folder), scratch_path(spark, "standard-locations")
    write_table(locations.standard_locations(orders), target)
    standards = spark.read.parquet(target)
    write_table(locations.with_standard_locations(orders, standards), scratch_path(spark, "orders-with-standard-locations"))
    return standards


# --- per-product sales -------------------------------------------------------


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net and gross order counts and revenue per product."""
    return sales.product_totals(_clean_orders(spark, folder))


def recent_average_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price of each product's five newest orders, ties with the fifth included."""
    return sales.recent_average_price(_clean_orders(spark, folder))


def running_price_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per row: newest-first position, running mean price and product row count."""
    return sales.running_price_average(_clean_orders(spark, folder))


def sales_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: totals plus the recent mean price."""
    return sales.sales_aggregate(_clean_orders(spark, folder))


def location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per delivery location and product."""
    return sales.location_counts(_clean_orders(spark, folder))


def location_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's locations ranked by order count."""
    return sales.location_ranks(_clean_orders(spark, folder))


def top_selling_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's location with the most orders."""
    return sales.top_selling_location(_clean_orders(spark, folder))


def product_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """The product sales report: totals, recent mean price and top location per product."""
    return sales.product_sales_report(_clean_orders(spark, folder))


def product_sales_report_by_instant(spark: SparkSession, folder: str) -> DataFrame:
    """The product sales report with recency ordered by the instant each date denotes."""
    return sales.product_sales_report(_clean_orders(spark, folder), order_key=order_instant("order_date"))


def product_location_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net and gross totals per product and delivery location."""
    return stats.totals_by(_clean_orders(spark, folder), ["product_id", "location"])


def location_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net and gross totals per delivery location."""
    return stats.totals_by(_clean_orders(spark, folder), ["location"])


def seller_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net and gross totals per seller with the products each sold."""
    return stats.seller_sales_totals(_clean_orders(spark, folder))


def daily_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net and gross totals per product and order day."""
    return stats.daily_product_sales(_clean_orders(spark, folder))


def daily_location_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, sellers and products per location and order day."""
    return stats.daily_location_activity(_clean_orders(spark, folder))


def return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Placed and returned rows and the return share per product."""
    return stats.return_rates(_clean_orders(spark, folder))


def return_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Returned orders per product and how many days after placement they came back."""
    return stats.return_latency(_clean_orders(spark, folder))


def customer_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, rows and net revenue per customer."""
    return stats.customer_order_counts(_clean_orders(spark, folder))


def product_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest, highest and mean price per product."""
    return stats.product_price_range(_clean_orders(spark, folder))


def latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's latest known price."""
    return stats.latest_price(_clean_orders(spark, folder))


def product_first_last_order(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order date text and row count per product."""
    return stats.product_first_last_order(_clean_orders(spark, folder))


def approx_distinct_customers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per product (repeats cannot change a distinct count)."""
    return stats.approx_distinct_customers(_orders(spark, folder))


def approx_median_price_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median price per product."""
    return stats.approx_median_price(_clean_orders(spark, folder))


def top_products_by_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 products with the highest net revenue."""
    return stats.top_products_by_net_revenue(_clean_orders(spark, folder))


def top_sellers_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 sellers with the most order rows."""
    return stats.top_sellers_by_orders(_clean_orders(spark, folder))


def location_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's three most-ordered products."""
    return stats.location_top_products(_clean_orders(spark, folder))


# --- prices ------------------------------------------------------------------


def previous_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with the price of its product's previous order (0.0 before the first)."""
    return prices.previous_prices(_clean_orders(spark, folder))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Price-change log: rows whose price differs from the product's previous order."""
    return prices.price_changes(_clean_orders(spark, folder))


def price_changes_by_instant(spark: SparkSession, folder: str) -> DataFrame:
    """Price-change log ordered by the instant each date denotes."""
    return prices.price_changes_by_instant(_orders(spark, folder), distinct=True)


def order_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each order message's price against the price in force for its product at that time."""
    decoded = messages.decode_orders(_messages(spark, folder), keep=["partition", "offset", "timestamp"])
    return prices.checked_order_prices(decoded, _orders(spark, folder))


def price_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rises and falls of each product's price."""
    return prices.price_change_counts(_clean_orders(spark, folder))


# --- catalogue ---------------------------------------------------------------


# --- order messages ----------------------------------------------------------


def decode_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order message decoded leniently into the eight order fields."""
    return messages.decode_orders(_messages(spark, folder))


def decode_orders_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that are complete, well-typed orders, decoded into seven fields."""
    return messages.decode_orders_strict(_messages(spark, folder))


def distinct_decoded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct decoded order record once."""
    return messages.distinct_decoded_orders(messages.decode_orders(_messages(spark, folder)))


def message_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Message values delivered more than once."""
    return messages.message_redeliveries(_messages(spark, folder))


def out_of_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages stored after a message with a later record time in the same partition."""
    return messages.out_of_order_messages(_messages(spark, folder))


def message_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between each order's own date and its arrival on the topic."""
    decoded = messages.decode_orders(_messages(spark, folder), keep=["partition", "offset", "timestamp"])
    return messages.message_lateness(decoded)


def late_message_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: messages an order-time window stream would drop as behind its 20-second watermark."""
    decoded = messages.decode_orders(_messages(spark, folder), keep=["partition", "offset", "timestamp"])
    return messages.late_message_drops(decoded)


def _decoded_with_time(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_orders(_messages(spark, folder), keep=["timestamp"])
