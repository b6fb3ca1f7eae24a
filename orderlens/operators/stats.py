"""Per-key statistics and rankings over order rows.

All statistics are aggregates that Spark combines on the map side.  Rankings
over a whole table (top 100) sort only the per-key totals and keep a bounded
number of rows per task; rankings within a key use a row-number filter that
Spark also applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.datasets import ORDER_COLUMNS
from orderlens.functions.orders import is_net, is_returned, order_day, order_instant
from orderlens.operators.sales import SALES_COLUMNS, sales_measures

APPROX_RSD = 0.05
# Accuracy of approximate percentiles: relative rank error is 1 / accuracy.
PERCENTILE_ACCURACY = 10000


def net_sales_flags(orders: DataFrame) -> DataFrame:
    """Each row with ``net_sales_price`` (price when net, else 0.0) and ``net_sales_amount`` (1 or 0)."""
    net = is_net("status")
    return orders.select(
        *ORDER_COLUMNS,
        F.when(net, F.col("price")).otherwise(F.lit(0.0)).alias("net_sales_price"),
        F.when(net, F.lit(1)).otherwise(F.lit(0)).alias("net_sales_amount"),
    )


def totals_by(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Net and gross counts and revenue per key combination, NULLs forming their own groups."""
    return orders.groupBy(*keys).agg(*sales_measures()).select(*keys, *SALES_COLUMNS)


def seller_sales_totals(orders: DataFrame) -> DataFrame:
    """Per seller: net and gross totals and the number of distinct products sold."""
    return orders.groupBy("seller_id").agg(*sales_measures(), F.count_distinct("product_id").alias("products"))


def with_order_day(orders: DataFrame) -> DataFrame:
    """Add ``order_day``: the day as written in an ISO-8601 order date, NULL for other layouts."""
    return orders.withColumn("order_day", order_day("order_date"))


def daily_product_sales(orders: DataFrame) -> DataFrame:
    """Net and gross totals per product and order day."""
    return totals_by(with_order_day(orders), ["product_id", "order_day"])


def daily_location_activity(orders: DataFrame) -> DataFrame:
    """Orders, distinct sellers and distinct products per location and order day."""
    return with_order_day(orders).groupBy("location", "order_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("seller_id").alias("sellers"),
        F.count_distinct("product_id").alias("products"),
    )


def return_rates(orders: DataFrame) -> DataFrame:
    """Per product: placed and returned rows and the share returned (NULL without placed rows)."""
    grouped = orders.groupBy("product_id").agg(
        F.count_if(is_net("status")).alias("created_orders"),
        F.count_if(is_returned("status")).alias("returned_orders"),
    )
    rate = F.when(
        F.col("created_orders") > 0, F.col("returned_orders").cast("double") / F.col("created_orders")
    )
    return grouped.withColumn("return_rate", rate)


def customer_order_counts(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, rows and net revenue."""
    net = is_net("status")
    return orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(net, F.col("price"))).alias("net_sales_price"),
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first orders and later month: how many of the customers who began then ordered again.

    Only placed orders with a known customer and a real order date count.  A
    customer is first reduced to the set of their months, so one with very many
    orders is combined on the map side.
    """
    placed = orders.where(F.col("customer_id").isNotNull() & is_net("status") & order_instant("order_date").isNotNull())
    months = placed.groupBy("customer_id").agg(F.collect_set(F.substring("order_date", 1, 7)).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("order_month")).groupBy(
        "cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active_customers"))
    began = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers")))
    return active.select(
        "cohort_month", "order_month", began.over(Window.partitionBy("cohort_month")).alias("cohort_customers"), "active_customers",
    ).withColumn("retention_rate", F.col("active_customers") / F.col("cohort_customers"))


def product_price_range(orders: DataFrame) -> DataFrame:
    """Lowest, highest and mean price per product, with the number of priced rows (NaN is greatest)."""
    return orders.groupBy("product_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.count("price").alias("priced_rows"),
    )


def latest_price(orders: DataFrame) -> DataFrame:
    """Each product's latest known price: its row with the newest date text, then greatest order id and price."""
    priced = orders.where(F.col("price").isNotNull() & F.col("product_id").isNotNull())
    newest = priced.groupBy("product_id").agg(
        F.max(F.struct("order_date", "order_id", "price")).alias("_row")
    )
    return newest.select("product_id", F.col("_row.order_date").alias("order_date"), F.col("_row.price").alias("price"))


def product_first_last_order(orders: DataFrame) -> DataFrame:
    """Per product: its smallest and greatest order date text and its row count."""
    return orders.groupBy("product_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_distinct_customers(orders: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate number of distinct customers per product (HyperLogLog++ sketch)."""
    return orders.groupBy("product_id").agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))


def approx_median_price(orders: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median of each product's non-NULL, non-NaN prices, with their exact count."""
    usable = F.when(~F.isnan("price"), F.col("price"))
    return orders.groupBy("product_id").agg(
        F.percentile_approx(usable, 0.5, accuracy).alias("median_price"),
        F.count(usable).alias("priced_rows"),
    )


def top_products_by_net_revenue(orders: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` products by net revenue (NULL last, ties by product id), with positions."""
    net = is_net("status")
    per_product = orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.when(net, F.col("price"))).alias("net_sales_price"),
        F.count_if(net).alias("net_sales_amount"),
    )
    order = [F.col("net_sales_price").desc_nulls_last(), F.col("product_id").asc()]
    best = per_product.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "product_id",
        "net_sales_price",
        "net_sales_amount",
    )


def top_sellers_by_orders(orders: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` sellers by order rows (ties by seller id), with their distinct locations."""
    per_seller = orders.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("location").alias("locations")
    )
    order = [F.col("orders").desc(), F.col("seller_id").asc()]
    best = per_seller.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "seller_id", "orders", "locations"
    )


def location_top_products(orders: DataFrame, top: int = 3) -> DataFrame:
    """Each location's ``top`` most-ordered products (ties by product id), with positions."""
    counts = orders.where(F.col("product_id").isNotNull()).groupBy("location", "product_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    w = Window.partitionBy("location").orderBy(F.col("orders").desc(), F.col("product_id").asc())
    ranked = counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= top)
    return ranked.select("location", "position", "product_id", "orders")


def return_latency(orders: DataFrame) -> DataFrame:
    """Per product: returned orders with a known placement, and the mean and longest days to return.

    An order's placement is the earliest instant of its placed (net) rows of the
    product and its return the earliest instant of its returned rows of it; only
    orders with both, and a return not before the placement, count.  Both steps
    are aggregations (per order id and product, then per product), combined on the map side.
    """
    instant = order_instant("order_date")
    per_order = orders.where(F.col("order_id").isNotNull()).groupBy("order_id", "product_id").agg(
        F.min(F.when(is_net("status"), instant)).alias("_placed"),
        F.min(F.when(is_returned("status"), instant)).alias("_returned"),
    )
    days = (F.unix_micros(F.col("_returned")) - F.unix_micros(F.col("_placed"))).cast("double") / F.lit(86400e6)
    returned = per_order.where(
        F.col("_placed").isNotNull() & F.col("_returned").isNotNull() & (F.col("_returned") >= F.col("_placed"))
    ).withColumn("_days", days)
    return returned.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("returned_orders"),
        F.avg("_days").alias("avg_days_to_return"),
        F.max("_days").alias("max_days_to_return"),
    )
