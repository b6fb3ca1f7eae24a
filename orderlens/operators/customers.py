"""What customers buy together, and how many of them are active in any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.orders import is_net, order_instant

PARTNERS = 10
#: Days, the last one included, over which active customers are counted.
ACTIVE_DAYS = (1, 7, 30)


def bought_together(orders: DataFrame, top: int = PARTNERS) -> DataFrame:
    """Per product, the ``top`` other products that the most of its customers bought too.

    A purchase is a placed order with a known customer and product; repeated
    ones count once.  Pairs come from a join on the customer, whose purchases
    Spark can split over tasks, and are counted on the map side before they are
    shuffled.  Each task passes on only the best ``top`` partners of a product.
    """
    known = is_net("status") & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    bought = orders.where(known).select("customer_id", "product_id").distinct()
    other = bought.select("customer_id", F.col("product_id").alias("other_product_id"))
    pairs = bought.join(other, "customer_id").where("product_id < other_product_id")
    shared = pairs.groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("shared_customers"))
    mirrored = shared.select(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"), "shared_customers")
    best_first = Window.partitionBy("product_id").orderBy(F.desc("shared_customers"), "other_product_id")
    ranked = shared.unionByName(mirrored).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= top).select("product_id", "rank", "other_product_id", "shared_customers")


def daily_customers(orders: DataFrame) -> DataFrame:
    """One summary per order day: a mergeable sketch of the customers with placed orders on it.

    The day is as written in the order date.  Repeated rows change nothing.
    """
    placed = is_net("status") & F.col("customer_id").isNotNull() & order_instant("order_date").isNotNull()
    return orders.where(placed).groupBy(F.substring("order_date", 1, 10).alias("order_day")).agg(
        F.hll_sketch_agg("customer_id").alias("customers"))


def merged_summaries(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Stored daily summaries with those of new orders merged into them; no earlier order is read."""
    return stored.unionByName(added).groupBy("order_day").agg(F.hll_union_agg("customers").alias("customers"))


def active_customers(summaries: DataFrame, days: tuple[int, ...] = ACTIVE_DAYS) -> DataFrame:
    """Per summarised day, about how many distinct customers ordered in the last ``days`` days, from summaries alone.

    Each day's summary is handed to the days whose ranges it falls in, so the
    ranges need no join.
    """
    ages = summaries.select(F.to_date("order_day").alias("day"), "customers", F.explode(F.sequence(F.lit(0), F.lit(max(days) - 1))).alias("age"))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("customers")))).alias(f"customers_{n}d") for n in days]
    in_range = ages.groupBy(F.date_add("day", F.col("age")).alias("day")).agg(F.min("age").alias("newest"), *counts)
    return in_range.where("newest = 0").select(F.col("day").cast("string").alias("order_day"), *[f"customers_{n}d" for n in days])
