"""Properties: results do not depend on row order or partitioning; the fused report equals its parts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from compare import diff
from orderlens.operators import dedup, prices, sales


def _same(a, b) -> bool:
    only_a, only_b, _ = diff(a.toPandas(), b.select(*a.columns).toPandas())
    return only_a == only_b == 0


def test_report_independent_of_order_and_partitioning(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/odd/order_rows.parquet")
    shuffled = orders.repartition(13).orderBy(F.rand(seed=5))
    a = sales.product_sales_report(dedup.dedup_rows(orders))
    b = sales.product_sales_report(dedup.dedup_rows(shuffled))
    assert _same(a, b)
    pa = prices.price_changes(dedup.dedup_rows(orders), segments=3)
    pb = prices.price_changes(dedup.dedup_rows(shuffled), segments=11)
    assert _same(pa, pb)


def test_dedup_is_idempotent(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/odd/order_rows.parquet")
    once = dedup.dedup_rows(orders)
    assert _same(once, dedup.dedup_rows(once))
    # Every input row equals some output row, NULL matching NULL.
    assert orders.distinct().exceptAll(once).count() == 0
    assert once.exceptAll(orders).count() == 0


def test_report_equals_aggregate_joined_with_top_location(spark, data_dir):
    clean = dedup.dedup_rows(spark.read.parquet(f"{data_dir}/odd/order_rows.parquet"))
    fused = sales.product_sales_report(clean)
    parts = sales.sales_aggregate(clean).join(
        sales.top_selling_location(clean).drop("location_cnt"), "product_id", "inner"
    )
    assert _same(fused, parts)


def test_duplicate_counts_law(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/odd/order_rows.parquet")
    dups = dedup.duplicate_rows(orders)
    extra = dups.agg(F.sum("copies") - F.count(F.lit(1))).collect()[0][0]
    assert extra == orders.count() - dedup.dedup_rows(orders).count()


def _message(seller, location, ts):
    # A made-up order message.
    value = json.dumps({"customer_id": "C", "location": location, "order_date": "2024-01-01T00:00:00Z",
                        "order_id": "O", "price": 1, "product_id": "P", "seller_id": seller, "status": "Created"})
    return (None, value.encode(), "orders", 0, 0, ts, 0)
