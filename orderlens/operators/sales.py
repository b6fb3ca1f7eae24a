"""Sales analyses per product, location, seller and day.

Vocabulary:

* a row is *net* when its status, lower-cased but not trimmed, is ``created``;
  returns are left out of net totals, not subtracted;
* an *amount* is a row count and a *price* is a sum of prices;
* ``avg_sales_amount_last_5_selling_days`` is the mean *price* of a product's
  five newest rows (returns included), counting rows tied with the fifth.

Every aggregation here is partial (combined on the map side) before its
shuffle, and no step gathers all rows of one product into one task, so a
product that holds a large share of the orders does not stall the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.datasets import ORDER_COLUMNS
from orderlens.functions.orders import is_net
from orderlens.operators.sequence import with_running_peers, with_running_totals

RECENT_ROWS = 5
RECENT_AVERAGE = "avg_sales_amount_last_5_selling_days"
SALES_COLUMNS = ["net_sales_amount", "net_sales_price", "gross_sales_amount", "gross_sales_price"]


def sales_measures(price: str = "price", status: str = "status", not_net: float | None = None) -> list[Column]:
    """Net and gross counts and price sums; sums skip NULL prices and are NULL when none is summed.

    ``not_net`` is what each row that is not net adds to the net revenue: by default nothing.
    """
    net = is_net(status)
    p = F.col(price).cast("double")
    return [
        F.count_if(net).alias("net_sales_amount"),
        F.sum(F.when(net, p).otherwise(F.lit(not_net).cast("double"))).alias("net_sales_price"),
        F.count(F.lit(1)).alias("gross_sales_amount"),
        F.sum(p).alias("gross_sales_price"),
    ]


def sales_totals(orders: DataFrame, keys: list[str | Column] | None = None, extra: list[Column] | None = None) -> DataFrame:
    """Net and gross order counts and revenue per key (``product_id`` by default); NULL keys form groups."""
    keys = keys or ["product_id"]
    return orders.groupBy(*keys).agg(*sales_measures(), *(extra or []))


def product_totals(orders: DataFrame) -> DataFrame:
    """The stored totals per product: as :func:`sales_totals`, with net revenue 0.0 for a product without net rows."""
    return orders.groupBy("product_id").agg(*sales_measures(not_net=0.0))


def touched_products(state: DataFrame, merged: DataFrame) -> DataFrame:
    """Distinct products, before and after, of the orders that are new or changed from ``state`` to ``merged``."""
    row = F.struct(*ORDER_COLUMNS)
    old = state.where("order_id is not null").select("order_id", row.alias("_old"))
    changed = merged.select("order_id", row.alias("_new")).join(old, "order_id", "left").where(~F.col("_old").eqNullSafe(F.col("_new")))
    products = F.when(F.col("_old").isNull(), F.array("_new.product_id")).otherwise(F.array("_new.product_id", "_old.product_id"))
    return changed.select(F.explode(products).alias("product_id")).distinct()


def refreshed_totals(touched: DataFrame, merged: DataFrame) -> DataFrame:
    """Totals over ``merged`` of the ``touched`` products only; one left without orders has counts 0 and NULL sums."""
    known = touched.select(F.col("product_id").alias("_touched"))
    joined = known.join(product_totals(merged), F.col("_touched").eqNullSafe(F.col("product_id")), "left")
    counts = {c: F.coalesce(c, F.lit(0).cast("long")) for c in SALES_COLUMNS if c.endswith("amount")}
    return joined.select(F.col("_touched").alias("product_id"), *[counts.get(c, F.col(c)).alias(c) for c in SALES_COLUMNS])


def _recency_key(order_key: Column | None) -> Column:
    return F.col("order_date") if order_key is None else order_key


def _recent_prices(orders: DataFrame, recent: int, order_key: Column | None) -> DataFrame:
    """Sum and number of the recent known prices per product.

    A row is recent when fewer than ``recent`` rows of its product are strictly
    newer.  Rows are first summed per (product, recency key).  Only the
    ``recent`` newest keys of a product can qualify, so a row-number filter
    keeps at most that many keys per product; Spark applies the limit on the map
    side too (WindowGroupLimit), so the shuffle carries a bounded number of rows
    per product however large it is.
    """
    summary = orders.groupBy(F.col("product_id"), _recency_key(order_key).alias("_rk")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("price").alias("_priced"),
        F.sum(F.col("price").cast("double")).alias("_price_sum"),
    )
    newest = Window.partitionBy("product_id").orderBy(F.col("_rk").desc_nulls_last())
    top = summary.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= recent)
    before = newest.rowsBetween(Window.unboundedPreceding, -1)
    top = top.withColumn("_newer", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return (
        top.where(F.col("_newer") < recent)
        .groupBy("product_id")
        .agg(F.sum("_price_sum").alias("_recent_sum"), F.sum("_priced").alias("_recent_priced"))
    )


def _recent_average_column(rows: Column) -> Column:
    """Mean of recent prices; without any, NULL for a one-row product and 0.0 otherwise."""
    return (
        F.when(F.col("_recent_priced") > 0, F.col("_recent_sum") / F.col("_recent_priced"))
        .when(rows == 1, F.lit(None).cast("double"))
        .otherwise(F.lit(0.0))
    )


def _join_on_product(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two per-product tables, treating a NULL product as a key of its own."""
    r = right.withColumnRenamed("product_id", "_rp")
    return left.join(r, left["product_id"].eqNullSafe(r["_rp"]), how).drop("_rp")


def recent_average_price(orders: DataFrame, recent: int = RECENT_ROWS, order_key: Column | None = None) -> DataFrame:
    """Per product: mean price of its ``recent`` newest rows, counting rows tied with the last of them.

    Recency orders ``order_date`` as text, newest first, NULL dates oldest; pass
    ``order_key`` (for example the parsed instant) to order by something else.
    """
    counts = orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("_product_rows"))
    joined = _join_on_product(counts, _recent_prices(orders, recent, order_key))
    return joined.select("product_id", _recent_average_column(F.col("_product_rows")).alias(RECENT_AVERAGE))


def sales_aggregate(orders: DataFrame, recent: int = RECENT_ROWS, order_key: Column | None = None) -> DataFrame:
    """Per product: net and gross counts and revenue plus the recent mean price.

    The totals are summed straight from the orders, where map-side sums leave
    one row per product and task; only the recent mean groups by date.
    """
    joined = _join_on_product(sales_totals(orders), _recent_prices(orders, recent, order_key))
    return joined.select(
        "product_id", *SALES_COLUMNS, _recent_average_column(F.col("gross_sales_amount")).alias(RECENT_AVERAGE)
    )


def location_counts(orders: DataFrame) -> DataFrame:
    """Orders per (location, product); a NULL location counts 0 (it is not counted, only grouped)."""
    return orders.groupBy("location", "product_id").agg(F.count("location").alias("location_cnt"))


def location_ranks(orders: DataFrame) -> DataFrame:
    """Number each product's locations 1, 2, ... by order count, largest first, ties by name, NULL last.

    Locations are free text, so a product can have very many; a balanced ordered
    scan numbers them without gathering a product in one task.
    """
    largest_first = [F.col("location_cnt").desc(), F.col("location").asc_nulls_last()]
    numbered = with_running_totals(location_counts(orders), "product_id", largest_first, {"top_location": F.lit(1)})
    return numbered.select("product_id", "location", "location_cnt", F.col("top_location").cast("int").alias("top_location"))


def top_selling_location(orders: DataFrame) -> DataFrame:
    """Per product: the location with most orders, ties to the smallest name; NULL only when none is known.

    Picks the winner with a ``min`` over (negated count, name), an aggregate that
    combines partially on the map side instead of ranking inside a window.
    """
    counts = location_counts(orders)
    best = counts.groupBy("product_id").agg(
        F.min(F.struct((-F.col("location_cnt")).alias("neg"), F.col("location").alias("loc"))).alias("_best")
    )
    return best.select(
        "product_id",
        F.col("_best.loc").alias("top_selling_location"),
        (-F.col("_best.neg")).alias("location_cnt"),
    )


def product_sales_report(orders: DataFrame, recent: int = RECENT_ROWS, order_key: Column | None = None) -> DataFrame:
    """The product sales report: totals, recent mean price and top location per non-NULL product.

    ``orders`` should already be deduplicated.  Three aggregations read the
    orders: per product for the totals, per (product, date) for the recent mean
    price, and per (location, product) for the top location.  The per-product
    results are joined on the product; they are already hash partitioned by it,
    so the joins move no order rows.
    """
    known = orders.where(F.col("product_id").isNotNull())
    aggregate = sales_aggregate(known, recent, order_key)
    top = top_selling_location(known).drop("location_cnt")
    return aggregate.join(top, "product_id", "inner").select(
        "product_id", *SALES_COLUMNS, RECENT_AVERAGE, "top_selling_location"
    )


def running_price_average(orders: DataFrame, segments: int | None = None) -> DataFrame:
    """Per row: its newest-first position in its product, the running mean price and the product's row count.

    ``desc_row_num_within_product`` numbers rows newest first (ties in a fixed
    but arbitrary order); ``avg_within_product`` averages the non-NULL prices of
    all rows of the product at least as new as this one (equal dates included,
    as a RANGE frame does); ``salesAmount`` is the product's row count.

    One balanced ordered scan computes all three, equal dates included, with
    windows inside segments and two per-segment repair tables: no join of
    order rows and no task holding a whole product.
    """
    newest = [F.col("order_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ORDER_COLUMNS if c not in ("product_id", "order_date")
    ]
    price = F.col("price").cast("double")
    scanned = with_running_peers(
        orders.select(*ORDER_COLUMNS),
        "product_id",
        newest,
        ["order_date"],
        [F.col("order_date").desc_nulls_last()],
        {"_cum_sum": price, "_cum_priced": price.isNotNull().cast("long")},
        position="_pos",
        group_count="_rows",
        segments=segments,
    )
    average = F.when(F.col("_cum_priced") > 0, F.col("_cum_sum") / F.col("_cum_priced"))
    return scanned.select(
        *ORDER_COLUMNS,
        F.col("_pos").cast("int").alias("desc_row_num_within_product"),
        average.alias("avg_within_product"),
        F.col("_rows").cast("bigint").alias("salesAmount"),
    )
