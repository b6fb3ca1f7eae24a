"""Price behaviour per product over time.

Within each product (NULL is a product of its own) orders are put in order of
``order_date`` as text, then ``order_id``, ``price`` and the remaining columns,
NULLs first, so that every row has one well-defined predecessor.  The previous
price of the first row is 0.0, which makes a positive first price a rise.

The predecessor is found by a balanced ordered scan
(:mod:`orderlens.operators.sequence`), not a window over the whole product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.datasets import ORDER_COLUMNS
from orderlens.functions.orders import order_instant
from orderlens.operators.sequence import segment, with_previous, with_running
from orderlens.sources.tables import staged

# Labels of a price change: (rise, fall).  The rise label is spelled 'rice'.
CHANGE_LABELS = ("rice", "fall")


def price_order(order_key: Column | None = None, columns: list[str] | None = None) -> list[Column]:
    """Oldest-first order of a product's rows: date text (or ``order_key``), order id, price, the rest.

    ``columns`` limits the tie-breaking columns to those a frame has (all order
    columns by default).  All ascend, NULLs first, which is how Spark sorts columns
    without a direction.
    """
    present = ORDER_COLUMNS if columns is None else [c for c in ORDER_COLUMNS if c in columns]
    first = F.col("order_date") if order_key is None else order_key
    # With an order key the date text is just another tie-breaking column.
    skip = ("product_id", "order_date") if order_key is None else ("product_id",)
    rest = [c for c in present if c not in skip]
    rest_order = [c for c in ("order_id", "price") if c in rest] + [c for c in rest if c not in ("order_id", "price")]
    return [first] + [F.col(c) for c in rest_order]


def previous_prices(
    orders: DataFrame,
    order_key: Column | None = None,
    segments: int | None = None,
    segmented: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous_price``: the price of the product's previous row, 0.0 before the first.

    ``segmented`` is :func:`segment_for_prices` of the same orders, when they
    are already written that way.
    """
    order = price_order(order_key, [c for c in orders.columns if c != "_seg"])
    return with_previous(orders, "product_id", order, "price", "previous_price", 0.0, segments, segmented)


def segment_for_prices(orders: DataFrame, path: str | None = None, segments: int | None = None) -> DataFrame:
    """Write orders range-partitioned in price-log order, ready for :func:`price_changes` and other reads."""
    return segment(orders, "product_id", price_order(None, orders.columns), segments, path)


def _changes(with_prev: DataFrame, labels: tuple[str, str]) -> DataFrame:
    rise, fall = labels
    changed = with_prev.where(F.col("price") != F.col("previous_price"))
    return changed.withColumn(
        "change", F.when(F.col("price") > F.col("previous_price"), F.lit(rise)).otherwise(F.lit(fall))
    )


def price_changes(
    orders: DataFrame,
    labels: tuple[str, str] = CHANGE_LABELS,
    order_key: Column | None = None,
    segments: int | None = None,
    segmented: DataFrame | None = None,
) -> DataFrame:
    """Rows whose price differs from the previous one, labelled as a rise or a fall.

    A NULL price hides its own row and the next one (the comparison is NULL).
    """
    changed = _changes(previous_prices(orders, order_key, segments, segmented), labels)
    return changed.select("product_id", "order_date", "change", "price")


def price_changes_by_instant(
    orders: DataFrame, labels: tuple[str, str] = CHANGE_LABELS, segments: int | None = None, distinct: bool = False
) -> DataFrame:
    """Price-change log ordered by the instant each date denotes; unparsable and NULL dates first.

    With ``distinct`` repeated rows count once, which costs no shuffle beside that of the ordered scan.
    """
    timed, instant = orders.withColumn("_instant", order_instant("order_date")), F.col("_instant")
    segmented = segment(timed, "product_id", price_order(instant, orders.columns), segments, distinct=distinct)
    return price_changes(timed, labels, instant, segmented=segmented)


def price_change_counts(orders: DataFrame, order_key: Column | None = None, segments: int | None = None) -> DataFrame:
    """Per product with at least one change: how many times its price rose and fell."""
    changed = _changes(previous_prices(orders, order_key, segments), CHANGE_LABELS)
    rise = F.col("price") > F.col("previous_price")
    return changed.groupBy("product_id").agg(
        F.count_if(rise).alias("rises"), F.count_if(~rise).alias("falls")
    )


def checked_order_prices(decoded: DataFrame, history: DataFrame, segments: int | None = None) -> DataFrame:
    """Each decoded message's price beside the price in force for its product at the message's ``timestamp``.

    The price in force is that of the product's latest order in ``history`` at
    or before that time, by instant; of several at one instant that with the
    greatest order id, then the greatest price, counts.  Messages and history
    are put in one order, and a running maximum over the history hands each
    message its latest order.  This scan splits a product with very many orders over tasks, which a
    join on the product could not.

    A history is usually much longer than the time that the messages span.  Of the orders up to
    the first message only each product's latest can be in force, and of those after the
    last message none, so the others are not put in order.
    """
    asked = decoded.where("product_id is not null").select("product_id", F.col("timestamp").alias("at"), "partition", "offset", "price")
    asked = staged(asked, "asked-prices")
    first, last = [F.timestamp_micros(F.lit(time).cast("long")) for time in asked.agg(F.unix_micros(F.min("at")), F.unix_micros(F.max("at"))).first()]
    # In an array, so that the date is not parsed again for each use.
    priced = history.where(F.col("product_id").isNotNull() & F.col("price").isNotNull()).select(
        "product_id", "order_id", "price", F.explode(F.array(order_instant("order_date"))).alias("since"))
    latest = priced.where(F.col("since") <= last).groupBy("product_id", F.when(F.col("since") > first, F.col("since")).alias("after_first")).agg(
        F.max(F.struct("since", "order_id", "price")).alias("known"))
    events = latest.select("product_id", F.col("known.since").alias("at"), "known").unionByName(asked, allowMissingColumns=True)
    # At one instant the history, without a partition, comes first.
    scanned = with_running(events, "product_id", [F.col(c).asc_nulls_first() for c in ("at", "partition", "offset")],
                           {"in_force": ("max", F.col("known"))}, segments=segments)
    return scanned.where("partition is not null").select(
        "partition", "offset", "product_id", "price", F.col("in_force.price").alias("known_price"), F.col("in_force.since").alias("known_since"),
        (F.col("price") - F.col("in_force.price")).alias("price_difference"))
