"""Decoding and inspecting order messages from the order topic.

Messages carry the standard topic columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``); ``value`` holds one
order as UTF-8 JSON.  All functions work on batch and streaming frames alike,
except where noted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.datasets import ORDER_COLUMNS, ORDER_SCHEMA, STRICT_ORDER_COLUMNS
from orderlens.functions.json import field_type_ok, finite, is_one_value, one_value, record_fields
from orderlens.functions.orders import order_instant
from orderlens.operators.sequence import with_running

MESSAGE_KEYS = ["partition", "offset"]


def message_text(value: str | Column = "value") -> Column:
    """The message value as text (UTF-8)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def decode_orders(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode each message leniently into the eight order fields.

    Field names match exactly, missing fields are NULL, extra fields are
    ignored, numbers in text fields keep their text and a quoted ``"NaN"``
    price is NaN, any other quoted price NULL.  A NULL, empty, broken, ``null``
    or array value, or text after the object, gives all eight fields NULL;
    redelivered copies give their own rows.

    Each message is parsed once.  Selected from the parsed text itself, every field, and
    every later filter on one, would parse it again; ``explode`` keeps them apart from it.
    """
    keep = MESSAGE_KEYS if keep is None else keep
    parsed = messages.select(*keep, F.explode(F.array(F.from_json(one_value(message_text()), ORDER_SCHEMA))).alias("_record"))
    fields = {c: F.col("_record")[c] for c in ORDER_COLUMNS}
    fields["price"] = finite(fields["price"])
    return parsed.select(*keep, *[value.alias(c) for c, value in fields.items()])


def decode_orders_strict(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep only messages that are one complete, well-typed order; decode them into seven fields.

    A kept value is one JSON object holding every field of the strict order
    record (names matched exactly), with ``price`` a JSON number or null and
    the other fields JSON strings or null.  Extra fields, ``product_id``
    included, are ignored.
    """
    keep = MESSAGE_KEYS if keep is None else keep
    # One parse gives every field as a VARIANT: SQL NULL when absent (or when
    # the value is not an object), a VARIANT of type VOID when JSON null.
    single = messages.where(is_one_value(message_text()))
    parsed = single.select(*keep, record_fields(message_text(), STRICT_ORDER_COLUMNS).alias("_f"))
    field = {c: F.col(f"_f.{c}") for c in STRICT_ORDER_COLUMNS}
    complete = [field[c].isNotNull() & field_type_ok(field[c], c == "price") for c in STRICT_ORDER_COLUMNS]
    kept = parsed.where(reduce(lambda a, b: a & b, complete))
    types = {f.name: f.dataType.simpleString() for f in ORDER_SCHEMA.fields}
    return kept.select(*keep, *[F.variant_get(field[c], "$", types[c]).alias(c) for c in STRICT_ORDER_COLUMNS])


def distinct_decoded_orders(decoded: DataFrame) -> DataFrame:
    """Each distinct decoded order record once, whatever its partition, offset or time."""
    return decoded.select(*ORDER_COLUMNS).dropDuplicates()


def message_redeliveries(messages: DataFrame) -> DataFrame:
    """Values delivered two or more times, with their number of copies and first record time.

    Grouping on the raw bytes combines copies on the map side, so even a value
    repeated very often leaves each task as one row.
    """
    present = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    grouped = present.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp")
    )
    return grouped.where(F.col("copies") >= 2).select(
        message_text("value").alias("value_text"), "copies", "first_timestamp"
    )


def _seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond (subtract first, then scale)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def message_lateness(decoded_with_time: DataFrame) -> DataFrame:
    """Per message whose order date parses: record time minus order instant, in seconds."""
    instant = order_instant("order_date")
    rows = decoded_with_time.withColumn("_instant", instant).where(F.col("_instant").isNotNull())
    return rows.select(
        "partition",
        "offset",
        "order_id",
        _seconds_between(F.col("timestamp"), F.col("_instant")).alias("lag_seconds"),
    )


def out_of_order_messages(messages: DataFrame, segments: int | None = None) -> DataFrame:
    """Messages whose record time is behind a message stored before them in the same partition.

    ``behind_seconds`` is the latest earlier timestamp minus the message's own.
    The running maximum is computed by a balanced ordered scan, so a topic
    partition holding most of the messages is still split across tasks.
    """
    keyed = messages.select(
        "topic", "partition", "offset", "timestamp",
        F.struct(F.col("topic"), F.col("partition")).alias("_tp"),
    )
    scanned = with_running(
        keyed,
        "_tp",
        [F.col("offset").asc_nulls_first()],
        {"_latest_before": ("max", F.col("timestamp"))},
        inclusive=False,
        segments=segments,
    )
    late = scanned.where(F.col("_latest_before") > F.col("timestamp"))
    return late.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        _seconds_between(F.col("_latest_before"), F.col("timestamp")).alias("behind_seconds"),
    )


def late_message_drops(
    decoded: DataFrame,
    delay_seconds: int = 20,
    size: str = "5 minutes",
    slide: str = "1 minute",
    segments: int | None = None,
) -> DataFrame:
    """Per location: messages a watermarked window stream on order time drops as too late.

    The stream windows each message on its order's own instant (its
    ``order_date``) and sees messages in the order they reached the topic
    (record time, then partition and offset).  The watermark a message meets is
    the latest order instant among messages that arrived before it, minus
    ``delay_seconds``; each of its windows whose end is at or behind the
    watermark is already closed and leaves the message out.

    ``late_messages`` counts messages left out of every window they fall in,
    ``dropped_window_rows`` counts (message, window) pairs left out, and
    ``max_behind_seconds`` is the largest gap between the watermark and a
    dropped message's order instant.  Messages without a parsable date have no
    event time and are not counted.  The running maximum over arrival order is
    a balanced ordered scan, so the whole topic is one group without being one
    task.
    """
    timed = decoded.withColumn("_event", order_instant("order_date")).withColumn("_all", F.lit(1))
    scanned = with_running(
        timed,
        "_all",
        [F.col("timestamp").asc_nulls_first(), F.col("partition").asc_nulls_first(), F.col("offset").asc_nulls_first()],
        {"_latest_before": ("max", F.col("_event"))},
        inclusive=False,
        segments=segments,
    )
    watermark = F.col("_latest_before") - F.make_dt_interval(secs=F.lit(delay_seconds))
    # A window ends after the instants in it, so only messages behind the watermark can have a closed one.
    windows = scanned.where(F.col("_event") < watermark).select(
        "partition", "offset", "location", "_event",
        watermark.alias("_watermark"),
        F.window("_event", size, slide).alias("_window"),
    )
    per_message = windows.groupBy("partition", "offset", "location", "_event", "_watermark").agg(
        F.count(F.lit(1)).alias("_windows"),
        F.count_if(F.col("_window.end") <= F.col("_watermark")).alias("_closed"),
    )
    late = per_message.where(F.col("_closed") > 0)
    return late.groupBy("location").agg(
        F.count_if(F.col("_closed") == F.col("_windows")).alias("late_messages"),
        F.sum("_closed").alias("dropped_window_rows"),
        F.max(_seconds_between(F.col("_watermark"), F.col("_event"))).alias("max_behind_seconds"),
    )
