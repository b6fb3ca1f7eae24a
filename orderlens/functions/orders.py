"""Column expressions over order records.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed into scans and aggregates by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status value (after lower-casing, without trimming) that marks a placed order.
NET_STATUS = "created"
# Status value (after lower-casing, without trimming) that marks a returned order.
RETURNED_STATUS = "returned"

# ISO-8601 instant as orders carry it: date, 'T', time, an optional fraction of
# one to six digits, then 'Z' or a signed HH:MM offset.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# The same layout with a fraction of any length: what an order date must look
# like to be usable as a date at all.
ORDER_DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Spark datetime pattern for the same text; [.SSSSSS] accepts 1 to 6 fraction digits.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_net(status: str | Column = "status") -> Column:
    """True when the status, lower-cased but not trimmed, is 'created'; NULL status is not net."""
    return F.coalesce(F.lower(_col(status)) == F.lit(NET_STATUS), F.lit(False))


def is_returned(status: str | Column = "status") -> Column:
    """True when the status, lower-cased but not trimmed, is 'returned'."""
    return F.coalesce(F.lower(_col(status)) == F.lit(RETURNED_STATUS), F.lit(False))


def net_sales_price(status: str | Column = "status", price: str | Column = "price") -> Column:
    """The revenue a row adds to net totals: its price when net (NULL price stays NULL), else 0.0."""
    return F.when(is_net(status), _col(price).cast("double")).otherwise(F.lit(0.0))


def net_sales_amount(status: str | Column = "status") -> Column:
    """The count a row adds to net totals: 1 when net, else 0."""
    return F.when(is_net(status), F.lit(1)).otherwise(F.lit(0))


def is_iso_instant(text: str | Column = "order_date") -> Column:
    """True when the text has the ISO-8601 instant layout (it may still name an impossible date)."""
    return F.coalesce(_col(text).rlike(ISO_INSTANT_PATTERN), F.lit(False))


def order_instant(text: str | Column = "order_date") -> Column:
    """The instant an ISO-8601 order date denotes; NULL for NULL, other layouts and impossible dates."""
    c = _col(text)
    return F.when(is_iso_instant(c), F.try_to_timestamp(c, F.lit(ISO_INSTANT_FORMAT)))


def has_order_date_layout(text: str | Column = "order_date") -> Column:
    """True when the text is laid out as an ISO-8601 instant (any fraction length)."""
    return F.coalesce(_col(text).rlike(ORDER_DATE_LAYOUT), F.lit(False))


def order_day(text: str | Column = "order_date") -> Column:
    """The calendar day as written in an ISO-8601 order date (no time-zone conversion), else NULL."""
    c = _col(text)
    return F.when(has_order_date_layout(c), F.substring(c, 1, 10))


def is_blank(text: str | Column) -> Column:
    """True for NULL-free text that is empty or only JSON white space (space, tab, CR, LF)."""
    return F.trim(_col(text), F.lit(" \t\r\n")) == F.lit("")
