"""Column-level functions (built-in Spark expressions only)."""

from orderlens.functions.orders import (
    ISO_INSTANT_FORMAT,
    ISO_INSTANT_PATTERN,
    ORDER_DATE_LAYOUT,
    has_order_date_layout,
    is_blank,
    is_iso_instant,
    is_net,
    is_returned,
    net_sales_amount,
    net_sales_price,
    order_day,
    order_instant,
)

__all__ = [
    "ISO_INSTANT_FORMAT",
    "ISO_INSTANT_PATTERN",
    "ORDER_DATE_LAYOUT",
    "has_order_date_layout",
    "is_blank",
    "is_iso_instant",
    "is_net",
    "is_returned",
    "net_sales_amount",
    "net_sales_price",
    "order_day",
    "order_instant",
]
