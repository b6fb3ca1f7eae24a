"""Analyses that count, compare or group without handling more rows than they need."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os

from orderlens.datasets import ORDER_COLUMNS, ORDER_SCHEMA
from orderlens.operators import messages, prices

MESSAGES = "partition int, offset long, timestamp timestamp, value binary"


def order(**fields) -> tuple:
    """An order made up for these tests."""
    made = {"order_date": "2025-03-01T00:00:00Z", "price": 1.0, "product_id": "P1", "status": "Created"} | fields
    return tuple(made.get(c) for c in ORDER_COLUMNS)


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_messages_are_parsed_once_whatever_is_asked_of_them(spark):
    rows = spark.createDataFrame([(0, 0, None, b'{"product_id":"P1","price":2.5}'), (0, 1, None, b"[]"), (0, 2, None, None)], MESSAGES)
    decoded = messages.decode_orders(rows)
    assert [(r.offset, r.product_id, r.price) for r in decoded.orderBy("offset").collect()] == [(0, "P1", 2.5), (1, None, None), (2, None, None)]
    assert plan_of(decoded.where("product_id is not null and status is null")).count("from_json") == 1


def test_only_orders_that_can_be_in_force_are_put_in_order(spark, monkeypatch):
    def at(hour: int) -> dt.datetime:
        return dt.datetime(2025, 3, 1, hour)

    history = [order(order_id=f"O{h}", order_date=f"2025-03-01T{h:02}:00:00Z", price=float(h)) for h in range(24)]
    history += [order(order_id="O10", order_date="2025-03-01T10:00:00Z", price=99.0), order(product_id="P2", order_date="2025-03-01T23:00:00Z")]
    asked = [(0, n, at(hour), json.dumps({"product_id": product, "price": 1.0}).encode())
             for n, (hour, product) in enumerate([(10, "P1"), (12, "P1"), (12, "P2"), (11, "P3")])]
    ordered = []
    scan = prices.with_running
    monkeypatch.setattr(prices, "with_running", lambda events, *args, **named: ordered.append(events.count()) or scan(events, *args, **named))
    decoded = messages.decode_orders(spark.createDataFrame(asked, MESSAGES), keep=["partition", "offset", "timestamp"])
    found = prices.checked_order_prices(decoded, spark.createDataFrame(history, ORDER_SCHEMA)).orderBy("offset").collect()
    assert [(r.known_price, r.known_since) for r in found] == [(99.0, at(10)), (12.0, at(12)), (None, None), (None, None)]
    assert ordered == [len(asked) + 3]  # the orders of 10, 11 and 12 o'clock
