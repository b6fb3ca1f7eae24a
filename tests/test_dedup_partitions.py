"""Repeated rows of tables that are larger than the session's shuffle width is made for."""

from __future__ import annotations

import pytest

from orderlens.datasets import ORDER_SCHEMA
from orderlens.operators import dedup, prices, sequence

ROWS = [("a", 0.0), ("a", -0.0), ("a", None), ("a", None), (None, float("nan")), (None, float("nan")), ("b", 1.0), ("B", 1.0)]


@pytest.mark.parametrize("known", [True, False])
def test_larger_tables_get_more_partitions(spark, monkeypatch, known):
    df = spark.createDataFrame(ROWS, "name string, price double")
    monkeypatch.setattr(sequence, "_estimated_bytes", lambda _df: 640 * 1024 * 1024 if known else 10**18)
    distinct, repeated = dedup.dedup_rows(df), dedup.duplicate_rows(df)
    if known:
        assert distinct.rdd.getNumPartitions() == repeated.rdd.getNumPartitions() == 40
    assert sorted(str(tuple(row)) for row in distinct.collect()) == sorted(
        str(row) for row in [("a", 0.0), ("a", None), (None, float("nan")), ("b", 1.0), ("B", 1.0)])
    assert sorted(str(tuple(row)) for row in repeated.collect()) == sorted(
        str(row) for row in [("a", 0.0, 2), ("a", None, 2), (None, float("nan"), 2)])


def test_price_log_counts_repeated_rows_once(spark):
    """Orders made up for this test; the same instant is written in two ways."""
    rows = [("C", "A", date, order_id, price, product, "S", "Created") for date, order_id, price, product in [
        ("2025-03-01T10:00:00Z", "O1", 5.0, "P1"), ("2025-03-01T12:00:00+03:00", "O2", 4.0, "P1"), ("2025-03-01T10:00:00.000Z", "O1", 5.0, "P1"),
        (None, "O3", 0.0, "P1"), (None, "O3", -0.0, "P1"), ("2025-03-01T10:00:00Z", "O4", 7.0, None), ("2025-03-02T10:00:00Z", "O5", None, None)]]
    orders = spark.createDataFrame(rows * 3, ORDER_SCHEMA)
    log = prices.price_changes_by_instant(orders, segments=3, distinct=True)
    plain = prices.price_changes_by_instant(orders.dropDuplicates(), segments=3)
    expected = [(None, "2025-03-01T10:00:00Z", "rice", 7.0), ("P1", "2025-03-01T10:00:00.000Z", "rice", 5.0), ("P1", "2025-03-01T12:00:00+03:00", "rice", 4.0)]
    assert sorted(map(tuple, log.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str) == sorted(expected, key=str)
    assert sequence.segment(orders, "product_id", prices.price_order(), 3, distinct=True).count() == 6
