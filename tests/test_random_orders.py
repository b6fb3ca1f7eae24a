"""The sales report and price log against a plain-Python computation on generated orders."""

from __future__ import annotations

import math
import random

import pytest

from orderlens.operators import dedup, prices, sales

SCHEMA = (
    "customer_id string, location string, order_date string, order_id string, price double, "
    "product_id string, seller_id string, status string"
)


def _orders(seed: int, n: int = 120):
    # Made-up orders: a hot product, NULLs everywhere, NaN prices, tied dates and exact copies.
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        row = (
            rng.choice(["C1", "C2", None]),
            rng.choice(["A", "B", "b", "A ", None]),
            rng.choice([f"2025-01-0{d}T10:00:00.000Z" for d in range(1, 7)] + [None]),
            rng.choice(["O1", "O2", "O3", None]),
            rng.choice([1.0, 2.5, 2.5, 0.0, -1.0, float("nan"), None]),
            rng.choice(["hot", "hot", "hot", "p", "q", None]),
            rng.choice(["S1", "S2", None]),
            rng.choice(["Created", "CREATED", " Created", "Returned", None]),
        )
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    return rows


def _key(v):
    return (v is not None, v if v is not None else "")


def _expected_report(rows):
    distinct = {tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r): r for r in rows}
    by_product: dict = {}
    for r in distinct.values():
        if r[5] is not None:
            by_product.setdefault(r[5], []).append(r)
    out = {}
    for pid, rs in by_product.items():
        net = [r for r in rs if r[7] is not None and r[7].lower() == "created"]
        def total(xs):
            vals = [x[4] for x in xs if x[4] is not None]
            return sum(vals) if vals else None
        newer = lambda r: sum(1 for s in rs if _key(s[2]) > _key(r[2]))
        recent = [r[4] for r in rs if newer(r) < 5 and r[4] is not None]
        avg = sum(recent) / len(recent) if recent else (None if len(rs) == 1 else 0.0)
        counts: dict = {}
        for r in rs:
            if r[1] is not None:
                counts[r[1]] = counts.get(r[1], 0) + 1
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0] if counts else None
        out[pid] = (len(net), total(net), len(rs), total(rs), avg, top)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_report_matches_plain_computation(spark, seed):
    rows = _orders(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        r.product_id: (r.net_sales_amount, r.net_sales_price, r.gross_sales_amount, r.gross_sales_price,
                       r.avg_sales_amount_last_5_selling_days, r.top_selling_location)
        for r in sales.product_sales_report(dedup.dedup_rows(df)).collect()
    }
    expected = _expected_report(rows)
    assert set(got) == set(expected)
    for pid, values in expected.items():
        assert all(_close(a, b) for a, b in zip(got[pid], values)), (pid, got[pid], values)


@pytest.mark.parametrize("seed", [21, 22])
def test_price_log_matches_plain_computation(spark, seed):
    rows = _orders(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        (
            ((r.product_id or ""), r.order_date or "", r.change, "NaN" if r.price != r.price else r.price)
            for r in prices.price_changes(dedup.dedup_rows(df), segments=4).collect()
        ),
        key=repr,
    )
    distinct = list({tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r): r for r in rows}.values())
    order = lambda r: tuple(_key(v if not (isinstance(v, float) and math.isnan(v)) else float("inf"))
                            for v in (r[2], r[3], r[4], r[0], r[1], r[6], r[7]))
    expected = []
    groups: dict = {}
    for r in distinct:
        groups.setdefault(r[5], []).append(r)
    for pid, rs in groups.items():
        prev = 0.0
        for r in sorted(rs, key=order):
            price = r[4]
            if price is not None and prev is not None:
                nan_p, nan_q = math.isnan(price), math.isnan(prev)
                differ = (nan_p != nan_q) or (not nan_p and price != prev)
                if differ:
                    up = nan_p or (not nan_q and price > prev)
                    expected.append((pid or "", r[2] or "", "rice" if up else "fall", "NaN" if nan_p else price))
            prev = price
    assert got == sorted(expected, key=repr)
