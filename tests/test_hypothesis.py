"""Property-based checks on generated order rows: deduplication laws and per-product totals."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators import dedup, sales

SCHEMA = (
    "customer_id string, location string, order_date string, order_id string, price double, "
    "product_id string, seller_id string, status string"
)

text = st.one_of(st.none(), st.sampled_from(["A", "a", "A ", "İzmir", "İzmir", ""]))
status = st.one_of(st.none(), st.sampled_from(["Created", "CREATED", "created", " Created", "Created ", "Returned"]))
price = st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, 10.25]), st.just(float("nan")))
row = st.tuples(text, text, st.one_of(st.none(), st.sampled_from(["2025-01-01", "2025-01-02"])), text, price,
                st.one_of(st.none(), st.sampled_from(["p1", "p2", "P1 "])), text, status)


def _canon(r):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_dedup_and_totals(spark, rows):
    rows = rows + rows[: len(rows) // 2]
    df = spark.createDataFrame(rows, SCHEMA)
    once = dedup.dedup_rows(df).collect()
    distinct = {_canon(r) for r in rows}
    assert sorted(map(_canon, once), key=repr) == sorted(distinct, key=repr)
    twice = dedup.dedup_rows(dedup.dedup_rows(df)).count()
    assert twice == len(once)

    got = {r.product_id: r for r in sales.sales_totals(dedup.dedup_rows(df)).collect()}
    by_product: dict = {}
    for r in {_canon(r): r for r in rows}.values():
        by_product.setdefault(r[5], []).append(r)
    assert set(got) == set(by_product)
    for pid, rs in by_product.items():
        net = [r for r in rs if r[7] is not None and r[7].lower() == "created"]
        g = got[pid]
        assert g.net_sales_amount == len(net) and g.gross_sales_amount == len(rs)
        for total, subset in ((g.net_sales_price, net), (g.gross_sales_price, rs)):
            values = [r[4] for r in subset if r[4] is not None]
            if not values:
                assert total is None
            elif any(math.isnan(v) for v in values):
                assert math.isnan(total)
            else:
                assert math.isclose(total, sum(values), abs_tol=1e-9)
