"""Products bought together and active customers, against plain counts."""

from __future__ import annotations

import datetime as dt
import random
from itertools import permutations

from pyspark.sql import functions as F

from orderlens.operators import customers

COLUMNS = "customer_id string, product_id string, status string, order_date string, price double"


def test_bought_together_with_one_huge_customer(spark):
    rng = random.Random(1)
    rows = [(f"C{rng.randrange(40)}", f"P{rng.randrange(30)}", rng.choice(["Created", "CREATED", "Returned", " Created", None]), None, 1.0) for _ in range(900)]
    rows += [("hot", f"P{n}", "created", None, 1.0) for n in range(200)] * 2
    rows += [(None, "P1", "created", None, 1.0), ("C1", None, "created", None, 1.0)]
    baskets: dict = {}
    for customer, product, status, _, _ in rows:
        if customer and product and (status or "").lower() == "created":
            baskets.setdefault(customer, set()).add(product)
    shared: dict = {}
    for basket in baskets.values():
        for a, b in permutations(basket, 2):
            shared.setdefault(a, {}).setdefault(b, 0)
            shared[a][b] += 1
    expected = {(a, rank, b, n) for a, others in shared.items() for rank, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:10], 1)}
    assert set(map(tuple, customers.bought_together(spark.createDataFrame(rows, COLUMNS)).collect())) == expected


def test_active_customers_from_summaries_of_two_batches(spark):
    rng = random.Random(2)
    first = dt.date(2025, 3, 1)
    rows = []
    for _ in range(20_000):
        day = first + dt.timedelta(days=rng.choice([0, 1, 2, 6, 7, 20, 36, 60]))
        rows.append((f"C{rng.randrange(4000)}", "P", rng.choice(["Created", "Returned"]), f"{day}T10:00:00.000+03:00", 1.0))
    rows += [("C1", "P", "Created", "01/03/2025 10:00", 1.0), ("C1", "P", "Created", "2025-02-30T10:00:00Z", 1.0), (None, "P", "Created", f"{first}T10:00:00Z", 1.0)]
    orders = spark.createDataFrame(rows, COLUMNS)
    late = F.xxhash64("customer_id", "order_date") % 3 == 0
    stored = customers.daily_customers(orders.where(late))
    summaries = customers.merged_summaries(stored, customers.daily_customers(orders.where(~late | F.col("customer_id").isNull())))
    placed = {}
    for customer, _, status, date, _ in rows[:-3]:
        if status == "Created":
            placed.setdefault(dt.date.fromisoformat(date[:10]), set()).add(customer)
    found = {row["order_day"]: row for row in customers.active_customers(summaries).collect()}
    assert set(found) == set(map(str, placed))
    for day in placed:
        for days in (1, 7, 30):
            exact = len(set().union(*[x for other, x in placed.items() if 0 <= (day - other).days < days]))
            assert abs(found[str(day)][f"customers_{days}d"] - exact) <= max(2, 0.1 * exact)
