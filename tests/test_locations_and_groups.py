"""Standard names of locations, groups of linked ids, and products described twice."""

from __future__ import annotations

import random
import unicodedata

from orderlens.operators import locations
from orderlens.operators.groups import linked_groups


def test_orders_get_the_standard_name_of_their_place(spark):
    spellings = ["Işıklar"] * 3 + ["IŞIKLAR ", unicodedata.normalize("NFD", "Işıklar"), "Isıklar", "şarköy", "Şarköy", "", "  ", None]
    orders = spark.createDataFrame([(x, n) for n, x in enumerate(spellings)], "location string, n int")
    standards = locations.standard_locations(orders)
    found = {row["location"]: (row["standard_location"], row["row_count"]) for row in standards.collect()}
    assert found["IŞIKLAR "] == ("Işıklar", 1) and found["Işıklar"] == ("Işıklar", 3) and found["Isıklar"] == ("Isıklar", 1)
    assert found["şarköy"] == found["Şarköy"] == ("Şarköy", 1) and found["  "] == ("", 1)
    named = locations.with_standard_locations(orders, standards).orderBy("n").collect()
    assert [row["location"] for row in named] == ["Işıklar"] * 5 + ["Isıklar", "Şarköy", "Şarköy", "", "", None]


def test_linked_groups_follow_long_chains(spark):
    rng = random.Random(3)
    chain = [(f"a{n:03d}", f"a{n + 1:03d}") for n in range(150)]
    star = [("m", f"s{n}") for n in range(50)]
    links = [x if rng.random() < 0.5 else x[::-1] for x in chain + star] + [("z", "z"), (None, "a000"), ("y", None)] + chain[:5]
    found = dict(map(tuple, linked_groups(spark.createDataFrame(links, "a string, b string")).collect()))
    assert found == {**{f"a{n:03d}": "a000" for n in range(151)}, "m": "m", **{f"s{n}": "m" for n in range(50)}, "z": "z"}
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0
