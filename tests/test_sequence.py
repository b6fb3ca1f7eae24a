"""The balanced ordered scan against a brute-force computation, for any segment count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators.sequence import with_previous, with_running


def _data(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holding most rows, a few small ones and a NULL group.
        g = rng.choice(["hot"] * 6 + ["a", "b", None])
        v = rng.choice([None, 1.0, 2.0, 3.0, float(rng.randint(0, 9))])
        rows.append((g, rng.randint(0, 40), i, v))
    return rows


def _brute(rows, inclusive: bool):
    by_group: dict = {}
    for g, k, i, v in rows:
        by_group.setdefault(g, []).append((k, i, v))
    prev, run_sum, run_max = {}, {}, {}
    for g, items in by_group.items():
        items.sort()
        s, m, last = 0.0, None, "first"
        for k, i, v in items:
            prev[i] = 0.0 if last == "first" else last
            if inclusive:
                s += v or 0.0
                m = v if m is None else (m if v is None else max(m, v))
            run_sum[i], run_max[i] = s, m
            if not inclusive:
                s += v or 0.0
                m = v if m is None else (m if v is None else max(m, v))
            last = v
    return prev, run_sum, run_max


@pytest.mark.parametrize("segments", [1, 3, 8])
@pytest.mark.parametrize("seed", [1, 2])
def test_previous_value_matches_brute_force(spark, seed, segments):
    rows = _data(seed)
    df = spark.createDataFrame(rows, "g string, k int, i int, v double")
    order = [F.col("k"), F.col("i")]
    got = {r.i: r.prev for r in with_previous(df, "g", order, "v", "prev", 0.0, segments).collect()}
    expected, _, _ = _brute(rows, True)
    assert got == expected


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("segments", [1, 4, 9])
def test_running_sum_and_max_match_brute_force(spark, inclusive, segments):
    rows = _data(7)
    df = spark.createDataFrame(rows, "g string, k int, i int, v double")
    order = [F.col("k").asc_nulls_first(), F.col("i").asc()]
    out = with_running(
        df, "g", order, {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))}, inclusive=inclusive, segments=segments
    )
    got = {r.i: (r.s, r.m) for r in out.collect()}
    _, run_sum, run_max = _brute(rows, inclusive)
    assert set(got) == set(run_sum)
    for i, (s, m) in got.items():
        assert s == pytest.approx(run_sum[i])
        assert m == run_max[i]


def test_descending_order_positions(spark):
    rows = _data(3)
    df = spark.createDataFrame(rows, "g string, k int, i int, v double")
    order = [F.col("k").desc_nulls_last(), F.col("i").asc()]
    out = with_running(df, "g", order, {"pos": ("sum", F.lit(1))}, segments=5)
    got = {}
    for r in out.collect():
        got.setdefault(r.g, []).append((-r.k, r.i, r.pos))
    for items in got.values():
        items.sort()
        assert [p for _, _, p in items] == list(range(1, len(items) + 1))


def test_segment_count_follows_data_size(spark, monkeypatch):
    from orderlens.operators import sequence

    df = spark.range(10)
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sequence.default_segments(df) == width
    monkeypatch.setattr(sequence, "_estimated_bytes", lambda _df: 100 * sequence.TARGET_SEGMENT_BYTES)
    assert sequence.default_segments(df) == max(width, 100)
    monkeypatch.setattr(sequence, "_estimated_bytes", lambda _df: 10**18)
    monkeypatch.setattr(sequence, "TARGET_SEGMENT_ROWS", 1)
    assert sequence.default_segments(df) == max(width, 10)  # no such estimate is believed; the rows are counted


def test_hot_product_is_split_across_segments(spark):
    from orderlens.operators.sequence import _SEG, segment

    # One product holds about 80% of the rows and a third of all rows share one date.
    rows = []
    for i in range(6000):
        if i % 3 == 0:
            rows.append(("hot", "2025-01-01", i))
        elif i % 5 != 0:
            rows.append(("hot", f"2025-01-{i % 28 + 1:02d}", i))
        else:
            rows.append((f"p{i % 50}", f"2025-01-{i % 28 + 1:02d}", i))
    df = spark.createDataFrame(rows, "product_id string, order_date string, i int")
    segments = 12
    seg = segment(df, "product_id", [F.col("order_date").asc(), F.col("i").asc()], segments)
    sizes = {r[_SEG]: r["count"] for r in seg.groupBy(_SEG).count().collect()}
    hot = seg.where(F.col("product_id") == "hot").select(_SEG).distinct().count()
    assert hot >= segments // 2
    assert max(sizes.values()) <= 2 * len(rows) / segments


def test_empty_input(spark):
    df = spark.createDataFrame([], "g string, k int, v double")
    order = [F.col("k")]
    assert with_previous(df, "g", order, "v", "prev", 0.0, 4).count() == 0
    out = with_running(df, "g", order, {"s": ("sum", F.col("v"))}, segments=4)
    assert out.count() == 0 and "s" in out.columns


@pytest.mark.parametrize("segments", [1, 3, 7, 13])
def test_running_peers_match_range_frame(spark, segments):
    from orderlens.operators.sequence import with_running_peers

    rows = _data(5, 400)
    df = spark.createDataFrame(rows, "g string, k int, i int, v double")
    out = with_running_peers(
        df, "g", [F.col("k").desc_nulls_last(), F.col("i").asc()], ["k"], [F.col("k").desc_nulls_last()],
        {"s": F.col("v"), "c": F.col("v").isNotNull().cast("long")}, position="pos", group_count="n",
        segments=segments,
    )
    got = {r.i: (r.s, r.c, r.pos, r.n) for r in out.collect()}
    by_group: dict = {}
    for g, k, i, v in rows:
        by_group.setdefault(g, []).append((k, i, v))
    for g, items in by_group.items():
        ordered = sorted(items, key=lambda t: (-t[0], t[1]))
        for pos, (k, i, v) in enumerate(ordered, start=1):
            frame = [x for x in items if x[0] >= k]
            s = sum(x[2] or 0.0 for x in frame)
            c = sum(1 for x in frame if x[2] is not None)
            gs, gc, gp, gn = got[i]
            assert gs == pytest.approx(s) and gc == c and gp == pos and gn == len(items), (g, k, i)


def test_running_peers_with_null_keys(spark):
    from orderlens.operators.sequence import with_running_peers

    rows = [(g, (None if k % 7 == 0 else k), i, v) for g, k, i, v in _data(9, 300)]
    df = spark.createDataFrame(rows, "g string, k int, i int, v double")
    out = with_running_peers(
        df, "g", [F.col("k").desc_nulls_last(), F.col("i").asc()], ["k"], [F.col("k").desc_nulls_last()],
        {"s": F.col("v")}, position="pos", group_count="n", segments=6,
    )
    got = {r.i: (r.s, r.pos, r.n) for r in out.collect()}

    def newer_or_equal(x, k):
        return True if k is None else (x is not None and x >= k)

    by_group: dict = {}
    for g, k, i, v in rows:
        by_group.setdefault(g, []).append((k, i, v))
    for items in by_group.values():
        ordered = sorted(items, key=lambda t: (t[0] is None, -(t[0] or 0), t[1]))
        for pos, (k, i, v) in enumerate(ordered, start=1):
            s = sum(x[2] or 0.0 for x in items if newer_or_equal(x[0], k))
            assert got[i][0] == pytest.approx(s) and got[i][1] == pos and got[i][2] == len(items)


def test_scan_moves_rows_to_their_segment_once(spark):
    df = spark.createDataFrame(_data(3), "g string, k int, i int, v double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scanned = with_previous(df, "g", [F.col("k"), F.col("i")], "v", "prev", 0.0, 5)
        plan = scanned._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_window = plan.split("SortMergeJoin")[1].split("Window")[0]
    assert "Exchange" not in by_window  # the join takes the rows where the window left them
    assert "shufflepartitionidpassthrough" in plan


def test_running_sums_compute_each_window_once(spark, monkeypatch):
    from orderlens.operators import sequence

    written = []
    monkeypatch.setattr(sequence, "_written", lambda df, path, write=sequence._written: written.append(df) or write(df, path))
    df = spark.createDataFrame(_data(4), "g string, k int, i int, v double")
    by_k = [F.col("k").asc_nulls_first()]
    out = sequence.with_running_peers(df, "g", [*by_k, F.col("i")], ["k"], by_k, {"total": F.col("v")}, "position", "rows", 5)
    plans = [x._jdf.queryExecution().optimizedPlan().toString() for x in (*written, out)]
    assert [x.count("+- Window") > 0 for x in plans] == [True, True, False]  # the rows, one row per segment, the result
    assert "repartition" not in plans[2].lower()


def test_running_sums_sort_the_rows_once(spark, monkeypatch):
    from orderlens.operators import sequence

    plans, written = [], sequence._written
    monkeypatch.setattr(
        sequence, "_written", lambda df, path: plans.append(df._jdf.queryExecution().executedPlan().toString()) or written(df, path))
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 2.0), ("a", 2, 4.0), ("b", 2, None)], "g string, k int, v double")
    newest = [F.col("k").desc()]
    out = sequence.with_running_peers(df, "g", [*newest, F.col("v")], ["k"], newest, {"total": F.col("v")}, segments=3)
    assert sorted((r.g, r.k, r.total) for r in out.collect()) == [("a", 1, 7.0), ("a", 1, 7.0), ("a", 2, 4.0), ("b", 2, 0.0)]
    assert plans[0].count("Sort [") == 1
