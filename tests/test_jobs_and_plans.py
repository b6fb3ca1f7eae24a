"""The batch job end to end, its command line, approximate aggregates, catalogue joins and plan shapes."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from compare import diff

from orderlens.datasets import JobSettings
from orderlens.operators import  dedup, prices, sales, stats
from orderlens.plans import queries
from orderlens.plans.batch_job import run_batch_job

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _stage(spark, data_dir: str, scratch: str):
    folder = f"{data_dir}/sf0.01"
    paths = {}
    for table, name in (("order_files", "orders"), ("product_files", "products")):
        target = os.path.join(scratch, name)
        spark.read.parquet(f"{folder}/{table}.parquet").select("line").write.text(target)
        paths[name] = target
    return folder, paths


def test_batch_job_single_file_and_format(spark, data_dir, scratch):
    _, paths = _stage(spark, data_dir, scratch)
    settings = JobSettings(
        target_path=os.path.join(scratch, "report"),
        target_price_behavior_path=os.path.join(scratch, "prices"),
        target_products_path=os.path.join(scratch, "catalogue"),
        target_format="json",
        single_file=True,
    )
    run_batch_job(spark, paths["orders"], paths["products"], settings)
    parts = [f for f in os.listdir(settings.target_products_path) if f.startswith("part-")]
    assert len(parts) == 1 and parts[0].endswith(".json")


def test_batch_job_rejects_undeclared_dataset(spark, scratch):
    settings = JobSettings(
        target_path=os.path.join(scratch, "r"),
        target_price_behavior_path=os.path.join(scratch, "p"),
        target_products_path=os.path.join(scratch, "c"),
        declarations={"orders": [("order_id", "string")]},
    )
    with pytest.raises(KeyError):
        run_batch_job(spark, scratch, scratch, settings)


def test_command_line_requires_both_sources():
    env = dict(os.environ, PYTHONPATH=REPO)
    result = subprocess.run(
        [sys.executable, "-m", "orderlens.plans.batch_job", "--orders-source-file", "x"],
        capture_output=True,
        env=env,
        cwd=REPO,
    )
    assert result.returncode != 0
    assert b"products-source-file" in result.stderr


def test_approximate_median_rank(spark, data_dir):
    orders = dedup.dedup_rows(spark.read.parquet(f"{data_dir}/sf0.01/order_rows.parquet"))
    med = {r.product_id: (r.median_price, r.priced_rows) for r in stats.approx_median_price(orders).collect()}
    prices_by = {}
    for r in orders.select("product_id", "price").collect():
        if r.price is not None and r.price == r.price:
            prices_by.setdefault(r.product_id, []).append(r.price)
    for pid, (m, n) in med.items():
        values = sorted(prices_by.get(pid, []))
        assert n == len(values)
        if not values:
            assert m is None
            continue
        target = -(-len(values) // 2)
        tol = max(1, 0.01 * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == m]
        assert ranks and min(abs(r - target) for r in ranks) <= tol


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_bounded_top_k_and_no_python(spark, data_dir):
    df = queries.product_sales_report(spark, f"{data_dir}/sf0.001")
    text = _plan(df)
    assert "WindowGroupLimit" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_price_scan_broadcasts_only_the_segment_summary(spark, data_dir):
    df = queries.price_changes(spark, f"{data_dir}/sf0.001")
    text = _plan(df)
    assert "RangePartitioning" not in text  # the range exchange ran once, before the checkpoint
    assert "BroadcastExchange" in text


def test_run_command_lists_and_runs(data_dir, scratch):
    env = dict(os.environ, PYTHONPATH=REPO)
    listed = subprocess.run([sys.executable, "-m", "orderlens.plans.run", "--list"], capture_output=True, env=env, cwd=REPO)
    assert listed.returncode == 0 and b"product_sales_report" in listed.stdout
    out = os.path.join(scratch, "report")
    ran = subprocess.run(
        [sys.executable, "-m", "orderlens.plans.run", "sales_totals", "--tables", f"{data_dir}/sf0.001",
         "--out", out, "--local-mode"],
        capture_output=True, env=env, cwd=REPO,
    )
    assert ran.returncode == 0, ran.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(out))
    bad = subprocess.run([sys.executable, "-m", "orderlens.plans.run", "no_such"], capture_output=True, env=env, cwd=REPO)
    assert bad.returncode != 0
