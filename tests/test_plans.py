"""Physical plan properties that keep the jobs scalable."""

import os

import pytest

from martline.plans import analytics, clean, normalized, reports, star


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    (star, "fact_sales"), (star, "fact_rejects"), (normalized, "norm_orders"),
    (normalized, "norm_order_lines"), (analytics, "monthly_sales_by_category"),
    (analytics, "top_customers_by_market"), (analytics, "customer_running_sales"),
    (reports, "conflicting_order_headers"), (reports, "point_in_time_customer_keys"),
    (clean, "clean_extract"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_pairwise_joins_or_row_udfs(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_top_k_limits_before_the_shuffle(spark, data_root):
    df = analytics.top_customers_by_market(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    _plan(df)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or \
        "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = analytics.loss_making_products(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    _plan(df)
    assert "quantity" not in text and "shipping_cost" not in text
