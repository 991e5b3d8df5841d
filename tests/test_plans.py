"""Physical plans: no cartesian or nested-loop joins, no row-at-a-time Python,
windows only over the small monthly series or bounded blocks of ids, filters and column pruning in
the Parquet scan, and a fact that is not shuffled to look up its keys."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import data_dir
from tillroll.operators import modelling
from tillroll.operators.modelling import _fact_lines, attach_keys
from tillroll.plans import jobs

FOLDER = data_dir("sf0.001")
JOBS = [
    "clean_lines", "dim_date", "dim_geography", "dim_product", "dim_customer", "fact_sales",
    "vw_daily_revenue", "vw_top_products", "vw_revenue_by_country", "vw_return_rate", "vw_monthly_trend",
    "pareto_top_products", "pareto_curve", "pareto_summary", "country_revenue", "market_concentration",
    "monthly_sales", "monthly_growth", "monthly_trend_yoy", "weekday_sales", "churn_risk",
    "product_return_rates", "rfm_scores", "rfm_cells", "rfm_segment_summary", "executive_summary",
    "approx_country_reach", "profile_table", "null_rates", "raw_quality_report", "cleaning_funnel",
    "check_columns", "check_unique_keys", "check_foreign_keys", "key_collisions_ci", "transform_audit",
]
# Windows are allowed only over the monthly series, one row per month.
SMALL_WINDOWS = {"monthly_growth"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, FOLDER))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"
    if name not in SMALL_WINDOWS:
        for window in re.findall(r"\) Window\b.*?Arguments: (.*?)\n", plan, re.DOTALL):
            assert "windowspecdefinition(_tr_block#" in window, f"{name} plans a window without blocks"


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_text(jobs.churn_risk(spark, FOLDER))
    fact_scan = [block for block in plan.split("\n\n") if "ReadSchema" in block and "invoice_no" in block][0]
    assert "EqualTo(is_return,0)" in fact_scan
    assert "unit_price" not in fact_scan and "loaded_at" not in fact_scan
    assert "PartitionFilters: [isnotnull(load_id" in fact_scan


def test_fact_is_not_shuffled_for_key_lookups(spark):
    lines = jobs.clean(spark, FOLDER)
    keyed = attach_keys(
        _fact_lines(lines),
        modelling.dim_product(lines),
        modelling.dim_customer(lines),
        modelling.dim_geography(lines),
    )
    plan = plan_text(keyed)
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin LeftOuter") == 3


def test_foreign_key_check_reads_the_stored_fact_once(spark):
    from tillroll.operators.validation import check_foreign_keys

    plan = plan_text(check_foreign_keys(jobs.stored_warehouse(spark, FOLDER)))
    assert "SortMergeJoin" not in plan
    scans = [block for block in plan.split("\n\n") if "ReadSchema" in block and "customer_key" in block and "product_key" in block]
    assert len(scans) == 1


def test_the_fact_is_not_stored_to_number_it(spark):
    """Its plan starts at the input file, and reads nothing stored but the dimensions."""
    plan = plan_text(jobs.fact_sales(spark, FOLDER))
    assert "invoice_lines.parquet" in plan
    assert plan.count("SortMergeJoin") == 0
