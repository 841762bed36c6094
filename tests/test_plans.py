"""Whole-warehouse builds, gating, publishing and stored layouts."""

import os
import re

import pytest
from pyspark.sql import functions as F

from events_fixture import domains_df, events_df, ips_df, products_df, rates_df
from jewelbox.operators import quality
from jewelbox.plans import jobs
from jewelbox.plans.warehouse import (Warehouse, build_warehouse,
                                      publish_fact_if_valid, rebuild_selected)
from jewelbox.session import materialize
from jewelbox.sources import Sources, load_sources


def _sources(spark, events=None):
    return Sources(events if events is not None else events_df(spark), products_df(spark),
                   ips_df(spark), rates_df(spark), domains_df(spark))


def _below(plan: str, node: str) -> str:
    """The part of a printed plan under its first node of that name."""
    lines = plan.splitlines()
    depth = [re.search(r"[A-Za-z]", line).start() for line in lines]
    at = next(i for i, line in enumerate(lines) if node in line)
    end = next((i for i in range(at + 1, len(lines)) if depth[i] <= depth[at]), len(lines))
    return "\n".join(lines[at + 1:end])


def test_catalog_columns_are_joined_after_the_mart_is_shuffled_by_day(spark):
    wh = Warehouse(_sources(spark))
    for name in ("dim_product", "dim_location", "dim_customer", "fact_sales_lines"):
        wh.overrides[name] = materialize(wh.model(name), name)
    size = int(str(wh.model("dim_product")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    want = sorted(map(str, wh.mart_sales_complete.collect()))
    before = spark.conf.get(limit)
    spark.conf.set(limit, str(size // 3))  # the planner alone would shuffle the lines by product
    try:
        mart = Warehouse(wh.sources, overrides=wh.overrides).mart_sales_complete
        plan = mart._jdf.queryExecution().optimizedPlan().toString()
        assert "product_name" in plan and "product_name" not in _below(plan, "RebalancePartitions")
        assert sorted(map(str, mart.collect())) == want
    finally:
        spark.conf.set(limit, before)


def test_verdict_counts_warnings_apart():
    warn = quality.Check("fact_sales_lines", "relationship", "product_key", severity="warn")
    err = quality.Check("fact_sales_lines", "not_null", "user_id")
    v = quality.Verdict([(warn, 3), (err, 0)])
    assert (v.errors, v.warnings) == (0, 1)
    assert quality.Verdict([(warn, 3), (err, 2)]).errors == 1


def test_rebuild_selected_reads_stored_upstream(spark, scratch):
    ev = events_df(spark).where(F.col("time_stamp").isNotNull())
    src = _sources(spark, ev)
    build_warehouse(src, scratch, gate=False)
    res = rebuild_selected(spark, src, scratch, "dim_customer", "downstream")
    assert set(res.row_counts) == {"dim_customer", "mart_sales_complete"}


def test_build_job_counts_match_models(spark, small_dir):
    counts = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, small_dir).collect()}
    wh = Warehouse(load_sources(spark, small_dir))
    assert counts["fact_sales_lines"] == wh.fact_sales_lines.count()
    assert counts["dim_date"] == 4017


def test_plans_have_no_python_udf_or_cartesian_product(spark, small_dir):
    wh = Warehouse(load_sources(spark, small_dir))
    for name in ("mart_sales_complete", "fact_sales_lines", "dim_store", "dim_customer"):
        plan = wh.model(name)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    src = load_sources(spark, small_dir)
    a = Warehouse(src).mart_sales_complete.agg(F.sum("line_total_usd"), F.count("*")).first()
    ev = src.tracking_events.repartition(7, "store_id")
    b = Warehouse(Sources(ev, src.products_raw, src.ip_locations, src.currency_rates,
                          src.domain_countries)).mart_sales_complete \
        .agg(F.sum("line_total_usd"), F.count("*")).first()
    assert a == b


def test_staging_filters_and_columns_reach_the_scan(spark, small_dir):
    from jewelbox.operators.staging import stage_sales_lines
    events = load_sources(spark, small_dir).tracking_events
    plan = stage_sales_lines(events).select("order_id", "price_original") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(collection,checkout_success)" in plan and "IsNotNull(order_id)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "user_agent" not in scan and "referrer_url" not in scan


def test_reports_join_only_the_dimensions_they_read(spark, small_dir):
    from jewelbox.operators.order_days import order_days
    from jewelbox.operators.reports import monthly_revenue
    mart = Warehouse(load_sources(spark, small_dir)).mart_sales_complete
    report = monthly_revenue(order_days(mart))._jdf.queryExecution().optimizedPlan().toString()
    full = mart._jdf.queryExecution().optimizedPlan().toString()
    # Monthly revenue needs only the rate lookup and the calendar.
    assert report.count("Join") == 2 and full.count("Join") > 6
