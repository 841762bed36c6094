"""Jobs without an exact SQL statement, checked against brute-force versions."""

import glob
import math
import os
import random

from pyspark.sql import functions as F

from jewelbox.operators import quality, reports
from jewelbox.operators.customers import market_penetration
from jewelbox.operators.dimensions import dim_product
from jewelbox.operators.order_days import CALENDAR, order_days, over_periods
from jewelbox.plans import jobs
from jewelbox.sources import schemas
from jewelbox.sources.sinks import write_clustered


def test_approx_customers_within_five_percent(spark, odd_dir):
    got = {r.customer_country: r for r in jobs.approx_customers_by_country(spark, odd_dir).collect()}
    paid = jobs._wh(spark, odd_dir).mart_sales_complete.where(F.col("price_usd") > 0)
    exact = {r.customer_country: (r.c, r.n) for r in paid.groupBy("customer_country").agg(
        F.count_distinct("user_id").alias("c"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for country, (c, n) in exact.items():
        assert got[country].exact_lines == n
        assert abs(got[country].approx_customers - c) <= 0.05 * c


def test_order_value_quantiles_rank_within_tolerance(spark, odd_dir):
    got = jobs.order_value_quantiles(spark, odd_dir).collect()
    paid = jobs._wh(spark, odd_dir).mart_sales_complete \
        .where((F.col("price_usd") > 0) & F.col("order_id").isNotNull())
    values = {}
    for r in paid.groupBy("store_country", "order_id").agg(
            F.sum("line_total_usd").cast("double").alias("v")).collect():
        values.setdefault(r.store_country, []).append(r.v)
    assert {(r.store_country, r.q) for r in got} == {(c, q) for c in values for q in (0.5, 0.9, 0.99)}
    for r in got:
        vals = sorted(values[r.store_country])
        n = len(vals)
        assert r.orders == n
        ranks = [i + 1 for i, v in enumerate(vals) if math.isclose(v, r.order_value, rel_tol=1e-12)]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= max(0.01 * n, 1)


def test_market_penetration_by_hand(spark):
    # Made-up visitors, IPs and paying customers.
    ev = spark.createDataFrame([
        ("m1", None, "d1", "u1", None, "1.1.1.1", None, 1, "view", None, None, None, None),
        ("m2", None, "d2", None, None, "1.1.1.1", None, 1, "view", None, None, None, None),
        ("m3", None, "d3", None, None, "2.2.2.2", None, 1, "view", None, None, None, None),
        ("m4", None, "d4", None, None, "9.9.9.9", None, 1, "view", None, None, None, None),
    ], schemas.TRACKING_EVENTS)
    ips = spark.createDataFrame([("1.1.1.1", "DE"), ("2.2.2.2", "FR")],
                                "ip_address string, country_name string")
    mart = spark.createDataFrame([("u1", "DE", 5.0), ("d3", "FR", 0.0)],
                                 "user_id string, customer_country string, price_usd double")
    got = {r.customer_country: r for r in market_penetration(ev, ips, mart).collect()}
    assert (got["DE"].visitors, got["DE"].customers, got["DE"].penetration) == (2, 1, 0.5)
    assert (got["FR"].visitors, got["FR"].customers) == (1, 0)
    assert got[None].visitors == 1 and got["DE"].customer_share == 1.0


def test_quality_report_counts_seeded_faults(spark):
    # Made-up tables with one violation of each kind.
    child = spark.createDataFrame([(1, "a", 5), (2, None, -1), (2, "b", 3), (4, "zz", 1)],
                                  "id int, code string, qty int")
    parent = spark.createDataFrame([("a",), ("b",)], "code string")
    checks = [quality.Check("child", "not_null", "code"),
              quality.Check("child", "unique", "id"),
              quality.Check("child", "expression", "qty", rule="> 0"),
              quality.Check("child", "accepted_values", "code", values=("a", "b")),
              quality.Check("child", "relationship", "code", parent="parent.code", severity="warn")]
    rows = {r.check_name: (r.failing_rows, r.status) for r in quality.quality_report(
        {"child": child, "parent": parent}, checks).collect()}
    assert rows == {"not_null(code)": (1, "ERROR"), "unique(id)": (1, "ERROR"),
                    "qty > 0": (1, "ERROR"), "accepted_values(code)": (1, "ERROR"),
                    "code -> parent.code": (1, "WARN")}


def test_sales_of_unknown_products_warn_whether_or_not_their_key_is_pinned(spark, small_dir):
    fact = jobs.fact_sales_lines(spark, small_dir)
    unknown = fact.where("product_key = -1").count()
    assert unknown == jobs.orphan_audit(spark, small_dir).first().orphan_lines > 0
    for pinned in (True, False):
        products = dim_product(jobs.stage_products(spark, small_dir), pin_unknown=pinned)
        missing = quality.check_relationship(fact, "product_key", products, "product_key", placeholders=(-1,)).collect()
        assert [(r.product_key, r.n) for r in missing] == [(-1, unknown)]
    report = {r.column_name: (r.failing_rows, r.status) for r in jobs.fact_relationship_report(spark, small_dir).collect()}
    assert report["product_key"] == (unknown, "WARN")


def test_clustered_copy_keeps_groups_together(spark, small_dir, scratch):
    mart = jobs._wh(spark, small_dir).mart_sales_complete
    path = os.path.join(scratch, "clustered")
    write_clustered(mart, path, ["customer_country", "category"], ["sales_order_item_key"], 4)
    key = lambda r: ((r.customer_country is None, r.customer_country or ""),
                     (r.category is None, r.category or ""))
    seq = []
    for f in sorted(glob.glob(os.path.join(path, "part-*.parquet"))):
        seq += [key(r) for r in spark.read.parquet(f).select("customer_country", "category").collect()]
    assert seq == sorted(seq) and len(seq) == mart.count()


def test_free_vs_paid_always_two_rows(spark):
    empty = spark.createDataFrame([], "is_free_item boolean, line_total_usd decimal(38,9)")
    rows = reports.free_vs_paid(empty).collect()
    assert [(r.item_type, r.line_items, r.revenue) for r in rows] == [
        ("Paid Items", 0, None), ("Free Items", 0, 0)]


def test_orders_of_any_period_are_counted_exactly(spark):
    rng = random.Random(2)
    ids = [None, "", "007", "7", "-7", "7 ", "x7", "9" * 18, "9" * 19, "9" * 40, "0", "63", "64", "127", "128"] + [
        str(rng.randrange(1, 400)) for _ in range(60)]
    # Made-up sales: an order may stand on several days.
    rows = [(rng.choice([None, "2024-01-31", "2024-02-01", "2025-02-01"]), rng.choice(ids), rng.choice([None, 0, 5]), rng.randint(1, 3))
            for _ in range(900)]
    mart = spark.createDataFrame(rows, "day string, order_id string, price_usd int, quantity int").select(
        F.to_date("day").alias("order_date"), F.month(F.to_date("day")).alias("order_month"), "order_id", "price_usd", "quantity",
        F.col("price_usd").cast("decimal(38,9)").alias("line_total_usd"), *[F.lit(None).cast("int").alias(c) for c in CALENDAR if c != "order_month"])
    paid = mart.where("price_usd > 0")
    for keys in ([], ["order_date"], ["order_month"]):
        got = over_periods(order_days(mart), *keys).collect()
        want = paid.groupBy(*keys).agg(F.count_distinct("order_id").alias("orders"), F.sum("line_total_usd").alias("revenue"),
                                       F.sum("quantity").alias("units")).collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    assert [tuple(r) for r in over_periods(order_days(mart.limit(0))).collect()] == [(0, None, None)]
