"""Staging, catalog and geolocation jobs on small made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F

from events_fixture import domains_df, events_df, ips_df, products_df, rates_df
from jewelbox.operators import catalog, geo, staging
from jewelbox.operators.dimensions import dim_customer, dim_store, store_attributes
from jewelbox.sources import Sources


def test_checkout_lines_flatten_and_clean(spark):
    lines = staging.stage_sales_lines(events_df(spark), keep=("cart_position",))
    rows = lines.orderBy("mongo_id", "cart_position").collect()
    # e1 twice (repeat rows count each time), e2 three lines, e5 one valid line.
    assert [(r.mongo_id, r.cart_position) for r in rows] == [
        ("e1", 0), ("e1", 0), ("e1", 1), ("e1", 1), ("e2", 0), ("e2", 1), ("e2", 2), ("e5", 5)]
    e1 = rows[0]
    assert e1.user_id == "u1" and e1.price_original == 500.0 and e1.currency_code == "USD"
    assert e1.event_ts == dt.datetime(2020, 6, 4, 10, 21, 32) and e1.order_date == dt.date(2020, 6, 4)
    e2 = rows[4]
    assert e2.user_id == "d2" and e2.current_url is None and e2.referrer_url is None
    assert [r.price_original for r in rows[4:7]] == [199.99, 149.5, 0.0]
    e5 = rows[7]
    assert e5.user_id == "" and e5.currency_code == "PLN" and e5.price_original == 1234.56
    assert e5.event_ts is None and e5.order_date is None


def test_every_checkout_line_is_staged_or_quarantined(spark):
    ev = events_df(spark)
    staged = staging.stage_sales_lines(ev).count()
    quarantined = staging.quarantine_sales_lines(ev)
    total = staging.checkout_lines(ev).count()
    assert staged + quarantined.count() == total
    reasons = dict(quarantined.groupBy("reason").count().collect())
    assert reasons == {"bad_quantity": 2, "bad_product": 2, "bad_price": 1}


def test_stage_products_dedupes_and_adds_unknown_member(spark):
    out = {r.product_id: r for r in catalog.stage_products(products_df(spark)).collect()}
    assert set(out) == {100, 200, 300, -1}
    assert out[100].min_price_original == 10.0 and out[100].price_currency == "EUR"
    assert out[200].product_name == "Unknown Product" and out[200].sku == "UNKNOWN"
    assert out[200].price_currency == "USD" and out[300].price_currency == "EUR"
    assert out[-1].product_name == "Unknown / Discontinued Product"


def test_stage_ip_locations_keeps_one_row_per_ip(spark):
    out = {r.ip_address: r for r in geo.stage_ip_locations(ips_df(spark)).collect()}
    assert set(out) == {"10.0.0.1", "10.0.0.2"}
    assert out["10.0.0.1"].country_name == "Austria"
    conflicts = geo.ip_conflict_audit(ips_df(spark)).collect()
    assert [(r.ip, r.location_rows, r.distinct_locations) for r in conflicts] == [("10.0.0.1", 2, 2)]


def test_dim_customer_takes_newest_line_even_when_null(spark):
    lines = staging.stage_sales_lines(events_df(spark))
    out = {r.user_id: r for r in dim_customer(lines).collect()}
    assert out["u1"].email == "A@x.example" and out["u1"].total_orders == 1
    assert out[""].email == "c@x.example"


def test_store_country_uses_longest_suffix(spark):
    lines = staging.stage_sales_lines(events_df(spark))
    attrs = {r.store_id: r for r in store_attributes(lines, domains_df(spark)).collect()}
    assert attrs["1"].store_domain == "shop.de.example" and attrs["1"].store_country == "Germany"
    stores = {r.store_id: r for r in dim_store(lines, domains_df(spark)).collect()}
    assert stores["2"].store_domain is None and stores["2"].store_name == "Store 2"


def test_fact_conserves_lines_and_revenue(spark):
    from jewelbox.plans.warehouse import Warehouse
    src = Sources(events_df(spark), products_df(spark), ips_df(spark), rates_df(spark),
                  domains_df(spark))
    wh = Warehouse(src)
    fact = wh.fact_sales_lines
    mart = wh.mart_sales_complete
    assert fact.count() == wh.stage_sales_lines.count() == mart.count()
    f = fact.agg(F.sum("line_total_usd")).first()[0]
    m = mart.agg(F.sum("line_total_usd")).first()[0]
    assert f == m
    keys = {r.product_id: r.product_key for r in mart.select("product_id", "product_key").collect()}
    assert keys[-1] == -1
    assert len(mart.columns) == 51
