"""Carts, profiles and forecasts on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from events_fixture import events_df, rates_df
from jewelbox.operators import customers, marketing

DAY = 86400
NOON = 1717243200  # 2024-06-01 12:00 UTC


def _event(mongo_id, device, kind, ts, cart=None, order=None, account=None, email=None, ref=None, store="1"):
    return (mongo_id, order, device, account, email, None, store, ts, kind, None, None, ref, cart)


def test_abandoned_carts(spark):
    ring, free, bad = ("1", "10,50", 2, "€"), ("2", "Free", 1, "€"), ("3", "n/a", 1, "€")
    rows = [
        _event("a1", "left", "checkout", NOON, [("1", "99", 1, "$")]),
        _event("a2", "left", "add_to_cart_action", NOON + 5, [ring, free, bad], email=" Ann@x.example"),
        _event("a2", "left", "add_to_cart_action", NOON + 5, [ring, free, bad], email=" Ann@x.example"),
        _event("a3", "left", "add_to_cart_action", NOON + 9, []),
        _event("b1", "bought", "checkout", NOON, [ring]), _event("b2", "bought", "checkout_success", NOON),
        _event("c1", "back", "checkout_success", NOON - 1), _event("c2", "back", "checkout", NOON, [bad]),
        _event("d1", None, "checkout", NOON, [ring]), _event("e1", "odd", "checkout", NOON * 1000, [ring]),
        _event("f1", "no-time", "checkout", None, [ring]), _event("g1", "viewer", "view_product_detail", NOON, [ring]),
    ]
    out = {r.device_id: r for r in marketing.abandoned_carts(events_df(spark, rows), rates_df(spark)).collect()}
    assert set(out) == {"left", "back"}
    assert (out["left"].mongo_id, out["left"].email, out["left"].lines) == ("a2", " Ann@x.example", 2)
    assert out["left"].cart_value_usd == Decimal("22.890000000")  # 2 x 10.50 at 1.09
    assert (out["back"].lines, out["back"].cart_value_usd) == (0, 0)


def test_traffic_source_is_the_latest_referral_of_the_last_30_days(spark):
    site = "https://{}.example/x".format
    rows = [_event("a1", "d", "view_product_detail", NOON, ref=site("old")),
            _event("a2", "d", "view_product_detail", NOON + DAY, ref=site("mail")),
            _event("a3", "d", "view_product_detail", NOON + DAY, ref=site("search")),
            _event("a4", "d", "view_product_detail", NOON + 2 * DAY, ref="android-app://x.example")]
    sales = [("d", NOON + DAY, "o1"), ("d", NOON + 31 * DAY, "o2"), ("d", NOON + 31 * DAY + 1, "o3"),
             ("d", NOON - 1, "o4"), (None, NOON, "o5"), ("d", None, "o6"), ("d", NOON, "o7")]
    fact = spark.createDataFrame(sales, "device_id string, time_stamp long, order_id string") \
        .select("*", F.lit("u").alias("user_id"), F.lit(1).cast("decimal(38,9)").alias("price_usd"),
                F.lit(1).cast("decimal(38,9)").alias("line_total_usd"))
    out = {r.source: (r.orders, r.revenue)
           for r in marketing.revenue_by_traffic_source(events_df(spark, rows), fact).collect()}
    assert out == {"search.example": (2, 2), "old.example": (1, 1), None: (4, 4)}


def test_customer_profile_spans_devices(spark):
    events = events_df(spark, [_event("a1", "phone", "checkout", NOON), _event("a2", "phone", "checkout", NOON, account="7"),
                               _event("a3", "desk", "checkout", NOON, account="7", email=" Ann@x.example "),
                               _event("b1", "other", "checkout", NOON)])
    june, far = dt.date(2024, 6, 1), dt.date(2999, 1, 1)
    lines = spark.createDataFrame(
        [("phone", None, None, "1", "o1", june), ("desk", "", None, "2", "o2", far),
         (None, None, "ANN@x.example", None, "o2", june), (None, None, None, "1", "o9", june)],
        "device_id string, user_id_db string, email string, store_id string, order_id string, order_date date") \
        .withColumn("line_total_usd", F.lit(5).cast("decimal(38,9)"))
    out = customers.customer_360(customers.customer_identity_clusters(events), lines).collect()
    assert list(map(tuple, out)) == [("account:7", 2, 1, 1, 2, 2, 15, june, june)]


def test_forecast_learns_only_from_the_past(spark):
    as_of = dt.date(2024, 12, 31)
    orders = [(f"often{i}", as_of - dt.timedelta(days=20 * k)) for i in range(40) for k in range(20)]
    orders += [(f"once{i}", as_of - dt.timedelta(days=300)) for i in range(40)]
    later = [(f"once{i}", as_of + dt.timedelta(days=3)) for i in range(40)] + [("new", as_of + dt.timedelta(days=1))]

    def scores(rows):
        df = spark.createDataFrame([(u, f"{u}-{d}", d, None) for u, d in rows],
                                   "user_id string, order_id string, order_date date, event_ts timestamp")
        return {r.user_id: (r.orders, r.reorder_score) for r in marketing.reorder_forecast(df, as_of).collect()}

    got = scores(orders)
    assert got == scores(orders + later)
    assert got["often1"][0] == 20 and 0 <= got["once1"][1] < 0.4 < 0.8 < got["often1"][1] <= 1
    assert scores([("a", as_of)]) == {"a": (1, 0.5)}
    assert scores(later) == {}
