"""Forecasts, alerts and corrected revenue on small made-up rows."""

import datetime as dt
from decimal import Decimal

from events_fixture import events_df, rates_df
from jewelbox.operators import planning, restatement, staging
from jewelbox.plans.warehouse import LINE_LINEAGE

AS_OF = dt.date(2024, 12, 29)  # a Sunday


def _orders(spark, per_day):
    rows = [(store, day, f"{store}-{day}-{i}") for store, day, n in per_day for i in range(n)]
    return spark.createDataFrame(rows, "store_id string, order_date date, order_id string")


def _past(days, count, store="s"):
    return [(store, AS_OF - dt.timedelta(days=i), count(AS_OF - dt.timedelta(days=i))) for i in range(days)]


def test_forecast_follows_weekday_and_last_year(spark):
    busy = lambda d: (6 if d.weekday() == 6 else 2) * (2 if d < dt.date(2024, 4, 30) and d.month < 5 else 1)
    past = _past(600, busy) + [("new", AS_OF, 3)]
    later = [("s", AS_OF + dt.timedelta(days=1), 50), ("x", AS_OF + dt.timedelta(days=1), 5)]
    read = lambda rows: {(r.store_id, r.order_date): r.expected_orders
                         for r in planning.order_forecast(_orders(spark, rows), AS_OF, 35).collect()}
    got = read(past)
    assert got == read(past + later)
    assert len(got) == 70 and min(got.values()) >= 0
    sunday, monday = AS_OF + dt.timedelta(days=28), AS_OF + dt.timedelta(days=29)
    assert 2.5 < got["s", sunday] / got["s", monday] < 3.5
    assert 10 < got["s", sunday] < 14  # twice the level, as a year ago
    assert read([("s", AS_OF, 2)])["s", monday] >= 0 and read(later) == {}


def test_alerts_compare_with_the_same_weekday(spark):
    rows = _past(60, lambda d: 0 if d == AS_OF else 16 if d == AS_OF - dt.timedelta(days=1) else 4 + 8 * (d.weekday() == 6))
    rows.append(("other", AS_OF, 1))  # alerts go up to the newest order of any store
    out = {r.order_date: (r.orders, r.expected, r.alert)
           for r in planning.store_order_alerts(_orders(spark, rows)).where("store_id = 's'").collect()}
    assert out[AS_OF] == (0, 12.0, "low")
    assert out[AS_OF - dt.timedelta(days=1)] == (16, 4.0, "high")
    assert out[AS_OF - dt.timedelta(days=2)] == (4, 4.0, None)
    assert out[AS_OF - dt.timedelta(days=57)] == (4, None, None)
    assert planning.store_order_alerts(_orders(spark, [])).count() == 0


def test_each_correction_shows_its_change(spark, scratch):
    at = 1717243200  # 2024-06-01
    event = lambda m, order, ts, cart: (m, order, "d", None, None, None, "1", ts, "checkout_success", None, None, None, cart)
    rows = [event("a", "o1", at, [("1", "10,00 €", 1, "€")])] * 2 + [  # read as 1000, and repeated
        event("b", "o1", at + 5, [("1", "20", 1, "$")]),  # resent
        event("c", "o2", at, [("1", "100", 1, " eur "), ("2", "Free", 1, "$")])]  # read as dollars
    lines = staging.stage_sales_lines(events_df(spark, rows), keep=LINE_LINEAGE)
    out = restatement.restate_revenue(lines, rates_df(spark), f"{scratch}/corrected").collect()
    money = [Decimal(x) for x in ("2300", "-1090", "-20", "-1079.1", "9", "119.9")]
    assert [tuple(r) for r in out] == [("1", dt.date(2024, 6, 1), *money)]
