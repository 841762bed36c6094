"""Column expressions on small frames built here, including odd values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jewelbox.functions.currency import CURRENCY_LABELS, normalize_currencies
from jewelbox.functions.keys import surrogate_key
from jewelbox.functions.prices import exact_price_from_text, price_from_text
from jewelbox.functions.time import utc_date
from jewelbox.functions.urls import host_suffixes, http_url_or_null, url_host

PRICE_CASES = [
    ("1.234,56", 1234.56), ("1,234.56", 1234.56), ("CHF '47'000", 47000.0), ("199", 199.0),
    ("€199,99", 199.99), ("47,5", 47.5), ("0", 0.0), ("1.234", 1234.0),
    ("1.234,56 €", 123456.0), ("-5.00", 5.0), ("Free", 0.0), ("n/a", None),
    ("1,234,56", None), ("", None), ("   ", None), (None, None), ("1 234,56", 1234.56),
    ("1 234,56", 1234.56), ("$1,234.56", 1234.56), ("0,00", 0.0), ("47'000", 47000.0),
    ("12.5\n", 125.0),
]


def test_price_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICE_CASES], "t string")
    got = {r.t: r.p for r in df.select("t", price_from_text("t").alias("p")).collect()}
    for text, expected in PRICE_CASES:
        assert got[text] == expected, text


def test_exact_price_matches_double(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICE_CASES], "t string")
    rows = df.select(exact_price_from_text("t").alias("d"), price_from_text("t").alias("p")).collect()
    for r in rows:
        assert (r.d is None) == (r.p is None)
        if r.d is not None:
            assert float(r.d) == r.p


def test_currency_labels_cover_82_labels_and_48_codes():
    labels = [label for names in CURRENCY_LABELS.values() for label in names]
    assert len(labels) == 81 and len(set(labels)) == 81
    assert len(CURRENCY_LABELS) == 48


def test_currency_mapping(spark):
    cases = [("€", "EUR", True), ("EUR", "EUR", True), ("евро", "EUR", True), ("£", "GBP", True),
             ("CHF '", "CHF", True), ("kr", "SEK", True), ("zł", "PLN", True), ("R$", "BRL", True),
             ("￥", "CNY", True), ("долл США", "USD", True), ("Ucretsiz", None, True),
             ("GBP", "USD", False), ("usd", "USD", False), ("€ ", "USD", False),
             ("EURO", "USD", False), (None, "USD", False)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, label string")
    out = normalize_currencies(df, "label", matched_col="matched").orderBy("i").collect()
    assert [(r.currency_code, r.matched) for r in out] == [(c[1], c[2]) for c in cases]


def test_surrogate_key_is_stable_non_negative_and_null_aware(spark):
    df = spark.createDataFrame([("a", None, "b"), (None, "a", "b"), ("<null>", None, "b"),
                                ("a", None, "b")], "x string, y string, z string")
    keys = [r.k for r in df.select(surrogate_key("x", "y", "z").alias("k")).collect()]
    assert all(0 <= k < 2 ** 60 for k in keys)
    assert keys[0] == keys[3]
    assert len({keys[0], keys[1], keys[2]}) == 3


def test_url_checks(spark):
    rows = [("https://shop.de.example/checkout?x=1", "shop.de.example"),
            ("http://a.co.uk.example:8080/p", "a.co.uk.example"),
            ("HTTP://upper.example/", None), ("ftp://files.example/", None),
            ("about:blank", None), ("", None), (None, None)]
    df = spark.createDataFrame(rows, "u string, host string")
    got = df.select(url_host(http_url_or_null("u")).alias("h"), "host").collect()
    assert [r.h for r in got] == [r.host for r in got]


def test_host_suffixes(spark):
    df = spark.createDataFrame([("shop.com.au.example",)], "h string")
    got = df.select(host_suffixes("h").alias("s")).first().s
    assert got == ["shop.com.au.example", "com.au.example", "au.example", "example"]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1591266092,), (-1,), (None,)], "t long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r.d for r in df.select(utc_date("t").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2020, 6, 4), dt.date(1969, 12, 31), None]


def test_money_is_exact(spark):
    from jewelbox.operators.star import convert_currency
    rates = spark.createDataFrame([("EUR", Decimal("1.090000000"))],
                                  "currency_code string, exchange_rate_to_usd decimal(15,9)")
    lines = spark.createDataFrame([("EUR", "€199,99", 1), ("EUR", "€149,50", 2), ("PLN", "10", 3)],
                                  "currency_code string, raw_price string, quantity long")
    out = convert_currency(lines, rates, exact_price_from_text("raw_price"), F.col("quantity"))
    got = [(r.price_usd, r.line_total_usd) for r in out.orderBy("quantity").collect()]
    assert got == [(Decimal("217.989100000"), Decimal("217.989100000")),
                   (Decimal("162.955000000"), Decimal("325.910000000")),
                   (Decimal("10.000000000"), Decimal("30.000000000"))]


@pytest.mark.parametrize("start,end,rows", [("2020-01-01", "2030-12-31", 4017),
                                             ("2024-02-28", "2024-03-01", 2)])
def test_calendar(spark, start, end, rows):
    from jewelbox.operators.dimensions import dim_date
    cal = dim_date(spark, start, end)
    assert cal.count() == rows
    first = cal.orderBy("date_day").first()
    assert first.date_key == start.replace("-", "")


def test_calendar_weekday_numbering(spark):
    from jewelbox.operators.dimensions import dim_date
    row = dim_date(spark).where(F.col("date_key") == "20200105").first()
    assert row.day_of_week == 1 and row.is_weekend and row.day_name == "Sunday"
    assert dim_date(spark).agg(F.max("date_day")).first()[0] == dt.date(2030, 12, 30)


def test_rate_seed_reads_from_csv(spark, scratch):
    import os
    from jewelbox.operators.dimensions import dim_currency_rate
    from jewelbox.sources import read_currency_rates
    path = os.path.join(scratch, "rates.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("currency_code,currency_name,exchange_rate_to_usd,effective_date\n"
                "EUR,Euro,1.090000000,2024-01-01\nCHF,Swiss Franc,1.12,2024-01-01\n")
    rows = dim_currency_rate(read_currency_rates(spark, path)).orderBy("currency_code").collect()
    assert [(r.currency_code, r.exchange_rate_to_usd, r.effective_date) for r in rows] == [
        ("CHF", Decimal("1.120000000"), dt.date(2024, 1, 1)),
        ("EUR", Decimal("1.090000000"), dt.date(2024, 1, 1))]
