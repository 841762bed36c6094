"""Amounts, ratios and times at the ends of their ranges."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from jewelbox.functions.prices import exact_price_from_text
from jewelbox.functions.time import event_ts, utc_date
from jewelbox.operators.audits import event_time_audit
from jewelbox.operators.reports import ratio_2dp
from jewelbox.operators.star import RATE, money_product


@pytest.mark.parametrize("num,den,want", [
    ("3.014999999", 3, 1.0), ("20100001", 20000001, 1.0), ("3.015", 3, 1.01), ("-3.015", 3, -1.01),
    ("1", 0, None), ("0", 7, 0.0), ("12345678901234567890.5", 3, 4115226300411522630.17)])
def test_ratios_are_rounded_once(spark, num, den, want):
    row = spark.range(1).select(ratio_2dp(F.lit(num).cast("decimal(38,9)"), F.lit(den)).alias("r")).first()
    assert row.r == want


def test_products_are_exact(spark):
    amounts = ["0.01", "19.99", "1234567.89", "999999999999.99", "1000000000000.00", "1234567890123456789012345.67"]
    rates = ["1.000000000", "0.012345679", "1.090000000", "999.999999999", "0.000000001"]
    rows = [(Decimal(a), Decimal(r)) for a in amounts for r in rates]
    df = spark.createDataFrame(rows, "a decimal(31,2), r decimal(15,9)")
    with localcontext() as exact:
        exact.prec = 80
        for r in df.select("a", "r", money_product(F.col("a"), F.col("r").cast(RATE)).alias("p")).collect():
            want = (r.a * r.r).quantize(Decimal("1e-9"), ROUND_HALF_UP)
            assert r.p == (want if want < 10 ** 27 else None), (r.a, r.r)


def test_long_prices_are_read_exactly(spark):
    text = "1234567890123456789012345,67"
    got = spark.range(1).select(exact_price_from_text(F.lit(text)).alias("p")).first().p
    assert got == Decimal(text.replace(",", "."))


def test_a_time_that_no_timestamp_holds_is_null_and_counted(spark):
    # Made-up corrupt times: microseconds, and the same before 1970.
    df = spark.createDataFrame([(1_700_000_000_000_000, "view"), (-1_700_000_000_000_000, "view"), (1_720_000_000, "view")],
                               "time_stamp long, collection string")
    assert [r[0] is None and r[1] is None for r in df.select(event_ts("time_stamp"), utc_date("time_stamp")).collect()] \
        == [True, True, False]
    assert {r.time_class: r.rows for r in event_time_audit(df).collect()} \
        == {"null": 0, "before_calendar": 1, "in_calendar": 1, "after_calendar": 1}
