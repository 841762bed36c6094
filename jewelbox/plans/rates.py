"""Putting a new or corrected exchange rate into force in stored tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.prices import PRICE_DECIMAL
from ..operators.dimensions import in_calendar
from ..operators.star import MONEY, RATE, line_flags, money_product
from ..session import materialize
from ..sources.versions import partitions_of, read_partitions, read_version, write_partitions, write_version

RATES, FACT, MART = "dim_currency_rate", "fact_sales_lines", "mart_sales_complete"
DAY = "order_date"


def store_for_restatement(rates: DataFrame, fact: DataFrame, mart: DataFrame, path: str) -> None:
    """Store the tables that depend on exchange rates, fact and mart by order day.

    The mart's lines come together by day, as ``Warehouse`` builds them.
    """
    write_version(rates, f"{path}/{RATES}")
    write_partitions(fact, f"{path}/{FACT}", DAY)
    write_partitions(mart, f"{path}/{MART}", DAY, together=True)


def _new_rate(changes: dict[str, Decimal]) -> Column:
    pairs = [F.lit(v) for code, rate in changes.items() for v in (code, Decimal(rate))]
    return F.try_element_at(F.create_map(*pairs), F.col("currency_code")).cast(RATE)


def at_new_rates(sales: DataFrame, changes: dict[str, Decimal]) -> DataFrame:
    """Fact or mart lines with the amounts of the changed currencies converted anew."""
    rate, price = _new_rate(changes), F.col("price_original").cast(PRICE_DECIMAL)
    amount = F.try_multiply(price, F.col("quantity").cast(T.DecimalType(20, 0))).try_cast(PRICE_DECIMAL)
    new = {"price_usd": money_product(price, rate), "line_total_usd": money_product(amount, rate),
           "exchange_rate_to_usd": rate}
    out = sales.withColumns({name: F.when(rate.isNotNull(), value).otherwise(F.col(name)).cast(sales.schema[name].dataType)
                             for name, value in new.items() if name in sales.columns})
    return out.withColumn("unit_price_usd", line_flags()[0]) if "unit_price_usd" in sales.columns else out


def changed_rates(rates: DataFrame, changes: dict[str, Decimal]) -> DataFrame:
    """The currency dimension with the changed rates; new codes have no name or date yet."""
    kind = rates.schema["exchange_rate_to_usd"].dataType
    named = rates.sparkSession.createDataFrame([(code, Decimal(rate)) for code, rate in changes.items()],
                                               T.StructType().add("currency_code", "string").add("new_rate", RATE))
    return (rates.join(named, "currency_code", "full")
            .withColumn("exchange_rate_to_usd", F.coalesce("new_rate", "exchange_rate_to_usd").cast(kind))
            .select(*rates.columns))


def apply_rate_change(spark: SparkSession, path: str, changes: dict[str, Decimal]) -> DataFrame:
    """Restate the stored sales in the currencies of ``changes`` (code to new rate), and report them by day.

    ``path`` holds the tables of ``store_for_restatement``. Only days with such
    lines are rewritten. The fact, from which the report's revenue before the
    change is taken, comes last: a job that stops can be run again and reports
    the same. Run once more after that, it changes no row. Lines without an
    order date in the calendar form one row of the report.
    """
    rates, fact, mart = f"{path}/{RATES}", f"{path}/{FACT}", f"{path}/{MART}"
    stored = read_partitions(spark, fact)
    touched = stored.where(F.col("currency_code").isin(list(changes)))
    after = at_new_rates(touched.withColumn("before", F.col("line_total_usd")), changes)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(MONEY)
    report = materialize(
        after.groupBy(F.when(in_calendar(F.col(DAY)), F.col(DAY)).alias(DAY))
        .agg(F.count(F.lit(1)).alias("lines"), total("before").alias("revenue_before"),
             total("line_total_usd").alias("revenue_after")), "rate-change")
    write_version(changed_rates(read_version(spark, rates), changes), rates)
    days = materialize(touched.select(DAY).distinct(), "touched-days")
    for place in (mart, fact):
        sales = partitions_of(read_partitions(spark, place), days, DAY)
        write_partitions(at_new_rates(sales, changes), place, DAY, together=True)  # as they are stored
    return report
