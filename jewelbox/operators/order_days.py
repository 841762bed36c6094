"""Paid sales per order day with their order numbers as bits, from which any longer period is summed.

Distinct orders can't be added up over days, as an order may appear on
several. Shops number their orders in sequence, so 64 neighbouring numbers
share one long with a bit each; those of several days merge with a bitwise
or. Reports then count orders exactly without moving order ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALENDAR = ["order_year", "order_quarter", "order_month", "order_month_name", "day_of_week", "day_name", "is_weekend"]
SALES_COLUMNS = ["order_date", *CALENDAR, "order_id", "price_usd", "quantity", "line_total_usd"]  # of the mart


def order_days(mart: DataFrame) -> DataFrame:
    """Units, revenue and orders of the paid lines per order day and 64 neighbouring order numbers.

    ``order_bits`` holds the numbers from 64 * order_block on. Order ids that
    are no plain whole number have rows of their own, with ``other_order_id``;
    lines without an order id share a row that holds no order. Each day's rows
    depend on that day's lines alone, so a changed day replaces only its own.
    """
    number = F.when(F.rlike("order_id", F.lit("^[1-9][0-9]{0,17}$")), F.col("order_id").try_cast("long"))
    bit = F.expr("shiftleft(1L, cast(order_number % 64 as int))")
    return (mart.where(F.col("price_usd") > 0)
            .select("order_date", *CALENDAR, "quantity", "line_total_usd", number.alias("order_number"),
                    F.when(number.isNull(), F.col("order_id")).alias("other_order_id"))
            .groupBy("order_date", *CALENDAR, F.shiftright("order_number", 6).alias("order_block"), "other_order_id")
            .agg(F.bit_or(bit).alias("order_bits"), F.sum("quantity").alias("units"),
                 F.sum("line_total_usd").alias("revenue")))


def over_periods(days: DataFrame, *keys: str | Column) -> DataFrame:
    """Distinct orders, revenue and units per ``keys``; one row in all without keys."""
    held = F.when(F.col("other_order_id").isNotNull(), 1).otherwise(F.coalesce(F.bit_count("order_bits"), F.lit(0)))
    return (days.groupBy(*keys, "order_block", "other_order_id")
            .agg(F.bit_or("order_bits").alias("order_bits"), F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
            .groupBy(*keys)
            .agg(F.coalesce(F.sum(held), F.lit(0)).cast("long").alias("orders"),
                 F.sum("revenue").alias("revenue"), F.sum("units").alias("units")))
