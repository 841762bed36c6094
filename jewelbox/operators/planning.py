"""Orders per store and day: breaks in them, and what to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.time import as_date
from ..session import materialize
from .dimensions import in_calendar


def store_days(lines: DataFrame) -> DataFrame:
    """Distinct orders per store and calendar day on which there were any."""
    return (lines.where(F.col("store_id").isNotNull() & in_calendar(F.col("order_date")))
            .groupBy("store_id", "order_date").agg(F.count_distinct("order_id").alias("orders")))


def every_day(days: DataFrame, last) -> DataFrame:
    """``store_days`` with the days without orders, from each store's first order to ``last``."""
    span = (days.groupBy("store_id").agg(F.min("order_date").alias("first"))
            .select("store_id", F.explode(F.sequence("first", F.lit(last))).alias("order_date")))
    return (span.join(days, ["store_id", "order_date"], "left")
            .select("store_id", "order_date", F.coalesce("orders", F.lit(0)).alias("orders")))


def store_order_alerts(lines: DataFrame, weeks: int = 8, limit: float = 3.0) -> DataFrame:
    """Days on which a store's orders break with those of the same weekday before.

    ``expected`` is the median of the same weekday in the ``weeks`` weeks
    before, NULL until a store has that many. A day is ``low`` or ``high`` when
    it is off by more than ``limit`` times the square root of that, the spread
    that chance alone gives such counts.
    """
    days = materialize(store_days(lines), "store-days")
    newest = days.agg(F.max("order_date")).first()[0]
    if newest is None:
        return days.select("store_id", "order_date", "orders", F.lit(None).cast("double").alias("expected"),
                           F.lit(None).cast("string").alias("alert"))
    # A store has one row a day, so its window is as long as the calendar at most.
    before = Window.partitionBy("store_id").orderBy("order_date")
    past = F.array_sort(F.array(*[F.lag("orders", 7 * w).over(before) for w in range(1, weeks + 1)]))
    middle = (past[(weeks - 1) // 2] + past[weeks // 2]) / F.lit(2.0)
    full = F.lag("orders", 7 * weeks).over(before).isNotNull()
    off = F.lit(limit) * F.sqrt(F.greatest("expected", F.lit(1.0)))
    return (every_day(days, newest).withColumn("expected", F.when(full, middle))
            .withColumn("alert", F.when(F.col("expected") - F.col("orders") > off, "low")
                        .when(F.col("orders") - F.col("expected") > off, "high")))


def order_forecast(lines: DataFrame, as_of="2025-03-31", horizon: int = 90, recent: int = 91) -> DataFrame:
    """Expected orders of each store on each of the ``horizon`` days after ``as_of``.

    A store's level is its mean of the last ``recent`` days, or of the days
    since it opened. It follows the shape of all stores together: the weekday,
    and how orders moved a year ago from the same ``recent`` days to the four
    weeks around the day. Without orders a year ago the level stays. Nothing
    dated after ``as_of`` is read.
    """
    as_of = as_date(as_of)
    days = materialize(store_days(lines.where(F.col("order_date") <= F.lit(as_of))), "store-days")
    # one number per calendar day
    total = {r.order_date: r.orders for r in days.groupBy("order_date").agg(F.sum("orders").alias("orders")).collect()}

    def mean(last: dt.date, length: int, step: int = 1) -> float:
        return sum(total.get(last - dt.timedelta(days=i * step), 0) for i in range(length)) / length

    level, year = mean(as_of, recent), dt.timedelta(days=364)
    year_ago = mean(as_of - year, recent) if min(total, default=as_of) <= as_of - year - dt.timedelta(days=recent - 1) else 0
    shape = []
    for ahead in range(1, horizon + 1):
        day = as_of + dt.timedelta(days=ahead)
        same_weekday = as_of - dt.timedelta(days=-ahead % 7)
        weekday = mean(same_weekday, recent // 7, 7) / level if level else 1.0
        around = min(day - year + dt.timedelta(days=14), as_of)
        shape.append((day, weekday * (mean(around, 28) / year_ago if year_ago else 1.0)))
    since = F.date_sub(F.lit(as_of), recent - 1)
    open_days = F.least(F.lit(recent), F.datediff(F.lit(as_of), F.min("order_date")) + 1)
    stores = days.groupBy("store_id").agg(
        (F.coalesce(F.sum(F.when(F.col("order_date") >= since, F.col("orders"))), F.lit(0)) / open_days).alias("level"))
    factors = F.array(*[F.struct(F.lit(day).alias("order_date"), F.lit(float(f)).alias("factor")) for day, f in shape])
    return (stores.select("store_id", "level", F.inline(factors))
            .select("store_id", "order_date", (F.col("level") * F.col("factor")).alias("expected_orders")))
