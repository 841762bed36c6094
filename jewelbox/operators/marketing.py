"""Jobs that marketing acts on: reminders, channels, bundles and campaigns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.prices import exact_price_from_text
from ..functions.time import as_date, event_ts, utc_date
from ..functions.urls import http_url_or_null, url_host
from ..session import materialize
from .customers import distinct_orders
from .dimensions import in_calendar
from .staging import CHECKOUT, explode_cart, parse_lines, reject_reason
from .star import MONEY, convert_currency

CART_EVENTS = ("add_to_cart_action", "checkout")


def abandoned_carts(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Devices whose newest filled cart was not followed by an order, with its value in USD.

    Each device is reduced to its newest cart and last order before any price
    is read. Cart lines that staging would reject don't count towards ``lines``
    and the value; a cart of only such lines is worth 0.
    """
    filled = F.col("collection").isin(*CART_EVENTS) & (F.size("cart_products") > 0)
    bought = F.col("collection") == CHECKOUT
    cart = F.struct("mongo_id", "store_id", "email_address", "time_stamp", "cart_products")
    left = (events.where(F.col("device_id").isNotNull() & in_calendar(utc_date("time_stamp"))
                         & (filled | bought))
            .groupBy("device_id")
            .agg(F.max_by(cart, F.when(filled, F.struct("time_stamp", "mongo_id"))).alias("cart"),
                 F.max(F.when(bought, F.col("time_stamp"))).alias("bought_at"))
            .select("device_id", "bought_at", "cart.*")
            .where(F.col("bought_at").isNull() | (F.col("bought_at") < F.col("time_stamp"))))
    good = reject_reason().isNull()
    lines = parse_lines(explode_cart(left)).withColumn("good", good)
    price = F.when(F.col("good"), exact_price_from_text("raw_price"))
    priced = convert_currency(lines.withColumn("price", price), rates, F.col("price"), F.col("raw_amount"))
    return (priced.groupBy("device_id", "mongo_id", "store_id", F.col("email_address").alias("email"),
                           event_ts("time_stamp").alias("abandoned_at"))
            .agg(F.count_if("good").alias("lines"),
                 F.coalesce(F.sum("line_total_usd"), F.lit(0).cast(MONEY)).alias("cart_value_usd")))


def revenue_by_traffic_source(events: DataFrame, fact: DataFrame, days: int = 30) -> DataFrame:
    """Paid revenue credited to the outside site that last sent the shopper.

    ``fact`` carries each line's device_id and time_stamp. A line looks for its
    device's latest referral of the last ``days`` days. Time is cut into
    periods of that length and a referral also counts in the next period, so a
    task holds two periods of a device, not all its history. Lines without a
    device or time are spread by order.
    """
    seconds = days * 86400
    host = lambda url: url_host(http_url_or_null(url))
    own = events.select(host("current_url").alias("host")).where(F.length("host") > 0).distinct()
    period = F.expr(f"time_stamp div {seconds}")
    referrals = (events.select("device_id", "time_stamp", "mongo_id", host("referrer_url").alias("host"))
                 .where(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull()
                        & (F.length("host") > 0))
                 .join(own, "host", "left_anti")
                 .select("device_id", "time_stamp",
                         F.struct("time_stamp", "mongo_id", "host").alias("referral"),
                         F.explode(F.array(period, period + 1)).alias("period")))
    sales = (fact.where(F.col("price_usd") > 0)
             .select("device_id", "time_stamp", "order_id", "user_id", "line_total_usd", F.lit(True).alias("sale"),
                     F.when(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull(), period)
                     .otherwise(F.xxhash64("order_id")).alias("period")))
    before = (Window.partitionBy("device_id", "period").orderBy("time_stamp")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.col("last")
    return (sales.unionByName(referrals, allowMissingColumns=True)
            .withColumn("last", F.max("referral").over(before)).where("sale")
            .groupBy(F.when(F.col("time_stamp") - last["time_stamp"] <= seconds, last["host"]).alias("source"))
            .agg(F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("customers"),
                 F.sum("line_total_usd").alias("revenue")))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    Repeated lines and resent orders count once. The pairs come from an
    equi-join on the order over stored rows, which adaptive execution splits
    when one order is very large.
    """
    items = materialize(lines.where(F.col("order_id").isNotNull())
                        .select("order_id", "product_id").distinct(), "order-items")
    orders = items.select("order_id").distinct().count()
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))

    def renamed(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed({"product_id": f"product_{side}", "orders": f"orders_{side}"})

    pairs = (renamed(items, "a").join(renamed(items, "b"), "order_id")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(renamed(sold, "a"), "product_a").join(renamed(sold, "b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * orders / chance).alias("lift")))


# Upper bounds of the groups that customers are put in: orders so far, and
# days since the last one.
ORDER_STEPS = (1, 2, 3, 5, 9)
DAY_STEPS = (15, 30, 60, 90, 180, 365)


def _step(value: F.Column, bounds: tuple[int, ...]) -> F.Column:
    """How many of the bounds a value exceeds."""
    return sum((F.when(value > b, 1).otherwise(0) for b in bounds), F.lit(0))


def reorder_forecast(lines: DataFrame, as_of="2025-03-31", horizon: int = 90,
                     past_periods: int = 4, prior: int = 20) -> DataFrame:
    """How likely each customer is to order again within ``horizon`` days after ``as_of``.

    Customers are grouped by their number of orders and the days since the
    last one. A group's score is the share of customers in the same position
    at the ends of the ``past_periods`` earlier periods who did order again,
    drawn towards the overall share as if ``prior`` more customers had been
    average. Nothing dated after ``as_of`` is read. Without any past customer
    the score is 0.5.
    """
    as_of = as_date(as_of)
    ends = [as_of - dt.timedelta(days=horizon * i) for i in range(past_periods + 1)]
    day, end = F.col("order_date"), F.col("period_end")
    state = (distinct_orders(lines.where(day <= F.lit(as_of)))
             .select("user_id", "order_date", F.explode(F.array(*map(F.lit, ends))).alias("period_end"))
             .where(day <= F.date_add(end, horizon))
             .groupBy("user_id", "period_end")
             .agg(F.count_if(day <= end).alias("orders"), F.max(F.when(day <= end, day)).alias("last"),
                  F.max((day > end).cast("int")).alias("again"))
             .where(F.col("orders") > 0)
             .withColumn("position", _step(F.col("orders"), ORDER_STEPS) * (len(DAY_STEPS) + 1)
                         + _step(F.datediff(end, "last"), DAY_STEPS)))
    # one row per group, however many customers there are
    past = (state.where(end < F.lit(as_of)).groupBy("position")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("again").alias("again")).collect())
    overall = sum(r.again for r in past) / sum(r.n for r in past) if past else 0.5
    score = F.lit(overall)
    for r in past:
        score = F.when(F.col("position") == r.position, (r.again + prior * overall) / (r.n + prior)).otherwise(score)
    return state.where(end == F.lit(as_of)).select("user_id", "orders", score.alias("reorder_score"))
