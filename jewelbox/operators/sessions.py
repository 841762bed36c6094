"""Shopping sessions: what a device did in one sitting, where it came from and what it bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import event_ts, utc_date
from ..functions.urls import http_url_or_null, url_host
from ..session import materialize
from .dimensions import in_calendar
from .lookup import join_lookup
from .sequence import by_frequency, runs_within
from .staging import CHECKOUT
from .star import MONEY

# Event types on the way to an order, first to last.
STEPS = ("view_product_detail", "select_product_option", "add_to_cart_action", "checkout", CHECKOUT)


def _sessions(rows: DataFrame, gap: int, spread: bool) -> DataFrame:
    rows = runs_within(rows, "device_id", "time_stamp", ["mongo_id", "cart_position"], gap, spread=spread)
    event, once = F.col("cart_position") == -1, ~F.col("repeated")
    return (rows.groupBy("device_id", "run_start")
            .agg(F.max("time_stamp").alias("run_end"), F.count_if(event & once).alias("events"),
                 F.min(F.when(event, F.struct("time_stamp", "mongo_id", "host")))["host"].alias("host"),
                 F.max("step").alias("step"), F.count_distinct("order_id").alias("orders"),
                 F.sum(F.when(once, F.col("line_total_usd"))).alias("revenue")))


def shopping_sessions(events: DataFrame, sales: DataFrame, gap: int = 1800) -> DataFrame:
    """One row per session: a device's events with at most ``gap`` seconds from one to the next.

    ``sales`` are sales lines with the mongo_id, cart_position, device_id and
    time_stamp of their event. They are sorted in right behind it, which puts
    their revenue into its session without a join. Repeated events and lines
    are neighbours in that order and count once. Events without a device, or
    with a time outside the calendar, are left out.
    """
    timed = F.col("device_id").isNotNull() & in_calendar(utc_date("time_stamp"))
    host = lambda url: F.nullif(url_host(http_url_or_null(url)), F.lit(""))
    own = materialize(events.select(host("current_url").alias("__own")).where(F.col("__own").isNotNull())
                      .distinct().withColumn("own", F.lit(True)), "own-hosts")
    step = F.array_position(F.array(*map(F.lit, STEPS)), F.col("collection"))
    seen = events.where(timed).select(
        "device_id", "time_stamp", "mongo_id", F.lit(-1).alias("cart_position"),
        host("referrer_url").alias("host"), F.coalesce(step, F.lit(0)).alias("step"),
        F.when(F.col("collection") == CHECKOUT, F.col("order_id")).alias("order_id"))
    sold = sales.where(timed).select("device_id", "time_stamp", "mongo_id", "cart_position", "line_total_usd")
    found = by_frequency(seen.unionByName(sold, allowMissingColumns=True), "device_id",
                         lambda rows, spread: _sessions(rows, gap, spread))
    return join_lookup(found, own, "host", "__own", spread_by="device_id").select(
        "device_id", event_ts("run_start").alias("session_start"), event_ts("run_end").alias("session_end"),
        "events", F.when(F.col("own").isNull(), F.col("host")).alias("entry_source"),
        F.when(F.col("step") > 0, F.element_at(F.array(*map(F.lit, STEPS)), F.col("step").cast("int")))
        .alias("furthest_step"),
        "orders", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
