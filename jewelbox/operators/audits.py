"""Audits and profiles of raw events and staged lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.time import LAST_SECOND, as_date, event_ts, utc_date
from .catalog import UNKNOWN_PRODUCT_ID
from .dimensions import CALENDAR_END, CALENDAR_START, in_calendar
from .lookup import join_lookup
from .staging import CHECKOUT, STAGED_COLUMNS, filter_checkouts


def order_resend_audit(events: DataFrame) -> DataFrame:
    """Orders recorded by more than one checkout event."""
    return (filter_checkouts(events)
            .groupBy("order_id")
            .agg(F.count_distinct("mongo_id").alias("events"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min(event_ts("time_stamp")).alias("first_ts"),
                 F.max(event_ts("time_stamp")).alias("last_ts"))
            .where(F.col("events") >= 2))


def event_time_audit(events: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Events per time class: missing, before, inside or after the calendar.

    Millisecond values read as seconds land far in the future and show up as
    ``after_calendar``, as do values too large for any timestamp, which have no
    part in first and last times. Always four rows, built from one aggregate.
    """
    start = as_date(start)
    last = as_date(end) - dt.timedelta(days=1)
    ts = event_ts("time_stamp")
    day = utc_date("time_stamp")
    classes = {
        "null": F.col("time_stamp").isNull(),
        "before_calendar": (day < F.lit(start)) | (F.col("time_stamp") < -LAST_SECOND),
        "in_calendar": day.between(F.lit(start), F.lit(last)),
        "after_calendar": (day > F.lit(last)) | (F.col("time_stamp") > LAST_SECOND),
    }
    checkout = F.col("collection") == CHECKOUT
    aggs = []
    for name, cond in classes.items():
        aggs += [F.count_if(cond).alias(f"{name}__rows"),
                 F.count_if(cond & checkout).alias(f"{name}__checkout"),
                 F.min(F.when(cond, ts)).alias(f"{name}__min"),
                 F.max(F.when(cond, ts)).alias(f"{name}__max")]
    agg = events.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("time_class"), F.col(f"{name}__rows").alias("rows"),
                        F.col(f"{name}__checkout").alias("checkout_rows"),
                        F.col(f"{name}__min").alias("min_ts"), F.col(f"{name}__max").alias("max_ts"))
               for name in classes]
    return agg.select(F.inline(F.array(*structs)))


def identity_fallback_profile(lines: DataFrame) -> DataFrame:
    """Per store, how many staged lines identify the customer by device for lack of an account id.

    ``lines`` must carry the raw ``user_id_db`` of each line's event.
    """
    account = F.col("user_id_db").isNotNull()
    return (lines.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(account).alias("account_lines"))
            .select("store_id", "lines", "account_lines",
                    (F.col("lines") - F.col("account_lines")).alias("device_lines"),
                    F.try_divide((F.col("lines") - F.col("account_lines")).cast("double"),
                                 F.col("lines").cast("double")).alias("device_share")))


def completeness_profile(lines: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Non-NULL share per column, in one scan; over staged lines it gives the parse,
    currency and identity coverage rates."""
    cols = cols or STAGED_COLUMNS
    agg = lines.agg(F.count(F.lit(1)).alias("__total"), *[F.count(c).alias(c) for c in cols])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null_rows"))
               for c in cols]
    return (agg.select("__total", F.inline(F.array(*structs)))
            .select("column_name", "non_null_rows", F.col("__total").alias("total_rows"),
                    F.try_divide(F.col("non_null_rows").cast("double"),
                                 F.col("__total").cast("double")).alias("non_null_share")))


def orphan_audit(lines: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Orders and lines whose product is missing from the cleaned catalog.

    Lines are counted per product before the join with the catalog, which a
    best seller thus enters as one row. Only lines of missing products are
    read again for their orders.
    """
    ids = stg_products.where(F.col("product_id") != UNKNOWN_PRODUCT_ID).select("product_id")
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    missing = per_product.join(ids, "product_id", "left_anti")
    totals = lines.agg(F.count_distinct("order_id").alias("total_orders"), F.count(F.lit(1)).alias("total_lines"))
    orders = join_lookup(lines.select("order_id", "product_id", "mongo_id"),
                         missing.where(F.col("product_id").isNotNull())
                         .select(F.col("product_id").alias("__pid"), F.lit(True).alias("__missing")),
                         "product_id", "__pid", spread_by="mongo_id")
    orphans = orders.where(F.col("__missing") | F.col("product_id").isNull())
    one = (totals.unionByName(missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_lines")), allowMissingColumns=True)
           .unionByName(orphans.agg(F.count_distinct("order_id").alias("orphan_orders")), allowMissingColumns=True))
    return one.agg(*[F.max(c).alias(c) for c in ("orphan_orders", "orphan_lines", "total_orders", "total_lines")])


def warehouse_profile(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                      dim_store: DataFrame, mart: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Size of the warehouse in one row."""
    f = fact.agg(F.count(F.lit(1)).alias("total_lines"),
                 F.count_distinct("order_id").alias("total_orders"),
                 F.count_distinct("currency_code").alias("currencies"))
    p = dim_product.where(F.col("product_id") != UNKNOWN_PRODUCT_ID) \
        .agg(F.count(F.lit(1)).alias("products"))
    c = dim_customer.agg(F.count(F.lit(1)).alias("customers"))
    s = dim_store.agg(F.count(F.lit(1)).alias("stores"))
    m = mart.agg(F.count_distinct("customer_country").alias("countries"))
    d = dim_date.agg(F.min("date_day").alias("calendar_start"),
                     F.max("date_day").alias("calendar_end"))
    # One-row aggregates are stacked and folded with max, so no join is needed.
    one = f
    for other in (p, c, s, m, d):
        one = one.unionByName(other, allowMissingColumns=True)
    cols = ["total_lines", "total_orders", "products", "customers", "stores",
            "countries", "currencies", "calendar_start", "calendar_end"]
    return one.agg(*[F.max(col).alias(col) for col in cols]).select(
        "total_lines", "total_orders", "products", "customers", "stores",
        "countries", "currencies", "calendar_start", "calendar_end")


# Event types of the shop's purchase path, in funnel order.
FUNNEL_STEPS = ("view_product_detail", "add_to_cart_action", "checkout", "checkout_success")


def checkout_funnel(events: DataFrame) -> DataFrame:
    """Distinct devices reaching each purchase step, per store and UTC event day.

    Events are first reduced to distinct (store, day, step, device) tuples, so
    the counts are one grouped count over a pivot instead of four distinct
    aggregates over every event. ``conversion`` is buyers / viewers.
    """
    steps = (events.where(F.col("device_id").isNotNull() & F.col("collection").isin(*FUNNEL_STEPS))
             .select("store_id", utc_date("time_stamp").alias("event_date"),
                     F.col("collection").alias("step"), "device_id")
             .distinct())
    counts = steps.groupBy("store_id", "event_date").pivot("step", list(FUNNEL_STEPS)).count()
    names = {"view_product_detail": "viewers", "add_to_cart_action": "carters",
             "checkout": "checkouts", "checkout_success": "buyers"}
    cols = [F.coalesce(F.col(s), F.lit(0)).cast("long").alias(n) for s, n in names.items()]
    out = counts.select("store_id", "event_date", *cols)
    return out.withColumn("conversion", F.try_divide(F.col("buyers").cast("double"),
                                                     F.col("viewers").cast("double")))


def late_arrival_profile(lines: DataFrame, arrivals: DataFrame, percent: int = 99) -> DataFrame:
    """Per order day, how many sales lines arrive after that day and how late they are.

    An event arrives when it is first received, and each UTC day's arrivals
    are one load. ``window_days`` is how many days back a load has to refresh
    to catch ``percent`` of a day's lines. Lines without a day in the calendar
    share the row without order_date; without an arrival the delay is unknown.
    """
    events = lines.groupBy("mongo_id").agg(F.min("order_date").alias("day"),
                                           F.count_distinct("cart_position").alias("n"))
    received = arrivals.groupBy("mongo_id").agg(F.min("received_at").alias("received_at"))
    day = F.when(in_calendar(F.col("day")), F.col("day"))
    delay = F.datediff(utc_date("received_at"), day).cast("long")
    delays = (events.join(received, "mongo_id", "left")
              .groupBy(day.alias("order_date"), F.when(delay < 0, 0).otherwise(delay).alias("days_late"))
              .agg(F.sum("n").alias("n")))
    late = F.col("days_late")
    known = F.when(late.isNotNull(), F.col("n"))
    whole_day = Window.partitionBy("order_date")
    caught = F.sum(known).over(whole_day.orderBy("days_late")) * 100 >= F.sum(known).over(whole_day) * percent
    return (delays.withColumn("caught", caught).groupBy("order_date")
            .agg(F.sum("n").alias("lines"),
                 F.sum(F.when(late.isNull(), F.col("n")).otherwise(0)).alias("unknown_lines"),
                 F.sum(F.when(late > 0, F.col("n")).otherwise(0)).alias("late_lines"),
                 F.max("days_late").alias("max_days_late"),
                 F.min(F.when(F.col("caught"), late)).alias("window_days")))


def misread_price_audit(fact: DataFrame, dim_product: DataFrame, rates: DataFrame,
                        above: float = 10.0) -> DataFrame:
    """Sales lines priced more than ``above`` times their product's catalog maximum.

    A lost decimal separator makes a price 100 times too high. ``fact`` carries
    each line's event, cart position, product number and raw texts.
    """
    rate = rates.select(F.col("currency_code").alias("price_currency"),
                        F.col("exchange_rate_to_usd").cast("double").alias("rate"))
    catalog = (dim_product.where((F.col("product_id") != UNKNOWN_PRODUCT_ID) & (F.col("max_price") > 0))
               .join(rate, "price_currency", "left")
               .select("product_id", (F.col("max_price") * F.coalesce("rate", F.lit(1.0)))
                       .alias("catalog_max_usd")))
    return (fact.join(catalog, "product_id")
            .withColumn("ratio", F.col("price_usd").cast("double") / F.col("catalog_max_usd"))
            .where(F.col("ratio") > above)
            .dropDuplicates(["mongo_id", "cart_position"])
            .select("mongo_id", F.col("cart_position").cast("int").alias("cart_position"), "order_id",
                    "store_id", "product_id", F.col("raw_price").alias("price_text"),
                    F.col("raw_currency").alias("currency_label"), "price_usd", "line_total_usd",
                    "catalog_max_usd", "ratio"))
