"""Dimension builders: calendar, product, customer, store, location, currency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import surrogate_key
from ..functions.time import as_date
from ..functions.urls import host_suffixes, url_host
from .catalog import UNKNOWN_PRODUCT_ID
from .geo import LOCATION_PARTS

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)  # exclusive


def in_calendar(day: F.Column, start=CALENDAR_START, end=CALENDAR_END) -> F.Column:
    """Whether the calendar holds a day."""
    return (day >= F.lit(as_date(start))) & (day < F.lit(as_date(end)))


def dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day in ``[start, end)`` with a ``yyyyMMdd`` key and English names.

    day_of_week counts from Sunday = 1; Saturday and Sunday are the weekend.
    """
    start, end = as_date(start), as_date(end)
    days = (end - start).days
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(0, max(days, 0), numPartitions=1)
            .select(day.alias("date_day"))
            .select(
                F.date_format("date_day", "yyyyMMdd").alias("date_key"),
                "date_day",
                F.year("date_day").cast("long").alias("year"),
                F.quarter("date_day").cast("long").alias("quarter"),
                F.month("date_day").cast("long").alias("month"),
                F.dayofmonth("date_day").cast("long").alias("day"),
                F.date_format("date_day", "MMMM").alias("month_name"),
                F.date_format("date_day", "EEEE").alias("day_name"),
                F.dayofweek("date_day").cast("long").alias("day_of_week"),
                F.dayofweek("date_day").isin(1, 7).alias("is_weekend"),
            ))


def dim_product(stg_products: DataFrame, pin_unknown: bool = True) -> DataFrame:
    """The product dimension, keyed by a hash of product_id; the unknown member keeps -1.

    Without ``pin_unknown`` that member's key is hashed too. Sales of unknown
    products, keyed -1, then have no parent, and the relationship check warns of them.
    """
    key = surrogate_key("product_id")
    if pin_unknown:
        key = F.when(F.col("product_id") == UNKNOWN_PRODUCT_ID, F.lit(UNKNOWN_PRODUCT_ID).cast("long")).otherwise(key)
    return stg_products.select(
        key.alias("product_key"), "product_id", "product_name", "sku", "collection",
        "product_type", "category", "gender",
        F.col("min_price_original").alias("min_price"),
        F.col("max_price_original").alias("max_price"),
        "price_currency",
    )


def latest_attributes(cols: list[str], ts: str = "event_ts", tiebreak: str = "mongo_id") -> list:
    """Aggregates taking ``cols`` together from each group's newest line.

    Newest is the greatest ``ts`` (NULL oldest), ties to the greatest
    ``tiebreak``. A NULL on the newest line stays NULL. ``max_by`` is one
    partial-then-final aggregate, so a heavy key is pre-reduced map-side.
    """
    newest = F.max_by(F.struct(*cols), F.struct(F.col(ts).isNotNull(), F.col(ts), F.col(tiebreak)))
    return [newest.getField(c).alias(c) for c in cols]


def customer_lifetime(lines: DataFrame) -> DataFrame:
    """Each user's first and last order date, distinct orders and line count."""
    return (lines.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.count_distinct("order_id").alias("total_orders"),
                 F.count(F.lit(1)).alias("total_lines")))


def dim_customer(lines: DataFrame) -> DataFrame:
    """One row per user: newest email, device and agent, first order date, order count."""
    attrs = ["email", "device_id", "user_agent"]
    known = lines.where(F.col("user_id").isNotNull())
    # counted apart, as the attributes would be shuffled with every order otherwise
    orders = known.groupBy("user_id").agg(F.count_distinct("order_id").alias("total_orders"))
    return (known.groupBy("user_id")
            .agg(F.struct(*latest_attributes(attrs)).alias("__a"),
                 F.min("order_date").alias("first_order_date"))
            .join(orders, "user_id")
            .select("user_id", *[F.col(f"__a.{c}").alias(c) for c in attrs],
                    "first_order_date", "total_orders"))


def match_host_country(hosts: DataFrame, host_col: str, domain_countries: DataFrame,
                       out: str = "country") -> DataFrame:
    """Add the country of the longest suffix in ``domain_countries`` that the host ends with.

    Each host is expanded into its dot-boundary suffixes and equi-joined to the
    suffix table (a small seed the planner broadcasts by its size), so no
    pattern is matched against every suffix.
    """
    suffixes = domain_countries.select(F.col("domain_suffix").alias("__suffix"),
                                       F.col("country").alias("__country"))
    cand = (hosts.where(F.col(host_col).isNotNull())
            .select(F.col(host_col).alias("__host"),
                    F.explode(host_suffixes(host_col)).alias("__cand")).distinct())
    best = (cand.join(suffixes, cand["__cand"] == suffixes["__suffix"])
            .groupBy("__host")
            .agg(F.max_by("__country", F.length("__suffix")).alias(out)))
    return hosts.join(best, hosts[host_col] == best["__host"], "left").drop("__host")


def _main_hosts(lines: DataFrame, stores_without_url: bool) -> DataFrame:
    """Each store's most common checkout host (ties to the smallest host)."""
    base = lines.where(F.col("store_id").isNotNull())
    if not stores_without_url:
        base = base.where(F.col("current_url").isNotNull())
    hosts = (base.select("store_id", url_host("current_url").alias("host"))
             .groupBy("store_id", "host").agg(F.count(F.lit(1)).alias("n")))
    rank = F.struct(F.col("host").isNull(), -F.col("n"), F.col("host"))
    return hosts.groupBy("store_id").agg(F.min_by("host", rank).alias("store_domain"))


def store_attributes(lines: DataFrame, domain_countries: DataFrame) -> DataFrame:
    """Each store's most common checkout host and the country its host suffix names."""
    main = _main_hosts(lines, stores_without_url=False)
    with_country = match_host_country(main, "store_domain", domain_countries, out="store_country")
    return with_country.select("store_id", "store_domain", "store_country")


def dim_store(lines: DataFrame, domain_countries: DataFrame) -> DataFrame:
    """One row per store seen in staged lines, named ``Store <id>``, with host and country.

    Stores whose lines carry no URL keep a NULL host and country.
    """
    main = _main_hosts(lines, stores_without_url=True)
    with_country = match_host_country(main, "store_domain", domain_countries, out="store_country")
    return with_country.select("store_id",
                               F.concat(F.lit("Store "), F.col("store_id")).alias("store_name"),
                               "store_domain", "store_country")


def dim_location(stg_ips: DataFrame) -> DataFrame:
    """Distinct (country, region, city) triples with the key staging gives them.

    The key is a function of the triple, so grouping by the key groups the
    triples, and the planner then knows the key is unique.
    """
    return (stg_ips.groupBy("location_key")
            .agg(*[F.any_value(c).alias(c) for c in LOCATION_PARTS]))


def dim_currency_rate(rates: DataFrame) -> DataFrame:
    """The rate seed with typed code and an exact decimal rate."""
    return rates.select(
        F.col("currency_code").cast("string").alias("currency_code"),
        F.col("currency_name").cast("string").alias("currency_name"),
        F.col("exchange_rate_to_usd").cast(T.DecimalType(38, 9)).alias("exchange_rate_to_usd"),
        F.col("effective_date").cast("date").alias("effective_date"),
    )
