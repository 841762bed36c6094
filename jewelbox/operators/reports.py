"""Revenue, product, customer, store and geography reports over the mart.

**paid** means ``price_usd > 0``, **known** means ``is_unknown_product`` is
false, **revenue** is the sum of line_total_usd, **orders** the distinct
count of order_id and **AOV** revenue / orders. Sums stay exact decimals;
ratios rounded to 2 places are divided exactly and rounded half away from
zero before becoming doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.time import as_date
from .order_days import over_periods


def paid(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("price_usd") > 0)


def paid_known(mart: DataFrame) -> DataFrame:
    return mart.where((F.col("price_usd") > 0) & ~F.col("is_unknown_product"))


def orders_count(col: str = "order_id") -> Column:
    return F.count_distinct(col)


def ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded ratio as a double; NULL when the denominator is 0 or NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_2dp(num: Column | str, den: Column | str, scale_by: int = 1,
              whole_den: bool = True) -> Column:
    """Exact decimal ratio rounded half away from zero to 2 places, as a double.

    The hundredths are the whole quotient, and the exact remainder decides
    whether one more counts, so nothing is rounded twice. A whole-number
    denominator is a count or units; other ones are amounts.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    den = den.try_cast("decimal(20,0)" if whole_den else "decimal(29,9)")
    num = num.try_cast("decimal(32,9)") * F.lit(100 * scale_by).cast("decimal(5,0)")
    rest = num % den
    whole = ((num - rest) / den).cast("decimal(36,0)")
    more = F.when(F.abs(rest) * 2 >= F.abs(den), F.signum(num) * F.signum(den)).otherwise(0)
    hundredths = (whole + more.cast("decimal(1,0)")).cast("decimal(36,0)")
    return F.when(den != 0, (hundredths * F.lit("0.01").cast("decimal(2,2)")).cast("double"))


def revenue_kpis(days: DataFrame) -> DataFrame:
    """Paid orders, revenue, unrounded AOV and units in one row, from ``order_days``."""
    return over_periods(days).select(
        F.col("orders").alias("total_orders"), F.col("revenue").alias("total_revenue_usd"),
        ratio("revenue", "orders").alias("avg_order_value"), F.col("units").alias("total_units_sold"))


def monthly_revenue(days: DataFrame) -> DataFrame:
    """Paid orders, revenue and AOV per calendar month, in date order, from ``order_days``."""
    keys = ["order_year", "order_month", "order_month_name"]
    return (over_periods(days, *keys)
            .select(*keys, "orders", "revenue", ratio("revenue", "orders").alias("aov"))
            .orderBy(F.col("order_year").asc_nulls_last(), F.col("order_month").asc_nulls_last(),
                     F.col("order_month_name").asc_nulls_last()))


def quarterly_yoy(days: DataFrame) -> DataFrame:
    """Paid revenue per year and quarter against the same quarter of the previous year present, from ``order_days``."""
    q = days.groupBy("order_year", "order_quarter").agg(F.sum("revenue").alias("revenue"))
    w = Window.partitionBy("order_quarter").orderBy(F.col("order_year").asc_nulls_last())
    prev = F.when(F.col("order_year").isNotNull(), F.lag("revenue").over(w))
    q = q.withColumn("prev_year_revenue", prev)
    growth = F.when(F.col("prev_year_revenue") != 0, ratio_2dp(
        F.col("revenue") - F.col("prev_year_revenue"), F.col("prev_year_revenue"),
        scale_by=100, whole_den=False))
    return (q.select("order_year", "order_quarter", "revenue", "prev_year_revenue",
                     growth.alias("yoy_growth_pct"))
            .orderBy(F.col("order_year").asc_nulls_last(), F.col("order_quarter").asc_nulls_last()))


def daily_revenue(days: DataFrame, start=None, end=None) -> DataFrame:
    """Paid revenue and orders per order day in ``[start, end]``, from ``order_days``.

    Either bound defaults to the least or greatest order_date there is, which
    is the same as leaving that side open.
    """
    days = days.where(F.col("order_date").isNotNull())
    if start is not None:
        days = days.where(F.col("order_date") >= F.lit(as_date(start)))
    if end is not None:
        days = days.where(F.col("order_date") <= F.lit(as_date(end)))
    return over_periods(days, "order_date").select("order_date", "revenue", "orders")


def period_comparison(mart: DataFrame, start="2025-01-01", end="2025-06-30") -> DataFrame:
    """Paid revenue in ``[start, end]`` against the equally long period just before."""
    start, end = as_date(start), as_date(end)
    length = (end - start).days + 1
    prev_start, prev_end = start - dt.timedelta(days=length), start - dt.timedelta(days=1)
    d = F.col("order_date")
    rows = paid(mart).where(d.between(F.lit(prev_start), F.lit(end)))
    zero = F.lit(0).cast("decimal(38,9)")
    agg = rows.agg(
        F.coalesce(F.sum(F.when(d.between(F.lit(start), F.lit(end)), F.col("line_total_usd"))),
                   zero).alias("current_revenue"),
        F.coalesce(F.sum(F.when(d.between(F.lit(prev_start), F.lit(prev_end)),
                                F.col("line_total_usd"))), zero).alias("previous_revenue"))
    change = F.when(F.col("previous_revenue") != 0, F.try_divide(
        (F.col("current_revenue") - F.col("previous_revenue")).cast("double") * 100.0,
        F.col("previous_revenue").cast("double")))
    return agg.select("current_revenue", "previous_revenue", change.alias("change_pct"))


def category_performance(mart: DataFrame) -> DataFrame:
    """Paid, known lines per category by revenue."""
    return (paid_known(mart).groupBy("category")
            .agg(F.count_distinct("product_id").alias("products_in_category"),
                 orders_count().alias("orders"),
                 F.sum("quantity").alias("units_sold"),
                 F.sum("line_total_usd").alias("revenue"),
                 F.sum("line_total_usd").alias("__sum"), F.count("line_total_usd").alias("__n"))
            .select("category", "products_in_category", "orders", "units_sold", "revenue",
                    ratio_2dp("__sum", "__n").alias("avg_transaction_value"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()))


def new_vs_returning(mart: DataFrame) -> DataFrame:
    """Paid orders, customers and revenue split by first-day versus later orders."""
    kind = F.when(F.col("is_first_order"), F.lit("New Customer")).otherwise(F.lit("Returning Customer"))
    return (paid(mart).groupBy(kind.alias("customer_type"))
            .agg(orders_count().alias("orders"), F.count_distinct("user_id").alias("customers"),
                 F.sum("line_total_usd").alias("revenue"))
            .select("customer_type", "orders", "customers", "revenue",
                    ratio_2dp("revenue", "orders").alias("aov")))


def store_performance(mart: DataFrame) -> DataFrame:
    """Paid orders, revenue, AOV and customers per store country and store, by revenue."""
    return (paid(mart).groupBy("store_country", "store_name")
            .agg(orders_count().alias("orders"), F.sum("line_total_usd").alias("revenue"),
                 F.count_distinct("user_id").alias("unique_customers"))
            .select("store_country", "store_name", "orders", "revenue",
                    ratio_2dp("revenue", "orders").alias("aov"), "unique_customers")
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("store_country").asc_nulls_last(),
                     F.col("store_name").asc_nulls_last()))


def country_revenue_share(mart: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` customer countries by paid revenue with their share of all paid revenue.

    The share's denominator is a window over the per-country aggregate, which
    is small, so the single-partition window is cheap.
    """
    per = (paid(mart).groupBy("customer_country")
           .agg(orders_count().alias("orders"), F.count_distinct("user_id").alias("customers"),
                F.sum("line_total_usd").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())
    return (per.select("customer_country", "orders", "customers", "revenue",
                       ratio_2dp("revenue", "orders").alias("aov"),
                       ratio_2dp(F.col("revenue"), total, scale_by=100, whole_den=False)
                       .alias("revenue_share_pct"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_country").asc_nulls_last())
            .limit(k))


def unknown_product_impact(mart: DataFrame) -> DataFrame:
    """Orders and revenue touching products missing from the catalog, all lines counted."""
    unknown = F.col("is_unknown_product")
    agg = mart.agg(
        F.count_distinct(F.when(unknown, F.col("order_id"))).alias("orders_with_unknown_products"),
        F.sum(F.when(unknown, F.col("line_total_usd"))).alias("revenue_from_unknown_products"),
        orders_count().alias("__all_orders"),
        F.count(F.lit(1)).alias("__rows"))
    pct = F.when(F.col("__rows") > 0, ratio_2dp(F.col("orders_with_unknown_products"),
                                                F.col("__all_orders"), scale_by=100))
    return agg.select("orders_with_unknown_products", "revenue_from_unknown_products",
                      pct.alias("pct_of_total_orders"))


def basket_stats(mart: DataFrame) -> DataFrame:
    """Line items, orders, mean and largest lines per order.

    Lines are counted per order first (a partial aggregate per order), then
    summarised in one row.
    """
    per_order = (mart.where(F.col("order_id").isNotNull())
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("n")))
    agg = per_order.agg(F.sum("n").alias("total_line_items"),
                        F.count(F.lit(1)).alias("distinct_orders"),
                        F.max("n").alias("max_items_in_single_order"))
    return agg.select(F.coalesce("total_line_items", F.lit(0)).cast("long").alias("total_line_items"),
                      "distinct_orders",
                      ratio_2dp("total_line_items", "distinct_orders").alias("avg_items_per_order"),
                      "max_items_in_single_order")


def free_vs_paid(mart: DataFrame) -> DataFrame:
    """Always two rows: paid and free lines with their counts and revenue."""
    free = F.col("is_free_item")
    agg = mart.agg(
        F.count_if(~free).alias("paid_lines"),
        F.sum(F.when(~free, F.col("line_total_usd"))).alias("paid_revenue"),
        F.count_if(free).alias("free_lines"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("Paid Items").alias("item_type"), F.col("paid_lines").alias("line_items"),
                 F.col("paid_revenue").alias("revenue")),
        F.struct(F.lit("Free Items").alias("item_type"), F.col("free_lines").alias("line_items"),
                 F.lit(0).cast("decimal(38,9)").alias("revenue")),
    )))


def _best_groups(sales: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The lines of the ``k`` groups with the most revenue, with that revenue.

    Ranking needs only sums. Distinct orders, which shuffle every order id,
    are then left to count for the best groups alone.
    """
    best = (sales.groupBy(*keys).agg(F.sum("line_total_usd").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys]).limit(k)
            .select("revenue", *[F.col(c).alias(f"__{c}") for c in keys]))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys]
    return sales.join(F.broadcast(best), same).drop(*[f"__{c}" for c in keys])


def top_products(mart: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` catalogued products by paid revenue, with orders, units and revenue per unit."""
    keys = ["product_name", "category", "collection"]
    return (_best_groups(paid_known(mart), keys, k).groupBy(*keys, "revenue")
            .agg(orders_count().alias("orders"), F.sum("quantity").alias("units_sold"))
            .select(*keys, "orders", "units_sold", "revenue",
                    ratio_2dp("revenue", "units_sold").alias("avg_unit_price"))
            .orderBy(F.col("revenue").desc_nulls_last(),
                     *[F.col(c).asc_nulls_last() for c in keys]))


def top_product_names(mart: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` product names by paid revenue; products sharing a name merge."""
    return (paid_known(mart).groupBy("product_name")
            .agg(F.sum("line_total_usd").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last())
            .limit(k))


def customer_ltv(mart: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` customers by paid revenue with lifetime orders, AOV and lifespan."""
    keys = ["user_id", "customer_first_order_date", "customer_lifetime_orders"]
    return (_best_groups(paid(mart), keys, k).groupBy(*keys, F.col("revenue").alias("total_revenue"))
            .agg(orders_count().alias("orders_in_dataset"),
                 F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
            .select(*keys, "orders_in_dataset", "total_revenue",
                    ratio_2dp("total_revenue", "orders_in_dataset").alias("avg_order_value"),
                    "first_order", "last_order",
                    F.datediff("last_order", "first_order").cast("long").alias("customer_lifespan_days"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys]))


def freshness(mart: DataFrame) -> DataFrame:
    """The newest event time in the mart, which lies in its newest order day: other days are not read."""
    newest = mart.agg(F.max("order_date")).scalar()
    return mart.where(F.col("order_date") == newest).agg(F.max("event_ts").alias("latest_event_ts"))


def default_as_of(mart: DataFrame, cap="2025-06-30"):
    return mart.where(F.col("order_date") <= F.lit(as_date(cap))).agg(F.max("order_date")).first()[0]


def slice_metrics(mart: DataFrame, as_of=None, months: int = 12,
                  by: tuple[str, ...] = ("category", "customer_country"),
                  filters: Column | None = None) -> DataFrame:
    """Revenue, orders, AOV, units and mean price per slice over trailing months.

    Rows with ``as_of - months < order_date <= as_of`` count, free ones included.
    """
    as_of = as_date(as_of) if as_of is not None else default_as_of(mart)
    start = F.add_months(F.lit(as_of), -months)
    rows = mart.where((F.col("order_date") > start) & (F.col("order_date") <= F.lit(as_of)))
    if filters is not None:
        rows = rows.where(filters)
    return (rows.groupBy(*by)
            .agg(F.sum("line_total_usd").alias("revenue"), orders_count().alias("orders"),
                 F.sum("quantity").alias("units"),
                 F.avg(F.col("price_usd").cast("double")).alias("avg_price_usd"))
            .select(*by, "revenue", "orders", ratio("revenue", "orders").alias("aov"),
                    "units", "avg_price_usd"))


def revenue_by_currency(mart: DataFrame) -> DataFrame:
    """Paid revenue per transaction currency, original and USD, flagging missing rates."""
    return (paid(mart).groupBy("currency_code")
            .agg(F.count(F.lit(1)).alias("lines"), orders_count().alias("orders"),
                 F.sum((F.col("price_original").cast("decimal(31,2)")
                        * F.col("quantity").cast("decimal(20,0)")).cast("decimal(38,9)"))
                 .alias("revenue_original"),
                 F.sum("line_total_usd").alias("revenue_usd"),
                 F.bool_or(F.col("exchange_rate_to_usd").isNotNull()).alias("has_rate")))


def weekday_revenue(days: DataFrame) -> DataFrame:
    """Paid orders and revenue per day of the week with the weekend flag, from ``order_days``."""
    keys = ["day_of_week", "day_name", "is_weekend"]
    return (over_periods(days, *keys)
            .select(*keys, "orders", "revenue", ratio("revenue", "orders").alias("aov")))


def mart_partition_manifest(mart: DataFrame) -> DataFrame:
    """Rows, orders and revenue per order_date partition, for pruning and reconciliation."""
    return (mart.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("line_count"), orders_count().alias("order_count"),
                 F.sum("line_total_usd").alias("revenue")))


def approx_customers_by_country(mart: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct paying customers per country (HyperLogLog++), exact line counts."""
    return (paid(mart).groupBy("customer_country")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_customers"),
                 F.count(F.lit(1)).alias("exact_lines")))


def order_value_quantiles(mart: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of paid order value per store country.

    Order values are summed per (store_country, order_id) first, then a
    mergeable quantile sketch (``percentile_approx``) runs per country, so a
    heavy country is summarised map-side rather than collected.
    """
    orders = (paid(mart).where(F.col("order_id").isNotNull())
              .groupBy("store_country", "order_id")
              .agg(F.sum("line_total_usd").cast("double").alias("value")))
    agg = orders.groupBy("store_country").agg(
        F.percentile_approx("value", list(qs), accuracy).alias("__qv"),
        F.count(F.lit(1)).alias("orders"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("__qv").alias("v"))
    return (agg.select("store_country", "orders", F.explode(pairs).alias("__p"))
            .select("store_country", F.col("__p.q").alias("q"), F.col("__p.v").alias("order_value"),
                    "orders"))
