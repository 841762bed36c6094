"""The sales fact and the wide reporting mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import surrogate_key
from ..functions.prices import PRICE_DECIMAL, exact_price_from_text
from .catalog import UNKNOWN_PRODUCT_ID
from .lookup import fits_broadcast, join_lookup

MONEY = T.DecimalType(38, 9)
RATE = T.DecimalType(15, 9)

FACT_COLUMNS = [
    "sales_order_item_key", "date_key", "product_key", "user_id", "store_id", "location_key",
    "order_id", "ip_address", "order_date", "quantity", "price_original", "currency_code",
    "price_usd", "line_total_usd", "is_paypal", "event_ts",
]

MART_COLUMNS = [
    "sales_order_item_key", "order_id", "ip_address", "event_ts", "order_date", "date_key",
    "order_year", "order_quarter", "order_month", "order_month_name", "order_day",
    "day_of_week", "day_name", "is_weekend", "product_key", "product_id", "product_name", "sku",
    "collection", "product_type", "category", "gender", "product_min_price",
    "product_max_price", "product_currency", "user_id", "email", "device_id", "user_agent",
    "customer_first_order_date", "customer_lifetime_orders", "is_first_order",
    "days_since_first_order", "store_id", "store_name", "store_domain", "store_country",
    "location_key", "customer_country", "customer_region", "customer_city", "currency_code",
    "exchange_rate_to_usd", "quantity", "price_original", "price_usd", "line_total_usd",
    "unit_price_usd", "is_paypal", "is_unknown_product", "is_free_item",
]


# The catalog and the places may be so many times the broadcast threshold before
# the mart's lines, which are many more and wider, are shuffled to join them.
WORTH_BROADCAST = 8

# dimension -> its key and the columns it gives the mart, by their names in the dimension
MART_DIMENSIONS = {
    "dim_date": ("date_key", {
        "date_key": "__cal_key", "year": "order_year", "quarter": "order_quarter",
        "month": "order_month", "month_name": "order_month_name", "day": "order_day",
        "day_of_week": "day_of_week", "day_name": "day_name", "is_weekend": "is_weekend"}),
    "dim_currency_rate": ("currency_code", {"exchange_rate_to_usd": "exchange_rate_to_usd"}),
    "dim_store": ("store_id", {
        "store_name": "store_name", "store_domain": "store_domain", "store_country": "store_country"}),
    "dim_product": ("product_key", {
        "product_id": "product_id", "product_name": "product_name", "sku": "sku",
        "collection": "collection", "product_type": "product_type", "category": "category",
        "gender": "gender", "min_price": "product_min_price", "max_price": "product_max_price",
        "price_currency": "product_currency"}),
    "dim_location": ("location_key", {
        "country_name": "customer_country", "region_name": "customer_region", "city_name": "customer_city"}),
    "dim_customer": ("user_id", {
        "email": "email", "device_id": "device_id", "user_agent": "user_agent",
        "first_order_date": "customer_first_order_date", "total_orders": "customer_lifetime_orders"}),
}

# mart columns computed from others
COMPUTED = {
    "date_key": ("__cal_key",),
    "is_first_order": ("order_date", "customer_first_order_date"),
    "days_since_first_order": ("order_date", "customer_first_order_date"),
    "unit_price_usd": ("line_total_usd", "quantity"),
    "is_unknown_product": ("product_key",),
    "is_free_item": ("price_original",),
}


def mart_inputs(columns) -> tuple[list[str], list[str]]:
    """The fact's columns and the dimensions from which some of the mart's columns come."""
    wanted = {source for c in columns for source in COMPUTED.get(c, (c,))}
    dims = [name for name, (_, given) in MART_DIMENSIONS.items() if wanted & {*given.values()}]
    wanted |= {"sales_order_item_key", *[MART_DIMENSIONS[name][0] for name in dims]}
    return [c for c in FACT_COLUMNS if c in wanted], dims


def unique_on(df: DataFrame, key: str) -> DataFrame:
    """State that ``df`` has one row per ``key``.

    Dimension tables are unique on their keys by construction; saying so with
    a de-duplication lets Catalyst drop a left join whose columns a query
    never reads, so reports over the mart only pay for the dimensions they use.
    """
    return df.dropDuplicates([key])


def lookup_product_key(lines: DataFrame, dim_product: DataFrame, spread_by: str = "mongo_id") -> DataFrame:
    """Add product_key by product_id; products missing from the catalog get -1."""
    keys = unique_on(dim_product.select(F.col("product_id").alias("__pid"),
                                        F.col("product_key").alias("__pk")), "__pid")
    joined = join_lookup(lines, keys, "product_id", "__pid", spread_by=spread_by)
    return joined.withColumn(
        "product_key", F.coalesce(F.col("__pk"), F.lit(UNKNOWN_PRODUCT_ID).cast("long"))
    ).drop("__pk")


def geolocate(lines: DataFrame, stg_ips: DataFrame, spread_by: str = "mongo_id") -> DataFrame:
    """Add location_key by exact IP text; an unknown IP stays NULL.

    The IP table has one row per IP, so the join never adds rows. It grows with
    traffic, and lines that share an IP or have none spread over all tasks.
    """
    ips = stg_ips.select(F.col("ip_address").alias("__ip"), "location_key")
    return join_lookup(lines, ips, "ip_address", "__ip", spread_by=spread_by)


def money_product(amount: F.Column, rate: F.Column) -> F.Column:
    """``amount x rate`` rounded half up to 9 decimals, computed exactly.

    The full product needs more digits than a decimal holds, so amount is
    split at 10^12 and rate at its decimal point. Only the product of the two
    lower parts has more than 9 decimals and needs rounding. Results of more
    than 28 digits before the point are NULL.
    """
    whole = F.floor(rate).cast("decimal(6,0)")
    billionths = ((rate - whole) * 1_000_000_000).cast("decimal(9,0)")
    low = (amount % F.lit(10 ** 12).cast("decimal(13,0)")).cast("decimal(14,2)")
    high = ((amount - low) / F.lit(10 ** 12).cast("decimal(13,0)")).cast("decimal(17,0)")
    parts = [F.try_multiply(amount, whole), high * billionths * F.lit(1000).cast("decimal(4,0)"),
             F.round(low * (billionths * F.lit("0.000000001").cast("decimal(9,9)")).cast("decimal(9,9)"), 9)]
    total = parts[0].try_cast("decimal(36,9)") + parts[1].try_cast("decimal(36,9)")
    return F.try_add(total, parts[2].cast("decimal(36,9)")).try_cast(MONEY)


def convert_currency(lines: DataFrame, rates: DataFrame, price: F.Column,
                     quantity: F.Column) -> DataFrame:
    """Add price_usd and line_total_usd; a currency without a rate converts at 1.

    The rate seed is tiny; the planner broadcasts it from its measured size.
    """
    r = unique_on(rates.select(F.col("currency_code").alias("__cc"),
                               F.col("exchange_rate_to_usd").cast(RATE).alias("__rate")), "__cc")
    joined = lines.join(r, lines["currency_code"] == r["__cc"], "left")
    rate = F.coalesce(F.col("__rate"), F.lit(1).cast(RATE))
    line_amount = F.try_multiply(price, quantity.cast(T.DecimalType(20, 0))).try_cast(PRICE_DECIMAL)
    return (joined.withColumn("price_usd", money_product(price, rate))
            .withColumn("line_total_usd", money_product(line_amount, rate))
            .drop("__cc", "__rate"))


def date_key(day="order_date") -> F.Column:
    """The calendar's key of a day, such as 20240131."""
    return F.date_format(day, "yyyyMMdd")


def fact_sales_lines(lines: DataFrame, dim_product: DataFrame, stg_ips: DataFrame,
                     rates: DataFrame, keep: tuple[str, ...] = (), columns=FACT_COLUMNS) -> DataFrame:
    """One fact row per staged line with product, location and date keys and USD amounts.

    ``lines`` must carry ``raw_price`` so that money is read exactly from the
    text rather than through a double. Keys that are not among ``columns`` are
    not looked up; their tables may then be None.
    """
    price = exact_price_from_text("raw_price")
    # made first, as it is shorter than the event id that the lookups would shuffle otherwise
    item = "sales_order_item_key"
    f = lines.withColumn(item, surrogate_key("mongo_id", "product_id"))
    f = lookup_product_key(f, dim_product, spread_by=item) if "product_key" in columns else f
    f = geolocate(f, stg_ips, spread_by=item) if "location_key" in columns else f
    f = f.withColumn("__price", price)
    f = convert_currency(f, rates, F.col("__price"), F.col("quantity"))
    computed = {
        "date_key": date_key(),
        "quantity": F.col("quantity").cast(MONEY),
        "price_original": F.col("__price").cast(MONEY),
    }
    return f.select(*[computed.get(c, F.col(c)).alias(c) for c in columns], *keep)


def mart_sales_complete(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                        dim_customer: DataFrame, dim_store: DataFrame, dim_location: DataFrame,
                        dim_currency_rate: DataFrame, keep: tuple[str, ...] = (),
                        columns=MART_COLUMNS, by_day: bool = False) -> DataFrame:
    """Left-join the fact to all six dimensions into one wide line-level table.

    The planner broadcasts small dimensions (calendar, rates, stores). Large
    ones (customers, products, locations) are joined so that a best-selling
    product or lines without a location spread over all tasks (``lookup``).
    With fewer ``columns``, only the dimensions that give them are joined
    (``mart_inputs``); the others may be None.

    ``by_day`` brings the lines of an order day together for storing them
    (``write_partitioned`` with ``together``). That comes before the small
    dimensions are joined, so that their columns aren't shuffled. The catalog
    and the places count as small up to ``WORTH_BROADCAST`` times the broadcast
    threshold, and the date key is written anew from the order date.
    """
    given = {"dim_date": dim_date, "dim_currency_rate": dim_currency_rate, "dim_store": dim_store,
             "dim_product": dim_product, "dim_location": dim_location, "dim_customer": dim_customer}
    tables = {}
    for name in mart_inputs(columns)[1]:
        key, names = MART_DIMENSIONS[name]
        tables[name] = given[name].select(F.col(key).alias(f"__{key}"), *[F.col(c).alias(a) for c, a in names.items()])
    slow_growing = [name for name in ("dim_product", "dim_location") if name in tables]
    small = [name for name, table in tables.items()
             if by_day and fits_broadcast(table, WORTH_BROADCAST if name in slow_growing else 1)]
    m = fact.drop("date_key") if by_day else fact
    for name in [*[name for name in tables if name not in small], *small]:
        key, table = MART_DIMENSIONS[name][0], tables[name]
        if by_day and small and name == small[0]:
            m = m.hint("rebalance", "order_date")
        if by_day and name == "dim_date":
            m = m.withColumn("date_key", date_key())
        if name in ("dim_date", "dim_currency_rate", "dim_product"):
            table = unique_on(table, f"__{key}")
        if name in small and name in slow_growing:
            m = m.join(F.broadcast(table), m[key] == table[f"__{key}"], "left").drop(f"__{key}")
        elif name in ("dim_product", "dim_location", "dim_customer"):
            m = join_lookup(m, table, key, f"__{key}", spread_by="sales_order_item_key")
        else:
            m = m.join(table, m[key] == table[f"__{key}"], "left").drop(f"__{key}")
    if by_day and not small:
        m = m.hint("rebalance", "order_date")
    computed = dict(zip(COMPUTED, [F.col("__cal_key"), *customer_tenure(), *line_flags()]))
    return m.select(*[computed.get(c, F.col(c)).alias(c) for c in columns], *keep)


def customer_tenure(order_date="order_date", first="customer_first_order_date") -> list:
    """is_first_order (same day as the first order; false when unknown) and days since it."""
    first = F.col(first)
    return [F.coalesce(F.col(order_date) == first, F.lit(False)).alias("is_first_order"),
            F.datediff(order_date, first).cast("long").alias("days_since_first_order")]


def line_flags() -> list:
    """Unit price (line total / quantity, 9 decimals half up), unknown-product and free flags."""
    unit = F.round(F.try_divide(F.col("line_total_usd"),
                                F.col("quantity").cast(T.DecimalType(20, 0))), 9)
    return [unit.cast(MONEY).alias("unit_price_usd"),
            (F.col("product_key") == UNKNOWN_PRODUCT_ID).alias("is_unknown_product"),
            (F.col("price_original") == 0).alias("is_free_item")]
