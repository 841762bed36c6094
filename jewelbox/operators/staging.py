"""Staging of checkout events into cleaned cart lines.

A checkout line is one element of ``cart_products`` of an event whose
collection is exactly ``checkout_success`` and whose order_id is set. Lines
are cleaned (identity, price, currency, time, URLs) and then either kept
(``stage_sales_lines``) or set aside with a reason
(``quarantine_sales_lines``); every line goes to exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.currency import normalize_currencies
from ..functions.prices import is_blank, price_from_text
from ..functions.time import event_ts, utc_date
from ..functions.urls import http_url_or_null
from ..sources.readers import spread

CHECKOUT = "checkout_success"

STAGED_COLUMNS = [
    "mongo_id", "order_id", "device_id", "user_id", "email", "ip_address", "product_id",
    "store_id", "price_original", "quantity", "currency_code", "is_paypal", "event_ts",
    "order_date", "user_agent", "event_collection", "current_url", "referrer_url",
]

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def filter_checkouts(events: DataFrame) -> DataFrame:
    """Checkout events that carry an order number."""
    return events.where((F.col("collection") == CHECKOUT) & F.col("order_id").isNotNull())


def explode_cart(events: DataFrame) -> DataFrame:
    """One row per cart element with its 0-based position; NULL or empty carts give none."""
    cols = [c for c in events.columns if c != "cart_products"]
    return (
        events.select(*cols, F.posexplode("cart_products").alias("cart_position", "item"))
        .select(*cols, "cart_position",
                F.col("item.product_id").alias("raw_product_id"),
                F.col("item.price").alias("raw_price"),
                F.col("item.amount").alias("raw_amount"),
                F.col("item.currency").alias("raw_currency"))
    )


def checkout_lines(events: DataFrame) -> DataFrame:
    """Raw checkout cart lines, before any cleaning.

    When the events scan as fewer partitions than there are cores (one large
    file), the exploded lines are spread over all cores before the per-line
    parsing; inputs stored as many files are left as they are.
    """
    return spread(explode_cart(filter_checkouts(events)), source=events)


def whole_number(c) -> F.Column:
    """A text read as a whole number (optional sign, digits only), else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("long"))


def resolve_identity(account="user_id_db", device="device_id") -> F.Column:
    """The customer: the account id when present (empty text counts), else the device id."""
    return F.coalesce(F.col(account), F.col(device))


def sanitize_urls(df: DataFrame, cols=("current_url", "referrer_url")) -> DataFrame:
    """NULL every URL that does not start with ``http://`` or ``https://``."""
    return df.select(*[http_url_or_null(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def derive_event_time(epoch_col: str = "time_stamp") -> tuple[F.Column, F.Column]:
    """Event time and its UTC date from epoch seconds."""
    return event_ts(epoch_col), utc_date(epoch_col)


def reject_reason(price="price_original", quantity="raw_amount", product="product_id") -> F.Column:
    """The first rule a line breaks: bad price, then bad quantity, then bad product."""
    price, quantity, product = F.col(price), F.col(quantity), F.col(product)
    return (
        F.when(price.isNull() | (price < 0), F.lit("bad_price"))
        .when(quantity.isNull() | (quantity <= 0), F.lit("bad_quantity"))
        .when(product.isNull(), F.lit("bad_product"))
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a price >= 0, a quantity > 0 and a product id; free items stay."""
    return lines.where(reject_reason("price_original", "quantity", "product_id").isNull())


def parse_once(df: DataFrame, **exprs) -> DataFrame:
    """Add expensive columns computed exactly once per row.

    The columns come out of a one-element ``inline`` generator, which keeps
    Catalyst from copying their expressions into filters pushed below them,
    so a filter on a parsed price does not run the price regexes twice.
    """
    parsed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(parsed)))


def parse_lines(lines: DataFrame, default_currency: str = "USD") -> DataFrame:
    """Add the currency code, price and product number that raw cart lines show."""
    lines = normalize_currencies(lines, "raw_currency", out="currency_code",
                                 default=default_currency)
    return parse_once(lines, price_original=price_from_text("raw_price"),
                      product_id=whole_number("raw_product_id"))


def cleaned_lines(events: DataFrame, default_currency: str = "USD") -> DataFrame:
    """Checkout lines with every cleaned column and the first reason to reject them."""
    lines = parse_lines(checkout_lines(events), default_currency)
    ts, day = derive_event_time("time_stamp")
    return lines.select(
        "mongo_id", "order_id", "device_id",
        resolve_identity().alias("user_id"),
        F.col("email_address").alias("email"),
        F.col("ip").alias("ip_address"),
        "product_id",
        "store_id",
        "price_original",
        F.col("raw_amount").alias("quantity"),
        "currency_code",
        F.lit(False).alias("is_paypal"),
        ts.alias("event_ts"),
        day.alias("order_date"),
        "user_agent",
        F.col("collection").alias("event_collection"),
        http_url_or_null("current_url").alias("current_url"),
        http_url_or_null("referrer_url").alias("referrer_url"),
        "user_id_db", "cart_position", "raw_product_id", "raw_price", "raw_amount",
        "raw_currency", "time_stamp",
        reject_reason().alias("reject_reason"),
    )


def stage_sales_lines(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned checkout lines that pass the price, quantity and product checks.

    ``keep`` names extra lineage columns to carry along, such as
    ``cart_position``, ``raw_price`` or ``user_id_db``.
    """
    return cleaned_lines(events).where(F.col("reject_reason").isNull()) \
        .select(*STAGED_COLUMNS, *keep)


def quarantine_sales_lines(events: DataFrame) -> DataFrame:
    """Checkout lines that staging rejects, with the first reason that applies."""
    return cleaned_lines(events).where(F.col("reject_reason").isNotNull()).select(
        "mongo_id", "order_id",
        F.col("cart_position").cast("int").alias("cart_position"),
        F.col("raw_product_id").alias("product_id"),
        F.col("raw_price").alias("price"),
        F.col("raw_amount").alias("amount"),
        F.col("raw_currency").alias("currency"),
        F.col("reject_reason").alias("reason"),
    )


def price_text_parse(events: DataFrame) -> DataFrame:
    """Every distinct raw price text of checkout lines with the number read from it.

    Texts are counted first and parsed once each, so the regex work is
    proportional to the number of distinct texts.
    """
    counts = checkout_lines(events).groupBy(F.col("raw_price").alias("price_text")) \
        .agg(F.count(F.lit(1)).alias("line_count"))
    return counts.select("price_text", price_from_text("price_text").alias("price_original"),
                         "line_count")


def unreadable_prices(events: DataFrame) -> DataFrame:
    """Price texts of checkout lines that hold something, but no number.

    Words that stand for a price of zero (``Free``) count as unreadable too.
    """
    text = F.col("raw_price")
    read = price_from_text(text, free_tokens=())
    return (checkout_lines(events).where(~is_blank(text) & read.isNull())
            .groupBy(text.alias("price_text"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("order_id").alias("order_count")))


def currency_label_map(events: DataFrame) -> DataFrame:
    """Every distinct raw currency label of checkout lines with its ISO code."""
    counts = checkout_lines(events).groupBy(F.col("raw_currency").alias("currency_label")) \
        .agg(F.count(F.lit(1)).alias("line_count"))
    mapped = normalize_currencies(counts, "currency_label", out="currency_code",
                                  matched_col="matched")
    return mapped.select("currency_label", "currency_code", "matched", "line_count")


def zero_price_profile(events: DataFrame) -> DataFrame:
    """Which raw price texts of staged lines read as zero, with their share of zero lines."""
    zero = stage_sales_lines(events, keep=("raw_price",)).where(F.col("price_original") == 0)
    counts = zero.groupBy(F.col("raw_price").alias("price_text")) \
        .agg(F.count(F.lit(1)).alias("line_count"))
    total = F.sum("line_count").over(Window.partitionBy())
    return counts.select("price_text", "line_count",
                         (F.col("line_count") * 100.0 / total).alias("share_pct"))
