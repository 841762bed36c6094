"""Declared schemas of the raw inputs.

Reading with a fixed schema keeps the jobs from depending on inference and
lets the Parquet reader prune nested cart fields.
"""

from pyspark.sql import types as T

CART_ITEM = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("currency", T.StringType()),
])

TRACKING_EVENTS = T.StructType([
    T.StructField("mongo_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("user_id_db", T.StringType()),
    T.StructField("email_address", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("time_stamp", T.LongType()),
    T.StructField("collection", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("current_url", T.StringType()),
    T.StructField("referrer_url", T.StringType()),
    T.StructField("cart_products", T.ArrayType(CART_ITEM)),
])

EVENT_ARRIVALS = T.StructType([
    T.StructField("mongo_id", T.StringType()),
    T.StructField("received_at", T.LongType()),
])

PRODUCTS_RAW = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("min_price_format", T.StringType()),
])

IP_LOCATIONS = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("country_long", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
])

CURRENCY_RATES = T.StructType([
    T.StructField("currency_code", T.StringType()),
    T.StructField("currency_name", T.StringType()),
    T.StructField("exchange_rate_to_usd", T.DecimalType(15, 9)),
    T.StructField("effective_date", T.DateType()),
])

DOMAIN_COUNTRIES = T.StructType([
    T.StructField("domain_suffix", T.StringType()),
    T.StructField("country", T.StringType()),
])
