"""Cleaning and auditing the scraped product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import encode_parts
from .staging import whole_number

UNKNOWN_PRODUCT_ID = -1
UNKNOWN_PRODUCT_NAME = "Unknown / Discontinued Product"

# Catalog currencies the shop accepts.
ACCEPTED_CATALOG_CURRENCIES = ("EUR", "USD", "BGN", "GBP", "TRY", "PLN")

STAGED_PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("min_price_original", T.DoubleType()),
    T.StructField("max_price_original", T.DoubleType()),
    T.StructField("price_currency", T.StringType()),
])

_RAW_COLUMNS = ["product_id", "product_name", "sku", "collection", "product_type", "category",
                "gender", "price", "min_price", "max_price", "min_price_format"]


def numeric_products(products: DataFrame) -> DataFrame:
    """Catalog rows whose id reads as a whole number, with that number as ``pid``."""
    return products.withColumn("pid", whole_number("product_id")).where(F.col("pid").isNotNull())


def dedupe_best(products: DataFrame) -> DataFrame:
    """One row per numeric id: rows with a min_price first, then the highest price
    (NULL as 0), then the remaining columns ascending with NULLs last.

    ``min_by`` over an ordering struct is one aggregate with a map-side partial
    step, so an id scraped many times is reduced before the shuffle.
    """
    order = [F.col("min_price").isNull(), -F.coalesce("price", F.lit(0.0))]
    for c in _RAW_COLUMNS:
        order += [F.col(c).isNull(), F.col(c)]
    best = F.min_by(F.struct(*_RAW_COLUMNS), F.struct(*order))
    return (numeric_products(products).groupBy("pid").agg(best.alias("__row"))
            .select("pid", *[F.col(f"__row.{c}").alias(c) for c in _RAW_COLUMNS]))


def infer_catalog_currency(fmt) -> F.Column:
    """EUR when the shown minimum price has a euro sign, else USD for a dollar sign, else EUR."""
    fmt = F.col(fmt) if isinstance(fmt, str) else fmt
    return (F.when(fmt.contains("€"), F.lit("EUR"))
            .when(fmt.contains("$"), F.lit("USD"))
            .otherwise(F.lit("EUR")))


def unknown_product_member(spark) -> DataFrame:
    """The catalog row that lines with unknown products point to."""
    values = [UNKNOWN_PRODUCT_ID, UNKNOWN_PRODUCT_NAME, "UNKNOWN", None, None, None, None,
              0.0, 0.0, "USD"]
    return spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name)
                                   for v, f in zip(values, STAGED_PRODUCT_SCHEMA.fields)])


def clean_catalog(best: DataFrame) -> DataFrame:
    """Name, sku and price defaults, typed columns and the inferred catalog currency."""
    return best.select(
        F.col("pid").alias("product_id"),
        F.coalesce("product_name", F.lit("Unknown Product")).alias("product_name"),
        F.coalesce("sku", F.lit("UNKNOWN")).alias("sku"),
        "collection", "product_type", "category", "gender",
        F.coalesce("min_price", F.lit(0.0)).alias("min_price_original"),
        F.coalesce("max_price", F.lit(0.0)).alias("max_price_original"),
        infer_catalog_currency("min_price_format").alias("price_currency"),
    )


def add_unknown_member(stg: DataFrame) -> DataFrame:
    """Append the product -1 row that lines with unknown products point to."""
    return stg.unionByName(unknown_product_member(stg.sparkSession))


def stage_products(products: DataFrame) -> DataFrame:
    """One cleaned row per product id, defaults filled, plus the unknown-product member."""
    return add_unknown_member(clean_catalog(dedupe_best(products)))


def catalog_currency_check(stg_products: DataFrame,
                           accepted=ACCEPTED_CATALOG_CURRENCIES) -> DataFrame:
    """Catalog currencies outside the accepted list, with their row counts."""
    return (stg_products.where(F.col("price_currency").isNotNull()
                               & ~F.col("price_currency").isin(*accepted))
            .groupBy("price_currency").agg(F.count(F.lit(1)).alias("rows")))


def catalog_duplicate_audit(products: DataFrame) -> DataFrame:
    """Numeric product ids scraped more than once, and how their rows disagree."""
    whole_row = encode_parts(*_RAW_COLUMNS)
    return (numeric_products(products)
            .groupBy(F.col("pid").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("price").alias("distinct_prices"),
                 F.count("min_price").alias("with_min_price"),
                 F.count_distinct(whole_row).alias("__distinct_rows"))
            .where(F.col("rows") >= 2)
            .select("product_id", "rows", "distinct_prices", "with_min_price",
                    (F.col("rows") - F.col("__distinct_rows")).alias("exact_repeats")))
