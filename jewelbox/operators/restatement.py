"""Reported revenue with its known errors corrected, one correction at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.currency import DEFAULT_CODE, normalize_currencies
from ..functions.prices import exact_price_from_text
from ..session import materialize
from ..sources.versions import read_version, write_version
from .dimensions import in_calendar
from .lookup import join_lookup
from .star import MONEY, convert_currency

AROUND = r"(?U)^\s+|\s+$"  # white space of any alphabet, no-break spaces included
DIGITS = r"(?s)[0-9](?:.*[0-9])?"  # from the first digit to the last


def corrected_price(text: str = "raw_price") -> Column:
    """The price that a text shows between its first and last digit; 0 when that can't be read."""
    shown = F.regexp_extract(text, DIGITS, 0)
    price = F.when(shown != "", exact_price_from_text(shown)).otherwise(exact_price_from_text(text))
    return F.coalesce(price, F.lit(0).cast("decimal(31,2)"))


def corrected_currency(lines: DataFrame, rates: DataFrame, out: str) -> DataFrame:
    """Add the currency of ``raw_currency``, read without outer white space; codes with a rate count in any case."""
    lines = normalize_currencies(lines.withColumn("__label", F.regexp_replace("raw_currency", AROUND, "")),
                                 "__label", out="__code", matched_col="__known")
    codes = rates.groupBy(F.upper("currency_code").alias("__upper")).agg(F.min("currency_code").alias("__rated"))
    found = lines.join(codes, F.upper("__label") == F.col("__upper"), "left")
    code = F.when(F.col("__known"), F.col("__code")).otherwise(F.coalesce("__rated", F.lit(DEFAULT_CODE)))
    return found.withColumn(out, code).drop("__label", "__code", "__known", "__upper", "__rated")


def corrected_lines(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Each sales line once, with what it was reported as and what it should have been.

    ``copies`` is how often the line was reported. ``counts`` is false for
    lines of a resent order: only its earliest event that has lines counts.
    ``reported_usd`` is one copy's amount as reported, ``reread_usd`` the same
    with the price read anew, ``restated_usd`` with the currency read anew too.
    Staged ``lines`` carry cart_position, raw_price, raw_currency and time_stamp.
    """
    columns = ["order_id", "store_id", "order_date", "time_stamp", "quantity", "raw_price", "raw_currency",
               "currency_code"]
    once = materialize(lines.groupBy("mongo_id", "cart_position")
                       .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*columns)).alias("line"))
                       .select("mongo_id", "cart_position", "copies", "line.*"), "sales-lines")
    sent = F.struct(F.col("time_stamp").isNull().alias("untimed"), "time_stamp", "mongo_id")
    resent = (once.groupBy(F.col("order_id").alias("__order"))
              .agg(F.min(sent)["mongo_id"].alias("__first"), F.max("mongo_id").alias("__a"), F.min("mongo_id").alias("__b"))
              .where(F.col("__a") != F.col("__b")).select("__order", "__first"))
    out = join_lookup(once, materialize(resent, "resent-orders"), "order_id", "__order", spread_by="mongo_id")
    out = out.withColumn("counts", F.coalesce(F.col("__first") == F.col("mongo_id"), F.lit(True)))

    def amount(df: DataFrame, price: Column, name: str) -> DataFrame:
        priced = convert_currency(df, rates, price, F.col("quantity")).drop("price_usd")
        return priced.withColumn(name, F.coalesce("line_total_usd", F.lit(0).cast(MONEY))).drop("line_total_usd")

    out = amount(out, exact_price_from_text("raw_price"), "reported_usd")
    out = amount(out, corrected_price(), "reread_usd")
    out = corrected_currency(out, rates, "currency_code")
    out = amount(out, corrected_price(), "restated_usd")
    return out.select("mongo_id", "cart_position", "order_id", "store_id", "order_date", "quantity", "currency_code",
                      corrected_price().alias("price_original"), "copies", "counts",
                      "reported_usd", "reread_usd", "restated_usd")


def restate_revenue(lines: DataFrame, rates: DataFrame, path: str) -> DataFrame:
    """Revenue per store and month as reported, each correction's change, and as restated.

    The corrected lines become the newest version of the table at ``path``;
    the stored fact stays as it is. ``reported`` plus the four changes is
    ``restated``.
    """
    write_version(corrected_lines(lines, rates), path)
    stored = read_version(lines.sparkSession, path)
    one, counts = F.col("reported_usd"), F.col("counts")
    parts = {
        "reported": one * F.col("copies"),
        "repeats": one * (1 - F.col("copies")),
        "resends": F.when(~counts, -one),
        "prices": F.when(counts, F.col("reread_usd") - one),
        "currencies": F.when(counts, F.col("restated_usd") - F.col("reread_usd")),
        "restated": F.when(counts, F.col("restated_usd")),
    }
    month = F.when(in_calendar(F.col("order_date")), F.trunc("order_date", "month"))
    return stored.groupBy("store_id", month.alias("order_month")).agg(
        *[F.coalesce(F.sum(part.cast(MONEY)), F.lit(0)).cast(MONEY).alias(name) for name, part in parts.items()])
