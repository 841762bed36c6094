"""Reading locale-formatted price text as numbers.

Shop pages show prices as ``1.234,56``, ``1,234.56``, ``1'234``, ``€199,99``,
``$1,234.56`` or ``199``. The rule, first match wins:

1. NULL, empty or all-blank text gives NULL.
2. Text ending in a comma and one or two digits: keep digits and commas, and
   read the comma as the decimal point.
3. Text ending in a period and one or two digits: keep digits and periods.
4. Anything else: keep digits only.

What is left is read as a number; nothing left, or two decimal points, gives
NULL, except that the exact text ``Free`` reads as 0. Signs are not kept.
Everything is a built-in expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that stand for a price of zero although they hold no digits.
FREE_TOKENS = ("Free",)

# Exact money type of a parsed price: two decimals are the most the rule keeps,
# and 29 digits before them the most that the stored amounts hold.
PRICE_DECIMAL = T.DecimalType(31, 2)


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*\z")


def price_digits(text: Column) -> Column:
    """The digit text the rule keeps, with a period as decimal point."""
    comma_decimal = text.rlike(r",[0-9]{1,2}\z")
    period_decimal = text.rlike(r"\.[0-9]{1,2}\z")
    return (
        F.when(comma_decimal, F.translate(F.regexp_replace(text, r"[^0-9,]", ""), ",", "."))
        .when(period_decimal, F.regexp_replace(text, r"[^0-9.]", ""))
        .otherwise(F.regexp_replace(text, r"[^0-9]", ""))
    )


def _parse(text: Column, dtype, free_tokens) -> Column:
    value = price_digits(text).try_cast(dtype)
    if free_tokens:
        value = F.when(text.isin(*free_tokens), F.lit(0).cast(dtype)).otherwise(value)
    return F.when(is_blank(text), F.lit(None).cast(dtype)).otherwise(value)


def price_from_text(text: Column | str, free_tokens=FREE_TOKENS) -> Column:
    """The price a text denotes, as a double (NULL when unreadable)."""
    text = F.col(text) if isinstance(text, str) else text
    return _parse(text, T.DoubleType(), free_tokens)


def exact_price_from_text(text: Column | str, free_tokens=FREE_TOKENS) -> Column:
    """The same price as an exact decimal, for money arithmetic."""
    text = F.col(text) if isinstance(text, str) else text
    return _parse(text, PRICE_DECIMAL, free_tokens)
