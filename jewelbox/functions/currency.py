"""Mapping shop currency labels to ISO codes.

Labels are matched on the whole text by exact code points, with no trimming
or case folding. Unknown labels, NULL included, fall back to USD; the label
``Ucretsiz`` ("free") maps to no currency at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO code -> the shop labels that denote it (82 labels for 48 codes).
CURRENCY_LABELS = {
    "USD": ("$", "$US", "US $", "US$", "USD", "USD $", "dolar", "долл США"),
    "CAD": ("$ CAD", "CAD $", "加元", "加币$"),
    "EUR": ("EUR", "€", "евро", "يورو"),
    "GBP": ("£",),
    "AUD": ("AU $", "AUD $"),
    "NZD": ("NZD $",),
    "CHF": ("CHF", "CHF '", "швейцарских франка", "швейцарских франков"),
    "SEK": ("SEK", "kr", "шведских крон", "瑞典克朗", "، كرونة"),
    "PLN": ("PLN", "zł", "зл", "злотых"),
    "CZK": ("CZK", "Kč"),
    "HUF": ("Ft",),
    "RON": ("RON", "Lei"),
    "BGN": ("BGN", "лв"),
    "HRK": ("kn",),
    "RSD": ("din",),
    "UAH": ("₴",),
    "TRY": ("₺",),
    "ILS": ("דולר",),
    "AED": ("AED", "، درهم"),
    "KWD": ("د ك",),
    "MXN": ("MXN", "MXN $"),
    "BRL": ("R$",),
    "CLP": ("CLP",),
    "COP": ("COP $",),
    "PEN": ("PEN S", "PEN S/"),
    "BOB": ("BOB Bs",),
    "UYU": ("UYU",),
    "CRC": ("CRC ₡",),
    "GTQ": ("GTQ Q",),
    "DOP": ("DOP $",),
    "HNL": ("HNL L",),
    "PYG": ("₲",),
    "SGD": ("SGD $",),
    "HKD": ("HKD $", "港币$"),
    "TWD": ("NT$",),
    "CNY": ("¥", "￥"),
    "KRW": ("₩",),
    "THB": ("฿",),
    "VND": ("VND", "₫"),
    "PHP": ("₱",),
    "INR": ("₹",),
    "IDR": ("Rp",),
    "MYR": ("RM",),
    "ZAR": ("ZAR",),
    "KMF": ("KMF",),
    "ALL": ("Lekë",),
    "AZN": ("AZN",),
    "AFN": ("AFN",),
}

# Labels that mean "no charge" and so carry no currency.
NO_CURRENCY_LABELS = ("Ucretsiz",)

DEFAULT_CODE = "USD"

LABEL_SCHEMA = T.StructType([
    T.StructField("currency_label", T.StringType(), False),
    T.StructField("mapped_code", T.StringType(), True),
])


def label_rows(labels=None, no_currency=NO_CURRENCY_LABELS):
    """(label, code) pairs of the label table, ``Ucretsiz`` and the like mapping to NULL."""
    labels = CURRENCY_LABELS if labels is None else labels
    rows = [(label, code) for code, names in labels.items() for label in names]
    rows += [(label, None) for label in no_currency]
    return rows


def label_map(labels=None, no_currency=NO_CURRENCY_LABELS) -> Column:
    """The label table as a literal map column; Catalyst folds it into one constant."""
    pairs = []
    for label, code in label_rows(labels, no_currency):
        pairs += [F.lit(label), F.lit(code).cast("string")]
    return F.create_map(*pairs)


def normalize_currencies(df: DataFrame, col: str, out: str = "currency_code",
                         matched_col: str | None = None, default: str = DEFAULT_CODE,
                         labels=None) -> DataFrame:
    """Add the ISO code of a label column.

    The lookup is a constant map evaluated inside the generated code of the
    scan stage, so it needs no join, no shuffle and no broadcast.
    """
    table = label_map(labels)
    known = F.coalesce(F.map_contains_key(table, F.col(col)), F.lit(False))
    code = F.when(known, F.try_element_at(table, F.col(col))).otherwise(F.lit(default))
    df = df.withColumn(out, code)
    if matched_col:
        df = df.withColumn(matched_col, known)
    return df
