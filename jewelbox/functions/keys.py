"""Surrogate keys.

A key is the first 15 hex digits of the MD5 of the natural key, read as a
non-negative 60-bit integer. Each part is written as its length, a colon and
its text, and a NULL part as ``N``, so NULL differs from every text and no
two different tuples share an encoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_parts(*cols: Column | str) -> Column:
    parts = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("N")))
    return F.concat(*parts)


def surrogate_key(*cols: Column | str) -> Column:
    """A stable non-negative 60-bit key determined by the given columns."""
    digest = F.md5(encode_parts(*cols))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
