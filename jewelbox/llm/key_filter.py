"""A bit table of keys that keeps rows with no match in a join out of its shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

BITS_PER_KEY = 16
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 29  # 8 kB to 64 MB


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """One bit per 64-bit hash, at the hash modulo the table's size, as 64-bit words.

    The table grows with the number of hashes up to ``MOST_BITS``; one bit in
    16 or fewer is set up to 30 million hashes.
    """
    keys = hashes.count()
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (keys * BITS_PER_KEY).bit_length()))
    place = F.pmod(F.col(column), F.lit(bits))
    words = (hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toPandas())
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those of the table; False is certain."""
    at = hashes.astype(np.int64) & (len(table) * 64 - 1)
    return (table[at >> 6] >> (at & 63) & 1).astype(bool)


def key_filter(keys: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test that is true for every value of ``keys[column]`` and false for most others.

    It only saves work: the join after it still decides. ``keys`` is read
    twice and should be stored.
    """
    shared = keys.sparkSession.sparkContext.broadcast(bit_table(keys.select(F.xxhash64(column).alias("hash")), "hash"))

    @F.pandas_udf("boolean")
    def marked(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_table(shared.value, hashes.to_numpy(np.int64)))

    return lambda key: marked(F.xxhash64(key))


def without_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` is not among ``keys[column]``; only rows that may be are shuffled."""
    maybe = F.coalesce(key_filter(keys, column)(F.col(column)), F.lit(False))
    return rows.where(~maybe).unionByName(rows.where(maybe).join(keys.select(column), column, "left_anti"))
