"""Corpora stored as shards, each with a dictionary of its own.

A task writes what it reads as a few large records. Repeated entries (words,
token pairs) stand once in a record's array, and the texts refer to them by
position. A table about all entries is then joined with a row per shard and
distinct entry, not per occurrence, and nothing of the table is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F


def shard_numbers() -> Iterator[int]:
    """Numbers that no other task gives; they last once the shards are stored."""
    first = TaskContext.get().partitionId() << 32
    return iter(range(first, first + (1 << 32)))


def with_entries(shards: DataFrame, entries: str, table: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """``shards`` with ``found``: what ``table`` holds about their entries.

    ``key`` names the columns that a row of ``table`` is found by: the last is
    the entry, others are columns of the shard. ``found`` is an array of
    (at, *values), at being the entry's position in the array ``entries``;
    entries that ``table`` lacks have none, and the array itself is left out.
    """
    listed = shards.select("shard", *key[:-1], F.posexplode(entries).alias("at", key[-1]))
    found = (listed.join(table.select(*key, *values), key).groupBy("shard")
             .agg(F.collect_list(F.struct("at", *values)).alias("found")))
    return shards.drop(entries).join(found, "shard", "left")
