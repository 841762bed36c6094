"""Joins of large tables to keyed tables in which no key's rows need one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000  # the most frequent keys, whose rows of the keyed table are broadcast
TRACKED = 10_000  # keys that the sketch keeps counts of


def fits_broadcast(table: DataFrame, times: int = 1) -> bool:
    """Whether the planner's estimate of a table is under so many ``times`` the session's broadcast threshold."""
    spark = table.sparkSession
    limit = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= limit * times


def join_lookup(rows: DataFrame, table: DataFrame, on: str, key: str, spread_by: str) -> DataFrame:
    """Left-join ``rows`` to a ``table`` that has one row per ``key``, and drop ``key``.

    A small table is left to the planner, which broadcasts it. For a larger
    one, a sketch of ``rows`` finds the most frequent keys. Their rows of the
    table (``HOT_KEYS`` at most) are broadcast; the other rows are shuffled on
    the key. Rows with a frequent key, or with none, are shuffled on
    ``spread_by`` instead, a column with many values, so that they spread over
    all tasks. The result is that of a plain left join.
    """
    if fits_broadcast(table):
        return rows.join(table, rows[on] == table[key], "left").drop(key)
    columns = [c for c in table.columns if c != key]
    sketch = rows.where(F.col(on).isNotNull()).agg(F.expr(f"approx_top_k(`{on}`, {HOT_KEYS}, {TRACKED})").alias("top"))
    top = sketch.select(F.explode("top.item").alias("__hot"))
    known = table.join(F.broadcast(top), F.col(key) == F.col("__hot"), "left_semi")
    hot = (top.join(F.broadcast(known), F.col("__hot") == F.col(key), "left")
           .select("__hot", F.struct(*columns).alias("__hot_row")))
    cold = table.select(F.col(key).alias("__key"), F.struct(*columns).alias("__row"),
                        F.xxhash64(key).alias("__place"))
    marked = rows.join(F.broadcast(hot), F.col(on) == F.col("__hot"), "left")
    place = F.when(F.col(on).isNull() | F.col("__hot").isNotNull(), F.xxhash64(spread_by)).otherwise(F.xxhash64(on))
    joined = marked.withColumn("__at", place).join(
        cold, (F.col(on) == F.col("__key")) & (F.col("__at") == F.col("__place")), "left")
    found = F.when(F.col("__hot").isNotNull(), F.col("__hot_row")).otherwise(F.col("__row"))
    return joined.select(*rows.columns, *[found[c].alias(c) for c in columns])
