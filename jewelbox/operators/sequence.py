"""Row numbers and neighbouring rows within a key, without one task per key.

``Window.partitionBy(key)`` sends all rows of a key to one task, so a key
holding a large share of the data (one very active customer) becomes one
huge sort. Here the rows are instead range-partitioned on (key, order):
the range bounds are sampled over the whole tuple, so a hot key is cut into
several consecutive partitions. Each partition is numbered locally, and a
small per-(partition, key) table carries the counts and edge rows across
partition borders. The blocks table has at most one row per partition and
key, and the border table one row per partition.

That shuffles every row twice and stores it in between. ``by_frequency``
keeps it for the few keys that need it; all other rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

PARTS = 1000  # a key is frequent if it has at least this part of all rows,
FREQUENT_ROWS = 100_000  # and at least so many; fewer never burden a task
TRACKED = 10_000  # keys that the sketch keeps counts of


def _order(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def by_frequency(df: DataFrame, key: str, work: Callable[[DataFrame, bool], DataFrame],
                 least: int = FREQUENT_ROWS) -> DataFrame:
    """``work(rows, spread)`` of very frequent keys' rows and of all others, put together.

    ``spread`` is what the functions below take: true for the frequent keys,
    which a sketch of the rows finds (``PARTS`` at most). Each key's rows are in
    one of the two calls. Rows without a key count as infrequent.
    """
    rows = df.where(F.col(key).isNotNull())
    found = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.expr(f"approx_top_k(`{key}`, {PARTS}, {TRACKED})").alias("top")).first()
    frequent = [t["item"] for t in found["top"] or [] if t["count"] >= max(least, found["n"] / PARTS)]
    if not frequent:
        return work(df, False)
    is_frequent = F.coalesce(F.col(key).isin(frequent), F.lit(False))
    return work(df.where(~is_frequent), False).unionByName(work(df.where(is_frequent), True))


def ordered_blocks(df: DataFrame, key: str, order: list, partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by (key, order), with their partition and position.

    The result is stored once, so partition ids and positions are fixed.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key).asc_nulls_last(), *_order(order)]
    ranged = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id()))
    return materialize(ranged, "sequence")


def number_within(df: DataFrame, key: str, order: list, out: str = "row_number",
                  partitions: int | None = None, spread: bool = True) -> DataFrame:
    """``row_number() over (partition by key order by order)`` for skewed keys.

    ``order`` must be a total order within each key (add a tie-break column).
    Without ``spread``, each key's rows go to one task.
    """
    if not spread:
        number = F.row_number().over(Window.partitionBy(key).orderBy(*_order(order)))
        return df.withColumn(out, number.cast("long"))
    ranged = ordered_blocks(df, key, order, partitions)
    blocks = (ranged.groupBy(F.col("__part").alias("__bpart"), F.col(key).alias("__bkey"))
              .agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__cnt")))
    before = F.sum("__cnt").over(Window.partitionBy("__bkey").orderBy("__bpart")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("__before", F.coalesce(before, F.lit(0)))
    joined = ranged.join(blocks, (F.col("__part") == F.col("__bpart"))
                         & F.col(key).eqNullSafe(F.col("__bkey")))
    number = (F.col("__before") + F.col("__pos") - F.col("__first") + 1).cast("long")
    return joined.select(*df.columns, number.alias(out))


def neighbours_within(df: DataFrame, key: str, order: list, cols: list[str],
                      partitions: int | None = None, spread: bool = True) -> DataFrame:
    """Add ``prev`` and ``next`` structs of ``cols`` from the neighbouring rows of the same key.

    Inside a partition the neighbours come from a window over that partition
    (bounded by the range partitioning, not by the key); across a border they
    come from the last row of the previous non-empty partition or the first
    row of the next one, taken from a table with one row per partition.
    Without ``spread``, each key's rows go to one task.
    """
    if not spread:
        near, own = F.struct(*cols), Window.partitionBy(key).orderBy(*_order(order))
        return df.select("*", F.lag(near).over(own).alias("prev"), F.lead(near).over(own).alias("next"))
    ranged = ordered_blocks(df, key, order, partitions)
    row = F.struct(F.col(key).alias("__k"), *[F.col(c) for c in cols])
    w = Window.partitionBy("__part").orderBy("__pos")
    local = (ranged.withColumn("__row", row)
             .withColumn("__lprev", F.lag("__row").over(w))
             .withColumn("__lnext", F.lead("__row").over(w)))
    ends = (ranged.groupBy("__part")
            .agg(F.min_by(row, F.col("__pos")).alias("__head"),
                 F.max_by(row, F.col("__pos")).alias("__tail")))
    glob = Window.orderBy("__part")
    ends = ends.select("__part", F.lag("__tail").over(glob).alias("__bprev"),
                       F.lead("__head").over(glob).alias("__bnext"))
    # ``ends`` has one row per partition, a bound fixed by the partition count.
    out = local.join(F.broadcast(ends), "__part")
    prev = F.coalesce(F.col("__lprev"), F.col("__bprev"))
    nxt = F.coalesce(F.col("__lnext"), F.col("__bnext"))

    def pick(r: Column) -> Column:
        same_key = r.getField("__k").eqNullSafe(F.col(key))
        return F.when(same_key, F.struct(*[r.getField(c).alias(c) for c in cols]))

    return out.select(*df.columns, pick(prev).alias("prev"), pick(nxt).alias("next"))


def runs_within(df: DataFrame, key: str, at: str, order: list[str], gap: int,
                partitions: int | None = None, spread: bool = True) -> DataFrame:
    """Cut each key's rows into runs that have no step over ``gap`` in the number ``at``.

    Adds ``run_start``, the least ``at`` of the row's run, and ``repeated``,
    whether the row before it is the same in key, ``at`` and ``order``.
    Without ``spread``, each key's rows go to one task.
    """
    row = F.struct(*[F.col(c) for c in (key, at, *order)])
    if not spread:
        own = Window.partitionBy(key).orderBy(at, *order)
        before = df.withColumn("__prev", F.lag(row).over(own))
        opens = F.when(~F.coalesce(F.col(at) - F.col("__prev")[at] <= gap, F.lit(False)), F.col(at))
        return before.select(*df.columns, F.last(opens, ignorenulls=True).over(own.rowsBetween(
            Window.unboundedPreceding, 0)).alias("run_start"), F.col("__prev").eqNullSafe(row).alias("repeated"))
    ranged = ordered_blocks(df, key, [at, *order], partitions)
    inside = Window.partitionBy("__part").orderBy("__pos")
    ends = ranged.groupBy("__part").agg(F.max_by(row, F.col("__pos")).alias("__tail"))
    # Both tables of blocks have one row per partition, a bound fixed by the partition count.
    ends = ends.select("__part", F.lag("__tail").over(Window.orderBy("__part")).alias("__border"))
    prev = F.coalesce(F.lag(row).over(inside), F.col("__border"))
    joined = F.col("__prev")[key].eqNullSafe(F.col(key)) & (F.col(at) - F.col("__prev")[at] <= gap)
    opened = (ranged.join(F.broadcast(ends), "__part").withColumn("__prev", prev)
              .withColumn("repeated", F.col("__prev").eqNullSafe(row))
              .withColumn("__start", F.when(~F.coalesce(joined, F.lit(False)), F.col(at))))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    last = opened.groupBy("__part").agg(F.max_by("__start", F.when(F.col("__start").isNotNull(), F.col("__pos")))
                                        .alias("__last"))
    last = last.select("__part", F.last("__last", ignorenulls=True).over(earlier).alias("__open"))
    start = F.last("__start", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (opened.join(F.broadcast(last), "__part")
            .select(*df.columns, F.coalesce(start, F.col("__open")).alias("run_start"), "repeated"))


def values_at(df: DataFrame, value: Column, positions: list[int]) -> list:
    """The values at some positions (from 1) of all rows in ascending order, exactly.

    Equal values are counted first and the counts summed up block by block, so
    no task sorts the whole table. NULLs come last.
    """
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged = ordered_blocks(counts, "value", [])
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (ranged.groupBy("__part").agg(F.sum("n").alias("__n"))
              .select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    reached = F.col("__before") + F.sum("n").over(Window.partitionBy("__part").orderBy("__pos"))
    summed = ranged.join(F.broadcast(blocks), "__part").select("value", reached.alias("reached"))
    return list(summed.agg(*[F.min(F.when(F.col("reached") >= p, F.col("value"))) for p in positions]).first())
