"""Writers of table files: plain, by day, clustered.

Each writes a new folder and fails where one exists: a stored table is never
overwritten in place. ``versions`` replaces tables on top of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import COMPRESSION


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL by name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, path: str) -> str:
    """Store a table in a new folder."""
    df.write.parquet(path, compression=COMPRESSION)
    return path


def write_partitioned(df: DataFrame, path: str, date_col: str = "order_date",
                      grain: str = "day", together: bool = False) -> str:
    """Store a table partitioned by a date column, one folder per day or month.

    Rows are rebalanced by the partition value first, so each folder gets
    few files: adaptive execution packs small days into one task and splits
    a day that holds a large share of the rows over several tasks (several
    files in that day's folder) instead of writing it from one task.
    ``together`` says that the rows come so already.
    """
    part_col = date_col
    if grain == "month":
        part_col = f"{date_col}_month"
        df = df.withColumn(part_col, F.trunc(F.col(date_col), "month"))
    elif grain != "day":
        raise ValueError(f"unknown grain {grain!r}")
    df = df if together else df.hint("rebalance", part_col)
    df.write.partitionBy(part_col).parquet(path, compression=COMPRESSION)
    return path


def write_clustered(df: DataFrame, path: str, cols: list[str], tiebreak: list[str] = (),
                    partitions: int | None = None) -> str:
    """Store rows range-partitioned and sorted by ``cols``.

    Rows sharing the leading columns land in the same or neighbouring files,
    and Parquet row-group statistics then let filtered reads skip the rest.
    ``tiebreak`` columns extend the range key so that one very common value
    of ``cols`` is cut over several consecutive files instead of one.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_last() for c in [*cols, *tiebreak]]
    (df.repartitionByRange(n, *keys)
       .sortWithinPartitions(*keys)
       .write.parquet(path, compression=COMPRESSION))
    return path
