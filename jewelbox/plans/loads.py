"""The sales fact published load by load, with the version before to fall back on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import utc_date
from ..operators.dimensions import in_calendar
from ..session import materialize
from ..sources.versions import (publish_version, published_versions, read_partitions, store_versions,
                                version_schema)

LOAD = "load_month"


def load_months(events: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The month in which each received event first arrived, as (mongo_id, load_month).

    Receipts without a time in the calendar don't count; events with no other are left out.
    """
    day = utc_date("received_at")
    first = (arrivals.where(in_calendar(day)).groupBy("mongo_id")
             .agg(F.trunc(F.min(day), "month").alias(LOAD)))
    return first.join(events.select("mongo_id"), "mongo_id", "left_semi")


def _loaded(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Published versions with the load that each one added, oldest first."""
    return [(n, version_schema(spark, path, n)[LOAD].metadata["load"]) for n in published_versions(spark, path)]


def publish_fact_versions(events: DataFrame, arrivals: DataFrame, fact: DataFrame, path: str) -> DataFrame:
    """Publish the fact anew after each monthly load and report the versions kept.

    ``fact`` holds the fact's lines with their mongo_id. A version stores only
    the lines of its own load, in a folder of its own; readers see them with
    those of all loads before (``read_partitions``) from the moment it is
    published. All loads are written together and then published one by one. So the job can stop anywhere, and the next run goes on after the
    newest published load. Lines that no version holds yet and that belong to no
    load still to come, such as those of unknown arrival, go with the last one,
    so every line is published once. ``withdraw_version`` returns readers to the version before; its load
    is then published anew by the next run.

    The current version and the one before are kept. Older ones have no
    folder to delete, as all they hold is part of these two.
    """
    spark = events.sparkSession
    months = materialize(load_months(events, arrivals), "load-months")
    # one value per month of the calendar at most
    loads = sorted(r[0] for r in months.select(LOAD).distinct().collect()) or [None]
    done = {load for _, load in _loaded(spark, path)}
    left = [load for load in loads if str(load) not in done]
    if left:
        new = fact
        if done:
            new = fact.join(read_partitions(spark, path).select("mongo_id").distinct(), "mongo_id", "left_anti")
        known = F.when(F.col(LOAD).isin([load for load in left if load]), F.col(LOAD))
        sent = new.join(months, "mongo_id", "left").withColumn(LOAD, F.coalesce(known, F.lit(left[-1]).cast("date")))
        order = F.lit(0)
        for load in left[1:]:
            order = order + F.when(F.col(LOAD) >= F.lit(load), 1).otherwise(0)
        first = store_versions(sent.select(*fact.columns, LOAD), path, order, LOAD)
        for number, load in enumerate(left, first):
            named = T.StructField(LOAD, T.DateType(), metadata={"load": str(load)})
            publish_version(spark, path, number, T.StructType([*fact.schema.fields, named]))
    return kept_versions(spark, path)


def kept_versions(spark: SparkSession, path: str, keep: int = 2) -> DataFrame:
    """Lines, orders and revenue of the newest versions, counted from 1 at the first load."""
    versions = list(enumerate(_loaded(spark, path), 1))
    reports = [read_partitions(spark, path, number).agg(
        F.lit(version).cast("long").alias("version"),
        F.lit(None if load == "None" else load).cast("date").alias(LOAD),
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("line_total_usd"), F.lit(0)).cast("decimal(38,9)").alias("revenue"),
        F.lit(version == len(versions)).alias("is_current")) for version, (number, load) in versions[-keep:]]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
