"""Lookups in keyed tables: the result of a left join, with hot keys spread over tasks."""

import pytest
from pyspark.sql import functions as F

from jewelbox.operators import lookup, quality, star


@pytest.fixture()
def no_broadcast(spark):
    """Sides are broadcast only where a job asks for it, and every shuffle partition is kept."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k, None) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def _largest_share(df) -> float:
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _lines(spark, column: str, kind: str):
    """Made-up lines: 60% of one key in the table, 20% of one that is missing there, 10% without key."""
    n = F.col("id") % 10
    key = F.when(n < 6, F.lit(7)).when(n < 8, F.lit(-5)).when(n < 9, F.col("id"))
    return spark.range(20_000).select(key.cast(kind).alias(column), F.col("id").cast("string").alias("mongo_id"))


def test_hot_products_and_addresses_are_spread(spark, no_broadcast):
    keys = spark.range(0, 15_000)
    products = keys.select(F.col("id").alias("product_id"), (F.col("id") * 3).alias("product_key"))
    found = star.lookup_product_key(_lines(spark, "product_id", "long"), products)
    assert _largest_share(found) < 0.3
    want = F.when(F.col("product_id").between(0, 14_999), F.col("product_id") * 3).otherwise(-1)
    assert found.where(F.col("product_key") != want).isEmpty() and found.count() == 20_000

    ips = keys.select(F.col("id").cast("string").alias("ip_address"), F.hash("id").alias("location_key"))
    found = star.geolocate(_lines(spark, "ip_address", "string"), ips)
    assert _largest_share(found) < 0.3
    plain = _lines(spark, "ip_address", "string").join(ips, "ip_address", "left").select("ip_address", "mongo_id", "location_key")
    assert found.select(plain.columns).exceptAll(plain).isEmpty() and found.count() == 20_000


def test_an_empty_side_joins(spark, no_broadcast):
    table = spark.createDataFrame([(1, "a")], "k long, v string")
    rows = spark.createDataFrame([(1, "x"), (None, "y")], "at long, name string")
    got = lookup.join_lookup(rows, table.limit(0), "at", "k", "name").collect()
    assert sorted(map(tuple, got), key=str) == [(1, "x", None), (None, "y", None)]
    assert lookup.join_lookup(rows.limit(0), table, "at", "k", "name").collect() == []


def test_relationship_checks_join_one_row_per_key(spark):
    child = spark.createDataFrame([(1,)] * 5 + [(2,)] * 3 + [(None,), (-1,)], "k long")
    parent = spark.createDataFrame([(1,), (-1,)], "id long")
    found = quality.check_relationship(child, "k", parent, "id", placeholders=(-1,))
    assert sorted(map(tuple, found.collect())) == [(-1, 1), (2, 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftAnti") < plan.index("Aggregate")  # counted below the join
