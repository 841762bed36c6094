"""Runs and order statistics over range partitions against plain Python."""

import random
from collections import Counter

from pyspark.sql import functions as F

from jewelbox.operators.customers import _versions, customer_segments
from jewelbox.operators.sequence import by_frequency, runs_within, values_at


def test_runs_cross_partition_borders(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["hot"] * 5 + ["a", "b", ""]), rng.randrange(4000), f"m{i}") for i in range(600)]
    rows += rng.sample(rows, 60)
    df = spark.createDataFrame(rows, "k string, t long, m string").repartition(5)
    got = sorted(map(tuple, runs_within(df, "k", "t", ["m"], 20, partitions=7).collect()))
    want, last = [], None
    for k, t, m in sorted(rows):
        start = last[3] if last and last[0] == k and t - last[1] <= 20 else t
        repeated = last is not None and last[:3] == (k, t, m)
        last = (k, t, m, start)
        want.append((k, t, m, start, repeated))
    assert got == sorted(want)
    assert runs_within(df.where("k = 'none'"), "k", "t", ["m"], 20).count() == 0


def test_values_at_counts_equal_values(spark):
    values = [random.Random(3).randrange(40) for _ in range(500)] + [5] * 300
    df = spark.createDataFrame([(v,) for v in values], "v long")
    places = [1, 2, 250, 799, 800]
    assert values_at(df, F.col("v"), places) == [sorted(values)[p - 1] for p in places]


def test_segments_rank_by_share_of_worse_customers(spark):
    rng = random.Random(5)
    days = [None, "2024-01-01", "2024-02-01", "2024-03-01"]
    rows = [(f"c{i}", rng.choice(days), rng.choice([1, 1, 1, 2, 3]), rng.randrange(50)) for i in range(203)]
    df = spark.createDataFrame(rows, "cluster_id string, d string, orders long, r int").select(
        "cluster_id", F.to_date("d").alias("last_order_date"), "orders", F.col("r").cast("decimal(38,9)").alias("revenue"))

    def score(i, row):
        worse = sum((r[i] or "") < (row[i] or "") if i == 1 else r[i] < row[i] for r in rows)
        return 1 + 5 * worse // len(rows)

    got = {r.cluster_id: (r.recency_score, r.frequency_score, r.revenue_score, r.segment)
           for r in customer_segments(df).collect()}
    want = {r[0]: tuple(score(i, r) for i in (1, 2, 3)) for r in rows}
    assert got == {c: (*s, "".join(map(str, s))) for c, s in want.items()}
    assert customer_segments(df.limit(0)).count() == 0


def test_rows_of_infrequent_keys_are_shuffled_once(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", "c", None]), rng.randrange(3000), f"m{i}") for i in range(500)]
    rows += rng.sample(rows, 50)
    df = spark.createDataFrame(rows, "k string, t long, m string")

    def runs(rows, spread):
        calls.append(spread)
        return runs_within(rows, "k", "t", ["m"], 20, spread=spread)

    calls = []
    plain = by_frequency(df, "k", runs)
    assert calls == [False]
    assert plain._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    mixed = by_frequency(df, "k", runs, least=200)
    assert calls == [False, False, True]
    want = runs_within(df, "k", "t", ["m"], 20)
    assert Counter(plain.collect()) == Counter(mixed.collect()) == Counter(want.collect())


def test_history_is_the_same_for_frequent_and_other_users(spark):
    rng = random.Random(13)
    rows = [(rng.choice("uvw"), i // 2, f"m{i:04d}", rng.choice(["a@x.example", None]), "d", "agent") for i in range(300)]
    lines = spark.createDataFrame(rows, "user_id string, event_ts long, mongo_id string, email string, "
                                        "device_id string, user_agent string")
    base = lines.select("user_id", F.timestamp_seconds("event_ts").alias("event_ts"), "mongo_id",
                        F.struct("email", "device_id", "user_agent").alias("attrs"))
    once, spread = (sorted(_versions(base, s).collect(), key=lambda r: r[:2]) for s in (False, True))
    assert once == spread and len(once) > 100
