"""Publishing the fact load by load: stops, returns to the version before, late knowledge."""

from jewelbox.plans.loads import publish_fact_versions

from events_fixture import events_df

JAN, FEB, MAR = 1704100000, 1706800000, 1709300000  # 2024


def _case(spark, arrivals):
    ids = ["a", "b", "b", "c", "view", "lost"]
    events = events_df(spark, [(m, None, None, None, None, None, None, 1, "x", None, None, None, None) for m in ids])
    fact = spark.createDataFrame([(m, f"o{m}", 5) for m in ids if m != "view"], "mongo_id string, order_id string, usd int") \
        .selectExpr("mongo_id", "order_id", "cast(usd as decimal(38,9)) as line_total_usd")
    return events, spark.createDataFrame(arrivals, "mongo_id string, received_at long"), fact


def _report(df):
    return [(r.version, r.load_month and r.load_month.month, r.lines, r.orders, int(r.revenue), r.is_current)
            for r in df.orderBy("version").collect()]


def test_one_load_without_any_arrival(spark, scratch):
    assert _report(publish_fact_versions(*_case(spark, []), f"{scratch}/fact")) == [(1, None, 5, 4, 25, True)]
