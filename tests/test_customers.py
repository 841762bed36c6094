"""Customer analytics checked against brute-force Python versions."""

import datetime as dt

from pyspark.sql import functions as F

from events_fixture import events_df, ips_df, products_df, rates_df
from jewelbox.operators import components, customers, staging
from jewelbox.plans import jobs
from jewelbox.sources import schemas


def test_identity_clusters_link_devices_accounts_and_emails(spark):
    # Made-up identifiers.
    rows = [("m1", None, "dA", "acc1", " Ann@X.example ", None, None, 1, "view", None, None, None, None),
            ("m2", None, "dB", "acc1", None, None, None, 2, "view", None, None, None, None),
            ("m3", None, "dC", "", "ann@x.example", None, None, 3, "view", None, None, None, None),
            ("m4", None, "dZ", None, "", None, None, 4, "view", None, None, None, None)]
    ev = spark.createDataFrame(rows, schemas.TRACKING_EVENTS)
    out = {(r.id_type, r.id_value): (r.cluster_id, r.cluster_size)
           for r in customers.customer_identity_clusters(ev).collect()}
    assert out[("email", "ann@x.example")] == ("account:acc1", 5)
    assert out[("device", "dC")] == ("account:acc1", 5)
    assert out[("device", "dZ")] == ("device:dZ", 1)
    assert ("account", "") not in out


def test_only_a_sole_identifier_is_linked_to_itself(spark):
    # Made-up identifiers.
    rows = [("m1", None, "dA", "acc1", None, None, None, 1, "view", None, None, None, None),
            ("m2", None, "dZ", None, None, None, None, 2, "view", None, None, None, None)]
    edges = customers.identity_edges(spark.createDataFrame(rows, schemas.TRACKING_EVENTS))
    assert sorted(map(tuple, edges.collect())) == [("device:dA", "account:acc1"), ("device:dZ", "device:dZ")]


def _clusters(events):
    return sorted(customers.customer_identity_clusters(events).drop("identifier_number").collect())


def test_identifiers_are_linked_as_numbers_and_told_apart_if_these_clash(spark, monkeypatch):
    events, stored, keep = events_df(spark), [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, name: stored.append(df.dtypes) or keep(df, name))
    want = _clusters(events)
    assert len(want) == 13 and {kind for table in stored for _, kind in table} == {"bigint"}
    monkeypatch.setattr(customers, "_hash", lambda text: F.length(text).cast("long"))
    assert len(customers.number_clashes(events)) > 1
    assert _clusters(events) == want


def test_identifier_texts_are_read_only_if_wanted(spark):
    clusters = customers.customer_identity_clusters(events_df(spark))
    numbers = clusters.select("identifier_number", "cluster_id")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "email_address" in plan(clusters) and "email_address" not in plan(numbers)


def test_a_repeated_event_counts_once_in_its_customers_profile(spark, scratch):
    suffixes = spark.createDataFrame([("de", "Germany")], "domain_suffix string, country string")
    for name, df in {"tracking_events": events_df(spark), "products_raw": products_df(spark), "ip_locations": ips_df(spark),
                     "currency_rates": rates_df(spark), "domain_countries": suffixes}.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    profiles = {r.cluster_id: r for r in jobs.customer_360(spark, scratch).collect()}
    ann = profiles["account:u1"]
    assert (ann.devices, ann.accounts, ann.emails, ann.orders, ann.revenue) == (3, 1, 1, 1, 900)
    scored = {r.cluster_id: (r.orders, r.revenue) for r in jobs.customer_segments(spark, scratch).collect()}
    assert scored == {c: (r.orders, r.revenue) for c, r in profiles.items()}


def _lines(spark, rows):
    return spark.createDataFrame(rows, "user_id string, event_ts timestamp, mongo_id string, "
                                       "email string, device_id string, user_agent string, "
                                       "order_id string, order_date date")


def test_scd2_versions_follow_changes(spark):
    t = lambda h: dt.datetime(2024, 1, 1, h)
    d = dt.date(2024, 1, 1)
    rows = [("u", t(1), "a", "e1", "d", "ua", "o1", d), ("u", t(2), "b", "e1", "d", "ua", "o2", d),
            ("u", t(3), "c", None, "d", "ua", "o3", d), ("u", t(4), "d", None, "d", "ua", "o4", d),
            ("u", t(5), "e", "e1", "d", "ua", "o5", d), ("v", t(1), "a", "x", "y", "z", "o6", d)]
    out = customers.scd2_customer_history(_lines(spark, rows)).orderBy("user_id", "version_no").collect()
    assert [(r.user_id, r.version_no, r.email, r.valid_from.hour, r.valid_to and r.valid_to.hour,
             r.is_current) for r in out] == [
        ("u", 1, "e1", 1, 3, False), ("u", 2, None, 3, 5, False), ("u", 3, "e1", 5, None, True),
        ("v", 1, "x", 1, None, True)]


def test_order_sequence_is_strict(spark):
    lines = staging.stage_sales_lines(events_df(spark))
    seq = customers.order_sequence(lines).collect()
    per_user = {}
    for r in seq:
        per_user.setdefault(r.user_id, []).append(r.order_number)
    for numbers in per_user.values():
        assert sorted(numbers) == list(range(1, len(numbers) + 1))


def test_cohort_month_zero_is_full(spark):
    d = lambda m: dt.date(2024, m, 3)
    rows = [("a", None, "m", None, None, None, "o1", d(1)), ("a", None, "m", None, None, None, "o2", d(3)),
            ("b", None, "m", None, None, None, "o3", d(1)), ("c", None, "m", None, None, None, "o4", d(2))]
    out = {(str(r.cohort_month), r.months_since): (r.active_customers, r.cohort_size, r.retention)
           for r in customers.cohort_retention(_lines(spark, rows)).collect()}
    assert out == {("2024-01-01", 0): (2, 2, 1.0), ("2024-01-01", 2): (1, 2, 0.5),
                   ("2024-02-01", 0): (1, 1, 1.0)}


def test_numbering_splits_a_hot_key_and_stays_exact(spark):
    from jewelbox.operators.sequence import neighbours_within, number_within, ordered_blocks
    rows = [("hot", i) for i in range(2000)] + [(f"k{i % 37}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v long")
    blocks = ordered_blocks(df, "k", [F.col("v")], partitions=8)
    assert blocks.where(F.col("k") == "hot").select("__part").distinct().count() > 1
    got = {(r.k, r.v): r.n for r in number_within(df, "k", [F.col("v")], "n", 8).collect()}
    want = {}
    for k in {k for k, _ in rows}:
        for n, v in enumerate(sorted(v for kk, v in rows if kk == k), start=1):
            want[(k, v)] = n
    assert got == want
    nb = {(r.k, r.v): (r.prev and r.prev.v, r.next and r.next.v)
          for r in neighbours_within(df, "k", [F.col("v")], ["v"], 8).collect()}
    assert nb[("hot", 0)] == (None, 1) and nb[("hot", 1999)] == (1998, None)
    assert all(nb[("hot", i)] == (i - 1, i + 1) for i in range(1, 1999))
