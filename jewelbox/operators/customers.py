"""Customer analytics: order numbering, cohorts, attribute history, identity
clusters and market penetration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from .components import component_roots
from .dimensions import in_calendar
from .sequence import by_frequency, neighbours_within, number_within, values_at
from ..sources.readers import spread

ATTRIBUTES = ["email", "device_id", "user_agent"]


def distinct_orders(lines: DataFrame, *more: Column) -> DataFrame:
    """One row per user and order with its least date and time, and ``more`` aggregates."""
    return (lines.where(F.col("user_id").isNotNull() & F.col("order_id").isNotNull())
            .groupBy("user_id", "order_id")
            .agg(F.min("order_date").alias("order_date"),
                 F.min("event_ts").alias("first_event_ts"), *more))


def order_sequence(lines: DataFrame, *more: Column) -> DataFrame:
    """Number each user's distinct orders by date, then order id (NULL dates last).

    Lines are first reduced to one row per (user, order); the numbering is
    range-partitioned on (user, date, order), so a user with a huge number
    of orders is spread over several tasks instead of one.
    """
    return number_within(distinct_orders(lines, *more), "user_id",
                         [F.col("order_date").asc_nulls_last(), F.col("order_id").asc()],
                         out="order_number")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many are active in each later month.

    Activity is reduced to distinct (user, month) pairs before joining to the
    user's cohort, so the join and counts scale with users x active months.
    """
    base = lines.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    active = base.select("user_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between("month", "cohort_month").cast("long")
    counts = (active.join(cohorts, "user_id")
              .groupBy("cohort_month", months_since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def scd2_customer_history(lines: DataFrame) -> DataFrame:
    """Type-2 history of each user's email, device and agent: one version per change.

    A line opens a new version when its attributes differ from the previous
    line's (NULL equal to NULL), in (event_ts, mongo_id) order. A very active
    user is split over several tasks (``by_frequency``).
    """
    base = (lines.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
            .select("user_id", "event_ts", "mongo_id", F.struct(*ATTRIBUTES).alias("attrs")))
    return by_frequency(base, "user_id", _versions)


def _versions(lines: DataFrame, spread: bool) -> DataFrame:
    order = [F.col("event_ts").asc(), F.col("mongo_id").asc()]
    marked = neighbours_within(lines, "user_id", order, ["attrs"], spread=spread)
    prev = F.col("prev").getField("attrs")
    opening = marked.where(F.col("prev").isNull() | ~F.col("attrs").eqNullSafe(prev)) \
        .select("user_id", "event_ts", "mongo_id", "attrs")
    return versions_from_openings(opening, spread)


def versions_from_openings(opening: DataFrame, spread: bool = True) -> DataFrame:
    """Number version-opening rows per user and close each at the next one's start."""
    order = [F.col("event_ts").asc(), F.col("mongo_id").asc()]
    numbered = number_within(opening, "user_id", order, out="version_no", spread=spread)
    linked = neighbours_within(numbered, "user_id", order, ["event_ts"], spread=spread)
    return linked.select(
        "user_id", "version_no", *[F.col("attrs").getField(a).alias(a) for a in ATTRIBUTES],
        F.col("event_ts").alias("valid_from"),
        F.col("next").getField("event_ts").alias("valid_to"),
        F.col("next").isNull().alias("is_current"))


def identifiers(email: str = "email_address") -> Column:
    """The device, account and cleaned email of a row, as ``type:value`` texts."""
    email = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    return F.array_compact(F.array(
        F.when(F.length("device_id") > 0, F.concat(F.lit("device:"), F.col("device_id"))),
        F.when(F.length("user_id_db") > 0, F.concat(F.lit("account:"), F.col("user_id_db"))),
        F.when(F.length(email) > 0, F.concat(F.lit("email:"), email)),
    ))


def main_identifier(email: str = "email") -> Column:
    """The smallest identifier of a row; any of an event's identifiers names its cluster."""
    return F.array_min(identifiers(email))


def identity_edges(events: DataFrame) -> DataFrame:
    """Links between identifiers seen on the same event, as (src, dst).

    Each event links its identifiers to their smallest one, which connects
    them all with at most two edges per event. Only an event's sole identifier
    is linked to itself. Links that several events show are repeated.
    """
    found = spread(events.select(identifiers().alias("ids")).where(F.size("ids") > 0), source=events)
    return (found.select(F.explode("ids").alias("src"), F.array_min("ids").alias("dst"), F.size("ids").alias("n"))
            .where((F.col("src") != F.col("dst")) | (F.col("n") == 1)).select("src", "dst"))


def _hash(identifier: Column) -> Column:
    return F.xxhash64(identifier)


def _other_hash(identifier: Column) -> Column:
    return F.xxhash64(F.lit("other"), identifier)


def identifier_number(identifier: str | Column, clashes: list[int]) -> Column:
    """An identifier as a number, which takes much less room in a shuffle than its text.

    It is a hash of the text, or another one where several identifiers share
    the first (``number_clashes``), so each identifier has its own number.
    """
    text = F.col(identifier) if isinstance(identifier, str) else identifier
    number = F.when(_hash(text).isin(clashes), _other_hash(text)).otherwise(_hash(text)) if clashes else _hash(text)
    return F.when(text.isNotNull(), number)


def number_clashes(events: DataFrame) -> list[int]:
    """The hashes that several identifiers share; one is expected from some billion identifiers on."""
    found = identity_edges(events).select(F.explode(F.array("src", "dst")).alias("id"))
    found = found.select(_hash(F.col("id")).alias("number"), F.hash("id").alias("other"))
    shared = found.groupBy("number").agg(F.min("other").alias("least"), F.max("other").alias("most"))
    return [r.number for r in shared.where(F.col("least") != F.col("most")).select("number").collect()]


def customer_identity_clusters(events: DataFrame, clashes: list[int] | None = None) -> DataFrame:
    """Identity clusters of device ids, account ids and emails seen together on events.

    Identifiers are linked by their ``identifier_number``, which is returned
    too. ``clashes`` are the events' ``number_clashes``, if known. The texts are
    looked up last, so a job that doesn't read them doesn't shuffle them. A
    cluster's smallest identifier is the smallest one of some event.
    """
    clashes = number_clashes(events) if clashes is None else clashes
    edges = identity_edges(events)
    roots = component_roots(edges.select(*[identifier_number(c, clashes).alias(c) for c in ("src", "dst")]), hashed=True)
    smallest = edges.select(identifier_number("dst", clashes).alias("node"), "dst").groupBy("node").agg(F.min("dst").alias("name"))
    labels = materialize(roots.join(smallest, "node", "left").groupBy("root")
                         .agg(F.min("name").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")),
                         "identity-labels")
    texts = edges.select(F.explode(F.array("src", "dst")).alias("text"))
    texts = (texts.select(identifier_number("text", clashes).alias("node"), "text")
             .groupBy("node").agg(F.min("text").alias("text")))
    kind = F.substring_index("text", ":", 1)
    return roots.join(labels, "root").join(texts, "node", "left").select(
        kind.alias("id_type"),
        F.expr("substring(text, length(substring_index(text, ':', 1)) + 2)").alias("id_value"),
        "cluster_id", "cluster_size", F.col("node").alias("identifier_number"))


def customer_360(clusters: DataFrame, lines: DataFrame) -> DataFrame:
    """One profile per identity cluster that bought something.

    ``clusters`` is the result of ``customer_identity_clusters``; ``lines`` are
    sales lines, each once, with the device_id, user_id_db and email of their
    event or the ``identifier_number`` of its ``main_identifier``. Dates outside
    the calendar are left out of the first and last order date.
    """
    kinds = {"devices": "device", "accounts": "account", "emails": "email"}
    known = clusters.groupBy("cluster_id").agg(
        *[F.count_if(F.col("id_type") == kind).alias(name) for name, kind in kinds.items()])
    key = "identifier_number"
    if key not in lines.columns:
        key, lines = "identifier", lines.withColumn("identifier", main_identifier())
        clusters = clusters.withColumn("identifier", F.concat_ws(":", "id_type", "id_value"))
    day = F.when(in_calendar(F.col("order_date")), F.col("order_date"))
    # an order's lines are summed first, as they are more
    orders = (lines.where(F.col(key).isNotNull()).groupBy(key, "order_id", "store_id")
              .agg(F.sum("line_total_usd").alias("revenue"), F.min(day).alias("first"), F.max(day).alias("last")))
    # stores are few, so they are collected; counting them apart would double the rows shuffled
    bought = (orders.join(clusters.select(key, "cluster_id"), key).groupBy("cluster_id")
              .agg(F.size(F.collect_set("store_id")).cast("long").alias("stores"),
                   F.count_distinct("order_id").alias("orders"),
                   F.sum("revenue").alias("revenue"),
                   F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date")))
    # every cluster that bought is known; a left join is left out where the identifiers aren't counted
    return bought.join(known, "cluster_id", "left").select(
        "cluster_id", *kinds, "stores", "orders", "revenue", "first_order_date", "last_order_date")


def market_penetration(events: DataFrame, stg_ips: DataFrame, mart: DataFrame) -> DataFrame:
    """Paying customers against all visitors reached, per customer country.

    Visitors are the distinct identities (account id, else device id) seen on
    any tracking event, geolocated by IP; customers are the distinct paying
    users of the mart in the same country. Penetration is customers /
    visitors; customer_share is the country's share of all paying customers.
    """
    visitors = (events.select(F.coalesce("user_id_db", "device_id").alias("visitor"),
                              F.col("ip").alias("__ip"))
                .where(F.col("visitor").isNotNull()))
    geo = stg_ips.select(F.col("ip_address").alias("__ip"), F.col("country_name").alias("customer_country"))
    reached = (visitors.join(geo, "__ip", "left")
               .groupBy("customer_country").agg(F.count_distinct("visitor").alias("visitors")))
    buyers = (mart.where(F.col("price_usd") > 0)
              .groupBy("customer_country").agg(F.count_distinct("user_id").alias("customers")))
    total = F.sum("customers").over(Window.partitionBy())
    out = reached.join(buyers, reached["customer_country"].eqNullSafe(buyers["customer_country"]),
                       "full")
    return out.select(
        F.coalesce(reached["customer_country"], buyers["customer_country"]).alias("customer_country"),
        F.coalesce("visitors", F.lit(0)).alias("visitors"),
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.try_divide(F.coalesce("customers", F.lit(0)).cast("double"),
                     F.col("visitors").cast("double")).alias("penetration"),
        F.try_divide(F.coalesce("customers", F.lit(0)).cast("double"),
                     total.cast("double")).alias("customer_share"))



def _first_two_orders(lines: DataFrame) -> DataFrame:
    """Per customer the dates of the first and second order, and the first one's store."""
    seq = order_sequence(lines, F.min("store_id").alias("store_id")).where(F.col("order_number") <= 2)
    first, second = F.col("order_number") == 1, F.col("order_number") == 2
    return (seq.groupBy("user_id")
            .agg(F.min(F.when(first, F.col("order_date"))).alias("first"),
                 F.min(F.when(second, F.col("order_date"))).alias("second"),
                 F.min(F.when(first, F.col("store_id"))).alias("store_id"))
            .where(F.col("first").isNotNull()))


def repeat_purchase_rate(lines: DataFrame, windows=(30, 90, 365)) -> DataFrame:
    """Share of each first-order month's customers who order again within N days.

    Orders are numbered per customer (``order_sequence``); a customer repeats
    within N days when their second order is dated at most N days after the
    first. Customers whose first order has no date are left out.
    """
    gap = F.datediff("second", "first")
    aggs = [F.count(F.lit(1)).alias("customers")]
    aggs += [F.count_if(gap <= n).alias(f"repeat_{n}d") for n in windows]
    out = _first_two_orders(lines).groupBy(F.trunc("first", "month").alias("cohort_month")).agg(*aggs)
    rates = [(F.col(f"repeat_{n}d") / F.col("customers")).alias(f"repeat_{n}d_rate") for n in windows]
    return out.select("cohort_month", "customers", *[f"repeat_{n}d" for n in windows], *rates)


def repeat_purchase_rate_by_country(lines: DataFrame, dim_store: DataFrame,
                                    windows=(30, 90, 365)) -> DataFrame:
    """Customers who order again within N days, per first order's store country and month.

    Customers are counted per store before the country is looked up, so a
    store with many customers is one small row in that join.
    """
    gap = F.datediff("second", "first")
    counts = ["customers", *[f"repeat_{n}d" for n in windows]]
    per_store = (_first_two_orders(lines)
                 .groupBy("store_id", F.trunc("first", "month").alias("first_order_month"))
                 .agg(F.count(F.lit(1)).alias("customers"),
                      *[F.count_if(gap <= n).alias(f"repeat_{n}d") for n in windows]))
    out = (per_store.join(dim_store.select("store_id", "store_country"), "store_id", "left")
           .groupBy("store_country", "first_order_month").agg(*[F.sum(c).alias(c) for c in counts]))
    rates = [(F.col(f"repeat_{n}d") / F.col("customers")).alias(f"rate_{n}d") for n in windows]
    return out.select("store_country", "first_order_month", *counts, *rates)


def customer_segments(profiles: DataFrame, levels: int = 5) -> DataFrame:
    """Score customers by how recently, how often and for how much they ordered.

    ``profiles`` is the result of ``customer_360``. Each score runs from 1 to
    ``levels`` and says how many of as many equal parts of all customers did
    strictly worse, so equal customers score the same. ``segment`` puts the
    three digits together, such as 543.
    """
    profiles = materialize(profiles.select("cluster_id", "last_order_date", "orders", "revenue"), "profiles")
    total = profiles.count()
    worth = {"recency_score": F.coalesce(F.unix_date("last_order_date"), F.lit(-1)),
             "frequency_score": F.col("orders"), "revenue_score": F.coalesce("revenue", F.lit(-1))}
    scores = []
    for name, value in worth.items():
        bounds = values_at(profiles, value, [-(-total * i // levels) for i in range(1, levels)])
        above = [F.when(value > F.lit(b), 1).otherwise(0) for b in bounds]
        scores.append(sum(above, F.lit(1)).cast("long").alias(name))
    return profiles.select("*", *scores).withColumn("segment", F.concat(*worth))
