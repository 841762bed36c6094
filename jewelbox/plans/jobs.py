"""One entry function per warehouse job.

Each takes a session and the folder holding the raw inputs
(``<table>.parquet``), builds what it needs lazily, and returns the job's
result as a DataFrame. Jobs whose purpose is to store a table write it to a
fresh folder under the shared checkpoint folder and return it as read back.

Jobs of one session over one folder share a ``SnapshotWarehouse``: its
plans are built once, and the models most jobs read (the staged lines, the
fact and the mart) are materialized once as Parquet in the shared checkpoint
folder, so a session of reports reads the stored mart the way a dashboard
would instead of re-deriving it from raw events every time. Call
``forget(spark, source_dir)`` after the folder's tables change.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (audits, catalog, customers, geo, marketing, planning, quality, reports,
                         restatement, sessions, staging)
from ..operators.lookup import fits_broadcast
from ..operators.order_days import SALES_COLUMNS, order_days
from ..operators.star import convert_currency, fact_sales_lines as fact_sales_lines_of
from ..functions.prices import exact_price_from_text
from ..sources import load_sources
from ..sources.readers import read_event_arrivals, source_path
from ..sources.sinks import publish_view, write_clustered, write_table
from . import loads, rates
from .warehouse import (BUILD_ORDER, Warehouse, build_warehouse as run_build,
                        new_run_dir, publish_fact_if_valid as publish_fact,
                        publish_staging_if_readable as publish_staging,
                        rebuild_selected as run_rebuild, store_model)


_SESSION_WAREHOUSES: dict[tuple[str, str], "SnapshotWarehouse"] = {}


class SnapshotWarehouse(Warehouse):
    """A warehouse whose staged lines, fact and mart are stored once, on first use."""

    def _snapshot(self, name: str, df: DataFrame) -> DataFrame:
        path = write_table(df, os.path.join(new_run_dir(self.spark, f"snapshot-{name}"), name))
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def lines(self) -> DataFrame:
        return self._snapshot("staged_lines", super().lines)

    def lines_to_read_once(self) -> DataFrame:
        """The staged lines for a job that reads them once; they aren't stored for it."""
        return self.__dict__.get("lines") or Warehouse.lines.func(self)

    def _stored_if_large(self, name: str) -> DataFrame:
        """A dimension too large to broadcast is stored, as joins read it more than once."""
        df = getattr(Warehouse, name).func(self)
        return df if fits_broadcast(df) else self._snapshot(name, df)

    @cached_property
    def stage_ip_locations(self) -> DataFrame:
        return self._stored_if_large("stage_ip_locations")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._stored_if_large("dim_product")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._stored_if_large("dim_customer")

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._stored_if_large("dim_store")

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._stored_if_large("dim_location")

    @cached_property
    def fact_sales_lines(self) -> DataFrame:
        return self._snapshot("fact", Warehouse.fact_sales_lines.func(self))

    @cached_property
    def mart_sales_complete(self) -> DataFrame:
        """Partitioned by order day, so that reports over a date range read only its days."""
        return _stored(self.spark, "mart_sales_complete", Warehouse.mart_sales_complete.func(self))

    def mart_to_store(self) -> DataFrame:
        """The mart for a copy of its own; it isn't stored here first."""
        return self.__dict__.get("mart_sales_complete") or Warehouse.mart_sales_complete.func(self)

    def sales(self, *columns: str) -> DataFrame:
        """From the stored mart if there is one; a report alone doesn't have all of it built."""
        if "mart_sales_complete" in self.__dict__:
            return self.mart_sales_complete.select(*columns)
        return super().sales(*columns)

    @cached_property
    def order_days(self) -> DataFrame:
        """Paid sales per day, from which the reports over time are summed."""
        return self._snapshot("order_days", order_days(self.sales(*SALES_COLUMNS)))


def _key(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, os.path.abspath(source_dir)


def _wh(spark: SparkSession, source_dir: str) -> SnapshotWarehouse:
    key = _key(spark, source_dir)
    if key not in _SESSION_WAREHOUSES:
        _SESSION_WAREHOUSES[key] = SnapshotWarehouse.from_dir(spark, source_dir)
    return _SESSION_WAREHOUSES[key]


def forget(spark: SparkSession, source_dir: str) -> None:
    """Drop the session's plans and snapshots of a folder, after its tables change."""
    _SESSION_WAREHOUSES.pop(_key(spark, source_dir), None)


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a model to a fresh folder and return it as read back, in its own column order."""
    path = os.path.join(new_run_dir(spark, name), name)
    store_model(name, df, path)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


# staging
def stage_sales_lines(spark, source_dir):
    return publish_view(_wh(spark, source_dir).stage_sales_lines, "stage_sales_lines")


def price_text_parse(spark, source_dir):
    return staging.price_text_parse(load_sources(spark, source_dir).tracking_events)


def currency_label_map(spark, source_dir):
    return staging.currency_label_map(load_sources(spark, source_dir).tracking_events)


def quarantine_sales_lines(spark, source_dir):
    q = staging.quarantine_sales_lines(load_sources(spark, source_dir).tracking_events)
    path = os.path.join(new_run_dir(spark, "quarantine"), "quarantine_sales_lines")
    write_table(q, path)
    return spark.read.schema(q.schema).parquet(path)


def stage_products(spark, source_dir):
    return catalog.stage_products(load_sources(spark, source_dir).products_raw)


def stage_ip_locations(spark, source_dir):
    return geo.stage_ip_locations(load_sources(spark, source_dir).ip_locations)


def zero_price_profile(spark, source_dir):
    return staging.zero_price_profile(load_sources(spark, source_dir).tracking_events)


# dimensions
def dim_product(spark, source_dir):
    return _stored(spark, "dim_product", _wh(spark, source_dir).dim_product)


def dim_customer(spark, source_dir):
    return _stored(spark, "dim_customer", _wh(spark, source_dir).dim_customer)


def customer_lifetime(spark, source_dir):
    from ..operators.dimensions import customer_lifetime as lifetime
    return lifetime(_wh(spark, source_dir).stage_sales_lines)


def dim_store(spark, source_dir):
    return _stored(spark, "dim_store", _wh(spark, source_dir).dim_store)


def store_attributes(spark, source_dir):
    from ..operators.dimensions import store_attributes as attrs
    wh = _wh(spark, source_dir)
    return attrs(wh.stage_sales_lines, wh.sources.domain_countries)


def dim_location(spark, source_dir):
    return _stored(spark, "dim_location", _wh(spark, source_dir).dim_location)


def dim_currency_rate(spark, source_dir):
    return _stored(spark, "dim_currency_rate", _wh(spark, source_dir).dim_currency_rate)


# star
def fact_sales_lines(spark, source_dir):
    return _stored(spark, "fact_sales_lines", _wh(spark, source_dir).fact_sales_lines)


def mart_sales_complete(spark, source_dir):
    return _wh(spark, source_dir).mart_sales_complete



def write_mart_clustered(spark, source_dir):
    mart = _wh(spark, source_dir).mart_sales_complete
    path = os.path.join(new_run_dir(spark, "mart-clustered"), "mart_sales_clustered")
    write_clustered(mart, path, ["customer_country", "category"],
                    tiebreak=["order_date", "sales_order_item_key"])
    return spark.read.schema(mart.schema).parquet(path)


def mart_partition_manifest(spark, source_dir):
    return reports.mart_partition_manifest(_wh(spark, source_dir).mart_sales_complete)


# whole warehouse
def build_warehouse(spark, source_dir):
    sources = load_sources(spark, source_dir)
    result = run_build(sources, new_run_dir(spark, "warehouse"))
    return result.counts_frame(spark)


def rebuild_selected(spark, source_dir, model="dim_customer", direction="both"):
    sources = load_sources(spark, source_dir)
    result = run_rebuild(spark, sources, new_run_dir(spark, "rebuild"), model, direction)
    rows = [(name, result.row_counts[name], name in result.published)
            for name in BUILD_ORDER if name in result.row_counts]
    return spark.createDataFrame(rows, "table_name string, row_count long, written boolean")


def publish_fact_if_valid(spark, source_dir):
    wh = _wh(spark, source_dir)
    return publish_fact(wh, os.path.join(new_run_dir(spark, "fact"), "fact_sales_lines"))


# checks
def _check_tables(spark, source_dir):
    """The tables that have declared checks; one without any, such as the mart, isn't built."""
    return _wh(spark, source_dir).tables([n for n in BUILD_ORDER if quality.select_checks(tables=[n])])


def fact_not_null_report(spark, source_dir):
    return quality.fact_not_null_report(_check_tables(spark, source_dir))


def fact_relationship_report(spark, source_dir):
    return quality.fact_relationship_report(_check_tables(spark, source_dir))


def fact_expression_report(spark, source_dir):
    return quality.fact_expression_report(_check_tables(spark, source_dir))


def key_uniqueness_report(spark, source_dir):
    return quality.key_uniqueness_report(_check_tables(spark, source_dir))


def catalog_currency_check(spark, source_dir):
    return catalog.catalog_currency_check(_wh(spark, source_dir).stage_products)


def quality_report(spark, source_dir):
    return quality.quality_report(_check_tables(spark, source_dir))


# audits and profiles
def event_time_audit(spark, source_dir):
    return audits.event_time_audit(load_sources(spark, source_dir).tracking_events)


def identity_fallback_profile(spark, source_dir):
    return audits.identity_fallback_profile(_wh(spark, source_dir).lines)


def completeness_profile(spark, source_dir):
    return audits.completeness_profile(_wh(spark, source_dir).stage_sales_lines)


def warehouse_profile(spark, source_dir):
    wh = _wh(spark, source_dir)
    return audits.warehouse_profile(wh.fact_sales_lines, wh.dim_product, wh.dim_customer,
                                    wh.dim_store, wh.sales("customer_country"), wh.dim_date)


def orphan_audit(spark, source_dir):
    wh = _wh(spark, source_dir)
    return audits.orphan_audit(wh.stage_sales_lines, wh.stage_products)


def order_resend_audit(spark, source_dir):
    return audits.order_resend_audit(load_sources(spark, source_dir).tracking_events)


def ip_conflict_audit(spark, source_dir):
    return geo.ip_conflict_audit(load_sources(spark, source_dir).ip_locations)


def catalog_duplicate_audit(spark, source_dir):
    return catalog.catalog_duplicate_audit(load_sources(spark, source_dir).products_raw)


# customers
def order_sequence(spark, source_dir):
    return customers.order_sequence(_wh(spark, source_dir).stage_sales_lines)


def cohort_retention(spark, source_dir):
    return customers.cohort_retention(_wh(spark, source_dir).stage_sales_lines)


def scd2_customer_history(spark, source_dir):
    return customers.scd2_customer_history(_wh(spark, source_dir).stage_sales_lines)


def customer_identity_clusters(spark, source_dir):
    clusters = customers.customer_identity_clusters(load_sources(spark, source_dir).tracking_events)
    return clusters.drop("identifier_number")


def market_penetration(spark, source_dir):
    wh = _wh(spark, source_dir)
    return customers.market_penetration(wh.sources.tracking_events, wh.stage_ip_locations,
                                        wh.sales("price_usd", "customer_country", "user_id"))


# reports over the mart
def _sales(spark, source_dir, *columns: str) -> DataFrame:
    """The mart's lines with the columns that a report reads."""
    return _wh(spark, source_dir).sales(*columns)


def revenue_kpis(spark, source_dir):
    return reports.revenue_kpis(_wh(spark, source_dir).order_days)


def monthly_revenue(spark, source_dir):
    return reports.monthly_revenue(_wh(spark, source_dir).order_days)


def quarterly_yoy(spark, source_dir):
    return reports.quarterly_yoy(_wh(spark, source_dir).order_days)


def daily_revenue(spark, source_dir):
    return reports.daily_revenue(_wh(spark, source_dir).order_days)


def period_comparison(spark, source_dir):
    return reports.period_comparison(_sales(spark, source_dir, "price_usd", "order_date", "line_total_usd"))


def category_performance(spark, source_dir):
    return reports.category_performance(_sales(
        spark, source_dir, "price_usd", "is_unknown_product", "category", "product_id", "order_id", "quantity",
        "line_total_usd"))


def new_vs_returning(spark, source_dir):
    return reports.new_vs_returning(_sales(
        spark, source_dir, "price_usd", "is_first_order", "order_id", "user_id", "line_total_usd"))


def store_performance(spark, source_dir):
    return reports.store_performance(_sales(
        spark, source_dir, "price_usd", "store_country", "store_name", "order_id", "line_total_usd", "user_id"))


def country_revenue_share(spark, source_dir):
    return reports.country_revenue_share(_sales(
        spark, source_dir, "price_usd", "customer_country", "order_id", "user_id", "line_total_usd"))


def unknown_product_impact(spark, source_dir):
    return reports.unknown_product_impact(_sales(
        spark, source_dir, "order_id", "line_total_usd", "is_unknown_product"))


def basket_stats(spark, source_dir):
    return reports.basket_stats(_sales(spark, source_dir, "order_id"))


def free_vs_paid(spark, source_dir):
    return reports.free_vs_paid(_sales(spark, source_dir, "is_free_item", "line_total_usd"))


def top_products(spark, source_dir):
    return reports.top_products(_sales(
        spark, source_dir, "price_usd", "is_unknown_product", "product_name", "category", "collection",
        "line_total_usd", "order_id", "quantity"))


def top_product_names(spark, source_dir):
    return reports.top_product_names(_sales(
        spark, source_dir, "price_usd", "is_unknown_product", "product_name", "line_total_usd"))


def customer_ltv(spark, source_dir):
    return reports.customer_ltv(_sales(
        spark, source_dir, "price_usd", "user_id", "customer_first_order_date", "customer_lifetime_orders",
        "line_total_usd", "order_id", "order_date"))


def freshness(spark, source_dir):
    return reports.freshness(_sales(spark, source_dir, "order_date", "event_ts"))


def slice_metrics(spark, source_dir):
    return reports.slice_metrics(_sales(
        spark, source_dir, "order_date", "category", "customer_country", "line_total_usd", "order_id", "quantity",
        "price_usd"))


def revenue_by_currency(spark, source_dir):
    return reports.revenue_by_currency(_sales(
        spark, source_dir, "price_usd", "currency_code", "order_id", "price_original", "quantity", "line_total_usd",
        "exchange_rate_to_usd"))


def weekday_revenue(spark, source_dir):
    return reports.weekday_revenue(_wh(spark, source_dir).order_days)


def approx_customers_by_country(spark, source_dir):
    return reports.approx_customers_by_country(_sales(
        spark, source_dir, "price_usd", "customer_country", "user_id"))


def order_value_quantiles(spark, source_dir):
    return reports.order_value_quantiles(_sales(
        spark, source_dir, "price_usd", "order_id", "store_country", "line_total_usd"))


def checkout_funnel(spark, source_dir):
    return audits.checkout_funnel(load_sources(spark, source_dir).tracking_events)


def repeat_purchase_rate(spark, source_dir):
    return customers.repeat_purchase_rate(_wh(spark, source_dir).stage_sales_lines)


def repeat_purchase_rate_by_country(spark, source_dir):
    wh = _wh(spark, source_dir)
    return customers.repeat_purchase_rate_by_country(wh.stage_sales_lines, wh.dim_store)


def customer_360(spark, source_dir):
    wh = _wh(spark, source_dir)
    events = wh.sources.tracking_events
    clashes = customers.number_clashes(events)
    number = customers.identifier_number(customers.main_identifier(), clashes)
    bought = ["order_id", "store_id", "order_date", "line_total_usd"]
    lines = fact_sales_lines_of(wh.lines_to_read_once().withColumn("identifier_number", number),
                                None, None, wh.dim_currency_rate, columns=bought,
                                keep=("mongo_id", "cart_position", "identifier_number"))
    # Copies of an event share its customer and order, by which the lines are summed next.
    # A hash, shorter than the event's id, tells the few events of one order apart.
    order = ["identifier_number", "order_id"]
    lines = (lines.where(F.col("identifier_number").isNotNull()).withColumn("mongo_id", F.xxhash64("mongo_id"))
             .repartition(*order).dropDuplicates([*order, "mongo_id", "cart_position"]))
    return customers.customer_360(customers.customer_identity_clusters(events, clashes), lines)


def late_arrival_profile(spark, source_dir):
    arrivals = read_event_arrivals(spark, source_path(source_dir, "event_arrivals"))
    return audits.late_arrival_profile(_wh(spark, source_dir).lines, arrivals)


def misread_price_audit(spark, source_dir):
    wh = _wh(spark, source_dir)
    fact = wh.fact_with(keep=("mongo_id", "cart_position", "product_id", "raw_price", "raw_currency"))
    return audits.misread_price_audit(fact, wh.dim_product, wh.sources.currency_rates)


def publish_staging_if_readable(spark, source_dir, path=None):
    """Replace the lines stored at ``path`` (a fresh folder by default) if all prices can be read."""
    path = path or os.path.join(new_run_dir(spark, "staging"), "stage_sales_lines")
    return publish_staging(load_sources(spark, source_dir).tracking_events, path)


# marketing
def abandoned_carts(spark, source_dir):
    sources = load_sources(spark, source_dir)
    return marketing.abandoned_carts(sources.tracking_events, sources.currency_rates)


def revenue_by_traffic_source(spark, source_dir):
    wh = _wh(spark, source_dir)
    return marketing.revenue_by_traffic_source(wh.sources.tracking_events,
                                               wh.fact_with(keep=("device_id", "time_stamp")))


def products_bought_together(spark, source_dir):
    return marketing.products_bought_together(_wh(spark, source_dir).stage_sales_lines)


def reorder_forecast(spark, source_dir, as_of="2025-03-31", horizon=90):
    return marketing.reorder_forecast(_wh(spark, source_dir).stage_sales_lines, as_of, horizon)


def customer_segments(spark, source_dir):
    return customers.customer_segments(customer_360(spark, source_dir))


def shopping_sessions(spark, source_dir):
    wh = _wh(spark, source_dir)
    sales = convert_currency(wh.lines, wh.sources.currency_rates, exact_price_from_text("raw_price"), F.col("quantity"))
    return sessions.shopping_sessions(wh.sources.tracking_events, sales)


# planning and corrections
def store_order_alerts(spark, source_dir):
    return planning.store_order_alerts(_wh(spark, source_dir).stage_sales_lines)


def restate_revenue(spark, source_dir, path=None):
    """The corrected lines are stored at ``path``, by default in a fresh folder."""
    wh = _wh(spark, source_dir)
    path = path or os.path.join(new_run_dir(spark, "restatement"), "corrected_lines")
    return restatement.restate_revenue(wh.lines, wh.sources.currency_rates, path)


def order_forecast(spark, source_dir, as_of="2025-03-31", horizon=90):
    return planning.order_forecast(_wh(spark, source_dir).stage_sales_lines, as_of, horizon)


def publish_fact_versions(spark, source_dir, path=None):
    """The versions are kept at ``path``, by default in a fresh folder."""
    wh = _wh(spark, source_dir)
    arrivals = read_event_arrivals(spark, source_path(source_dir, "event_arrivals"))
    path = path or os.path.join(new_run_dir(spark, "fact-versions"), "fact_sales_lines")
    return loads.publish_fact_versions(wh.sources.tracking_events, arrivals, wh.fact_with(keep=("mongo_id",)), path)


def apply_rate_change(spark, source_dir, changes=None, path=None):
    """Restate the sales stored at ``path``, by default a fresh copy; zloty have had no rate so far."""
    if path is None:
        wh = _wh(spark, source_dir)
        path = new_run_dir(spark, "rates")
        rates.store_for_restatement(wh.dim_currency_rate, wh.fact_sales_lines, wh.mart_to_store(), path)
    return rates.apply_rate_change(spark, path, changes or {"PLN": "0.25"})
