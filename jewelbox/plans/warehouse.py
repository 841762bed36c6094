"""The warehouse model graph and its builds.

``Warehouse`` holds every model as a lazy DataFrame over the raw sources, so
a report asks for ``wh.mart_sales_complete`` and Catalyst plans the whole
chain, pruning columns each report does not use. ``build_warehouse`` runs the
models layer by layer: each table is stored as a new version, the checks read
what was stored, and at the end the versions are published, except those of
tables built from one that failed an error-level check.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..operators import catalog, dimensions, geo, quality, staging, star
from ..session import materialize, work_dir
from ..sources import Sources, load_sources
from ..sources.sinks import write_partitioned, write_table
from ..sources.versions import (latest_version, publish_version, read_version, store_version,
                                write_version)

# Lineage columns kept with staged lines for the jobs that need them.
LINE_LINEAGE = ("cart_position", "raw_price", "raw_currency", "user_id_db", "time_stamp")

# model -> the models it reads; "src:" marks a raw input.
MODEL_GRAPH: dict[str, tuple[str, ...]] = {
    "stage_sales_lines": ("src:tracking_events",),
    "stage_products": ("src:products_raw",),
    "stage_ip_locations": ("src:ip_locations",),
    "dim_date": (),
    "dim_product": ("stage_products",),
    "dim_customer": ("stage_sales_lines",),
    "dim_store": ("stage_sales_lines", "src:domain_countries"),
    "dim_location": ("stage_ip_locations",),
    "dim_currency_rate": ("src:currency_rates",),
    "fact_sales_lines": ("stage_sales_lines", "dim_product", "stage_ip_locations",
                         "dim_currency_rate"),
    "mart_sales_complete": ("fact_sales_lines", "dim_date", "dim_product", "dim_customer",
                            "dim_store", "dim_location", "dim_currency_rate"),
}

LAYERS = {
    "staging": ["stage_sales_lines", "stage_products", "stage_ip_locations"],
    "dimensions": ["dim_date", "dim_product", "dim_customer", "dim_store", "dim_location",
                   "dim_currency_rate"],
    "fact": ["fact_sales_lines"],
    "mart": ["mart_sales_complete"],
}

BUILD_ORDER = [m for layer in LAYERS.values() for m in layer]


def upstream_of(model: str) -> set[str]:
    seen: set[str] = set()
    todo = [model]
    while todo:
        for dep in MODEL_GRAPH[todo.pop()]:
            if not dep.startswith("src:") and dep not in seen:
                seen.add(dep)
                todo.append(dep)
    return seen


def downstream_of(model: str) -> set[str]:
    return {m for m in MODEL_GRAPH if model in upstream_of(m)}


class Warehouse:
    """Every model of the warehouse as a lazy DataFrame over the raw sources.

    ``overrides`` replaces a model by a given DataFrame (for example, one read
    back from storage), and everything downstream then builds on it.
    """

    def __init__(self, sources: Sources, calendar=(dimensions.CALENDAR_START,
                                                    dimensions.CALENDAR_END),
                 overrides: dict[str, DataFrame] | None = None):
        self.sources = sources
        self.calendar = calendar
        self.overrides = dict(overrides or {})

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, **kw) -> "Warehouse":
        return cls(load_sources(spark, source_dir), **kw)

    @property
    def spark(self) -> SparkSession:
        return self.sources.tracking_events.sparkSession

    def model(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return getattr(self, name)

    # staging
    @cached_property
    def lines(self) -> DataFrame:
        """Staged lines with lineage columns (cart position, raw price, account id)."""
        if "stage_sales_lines" in self.overrides:
            return self.overrides["stage_sales_lines"]
        return staging.stage_sales_lines(self.sources.tracking_events, keep=LINE_LINEAGE)

    @cached_property
    def stage_sales_lines(self) -> DataFrame:
        return self.lines.select(*staging.STAGED_COLUMNS)

    @cached_property
    def stage_products(self) -> DataFrame:
        return catalog.stage_products(self.sources.products_raw)

    @cached_property
    def stage_ip_locations(self) -> DataFrame:
        return (geo.stage_ip_locations(self.sources.ip_locations))

    # dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.model("stage_products"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.lines)

    @cached_property
    def dim_store(self) -> DataFrame:
        return (dimensions.dim_store(self.lines, self.sources.domain_countries))

    @cached_property
    def dim_location(self) -> DataFrame:
        return (dimensions.dim_location(self.model("stage_ip_locations")))

    @cached_property
    def dim_currency_rate(self) -> DataFrame:
        return (dimensions.dim_currency_rate(self.sources.currency_rates))

    # star
    def fact_with(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return star.fact_sales_lines(self.lines, self.model("dim_product"),
                                     self.model("stage_ip_locations"),
                                     self.model("dim_currency_rate"), keep=keep)

    @cached_property
    def fact_sales_lines(self) -> DataFrame:
        return self.fact_with()

    @cached_property
    def mart_sales_complete(self) -> DataFrame:
        return star.mart_sales_complete(
            self.model("fact_sales_lines"), self.model("dim_date"), self.model("dim_product"),
            self.model("dim_customer"), self.model("dim_store"), self.model("dim_location"),
            self.model("dim_currency_rate"), by_day=True)

    def sales(self, *columns: str) -> DataFrame:
        """The mart's lines with some of its columns, built from the tables alone that these come from."""
        inputs, dims = star.mart_inputs(columns)
        fact = star.fact_sales_lines(
            self.lines, self.model("dim_product") if "product_key" in inputs else None,
            self.model("stage_ip_locations") if "location_key" in inputs else None,
            self.model("dim_currency_rate"), columns=inputs)
        return star.mart_sales_complete(
            fact, **{name: self.model(name) if name in dims else None for name in star.MART_DIMENSIONS}, columns=columns)

    def tables(self, names=None) -> dict[str, DataFrame]:
        return {n: self.model(n) for n in (names or BUILD_ORDER)}


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's output."""
    return os.path.join(work_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


PARTITIONED_BY = {"mart_sales_complete": "order_date"}  # models whose rows come together by that column


def store_model(name: str, df: DataFrame, path: str) -> None:
    if name in PARTITIONED_BY:
        write_partitioned(df, path, PARTITIONED_BY[name], together=True)
    else:
        write_table(df, path)


@dataclass
class BuildResult:
    out_dir: str
    row_counts: dict[str, int] = field(default_factory=dict)
    check_results: list = field(default_factory=list)
    published: list[str] = field(default_factory=list)
    withheld: list[str] = field(default_factory=list)

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, self.row_counts[name]) for name in BUILD_ORDER if name in self.row_counts]
        return spark.createDataFrame(rows, "table_name string, row_count long")

    def report_frame(self, spark: SparkSession) -> DataFrame:
        return quality.results_frame(spark, self.check_results)


def build_warehouse(sources: Sources, out_dir: str, checks=None, gate: bool = True,
                    models: list[str] | None = None,
                    stored: dict[str, DataFrame] | None = None) -> BuildResult:
    """Rebuild the warehouse layer by layer into versioned tables under ``out_dir``.

    Every model is computed once and stored as a new version of its table;
    later models, row counts and checks read that. When all are done, the new
    versions are published one after the other, sources before what is built
    from them. So a build that stops keeps every table as it was. Where an
    error-level check failed, tables built from the failing one, directly or
    through others, are withheld: their published version stays. Warnings
    pass. ``models`` restricts the rebuild to some models, the rest coming from
    ``stored`` (tables of an earlier build) or else from the sources.

    ``sources.versions.read_version(spark, f"{out_dir}/{model}")`` reads a table.
    """
    checks = quality.DECLARED_CHECKS if checks is None else checks
    selected = list(models or BUILD_ORDER)
    result = BuildResult(out_dir)
    wh = Warehouse(sources, overrides=stored)
    versions: dict[str, tuple[int, StructType]] = {}
    inputs = {dep for name in selected for dep in MODEL_GRAPH[name]} - {*selected, *wh.overrides}
    for layer, names in LAYERS.items():
        for name in names:
            if name not in inputs and name not in selected:
                continue
            df = wh.lines if name == "stage_sales_lines" else wh.model(name)
            if name in inputs:  # computed once for the models that read it, but its table stays as it is
                wh.overrides[name] = materialize(df, name)
            else:
                number = store_version(df, os.path.join(out_dir, name), PARTITIONED_BY.get(name), together=True)
                versions[name] = number, df.schema
                wh.overrides[name] = read_version(wh.spark, os.path.join(out_dir, name), number, df.schema)
            if name == "stage_sales_lines":
                wh.__dict__["lines"] = wh.overrides[name]
        names = [n for n in names if n in selected]
        if not names:
            continue
        layer_checks = [c for c in checks if c.table in names]
        parents = {c.parent.split(".")[0] for c in layer_checks if c.kind == "relationship"}
        res, counts = quality.run_checks(wh.tables({*parents, *names}), layer_checks, count_tables=tuple(names))
        result.check_results += res
        result.row_counts.update(counts)
    failed = {c.table for c, n in result.check_results if n and c.severity != "warn"}
    for name, (number, schema) in versions.items():
        if gate and upstream_of(name) & failed:
            result.withheld.append(name)
        else:
            publish_version(wh.spark, os.path.join(out_dir, name), number, schema)
            result.published.append(name)
    return result


def rebuild_selected(spark: SparkSession, sources: Sources, out_dir: str, model: str,
                     direction: str = "both", gate: bool = False) -> BuildResult:
    """Rebuild ``model`` with everything upstream, downstream, or both.

    Models outside the selection are read from ``out_dir`` when stored there,
    else computed from the sources without being written.
    """
    chosen = {model}
    if direction in ("upstream", "both"):
        chosen |= upstream_of(model)
    if direction in ("downstream", "both"):
        chosen |= downstream_of(model)
    stored = {}
    for name in BUILD_ORDER:
        path = os.path.join(out_dir, name)
        if name not in chosen and latest_version(spark, path):
            stored[name] = read_version(spark, path)
    return build_warehouse(sources, out_dir, gate=gate,
                           models=[m for m in BUILD_ORDER if m in chosen], stored=stored)


def write_if_valid(name: str, df: DataFrame, path: str, parents: dict[str, DataFrame],
                   checks=None) -> "quality.Verdict":
    """Replace the table at ``path`` only when none of the error-level checks fail; warnings pass.

    ``df`` is stored as a new version, the checks read what was stored, and
    only then it is published; otherwise the version before it stays the
    table (``sources.versions``).
    """
    checks = quality.select_checks(checks, tables=[name])
    number = store_version(df, path, PARTITIONED_BY.get(name))
    stored = read_version(df.sparkSession, path, number, df.schema)
    verdict = quality.Verdict(quality.run_checks({**parents, name: stored}, checks))
    if verdict.errors == 0:
        publish_version(df.sparkSession, path, number, df.schema)
    return verdict


def publish_fact_if_valid(wh: Warehouse, path: str) -> DataFrame:
    """Write the fact only when none of its error-level checks fail; warnings pass."""
    parents = wh.tables(["dim_date", "dim_product", "dim_customer", "dim_store", "dim_location",
                         "dim_currency_rate"])
    verdict = write_if_valid("fact_sales_lines", wh.fact_sales_lines, path, parents)
    return wh.spark.createDataFrame(
        [(verdict.errors, verdict.warnings, verdict.errors == 0)],
        "error_checks_failed long, warn_checks_failed long, written boolean")


def publish_staging_if_readable(events: DataFrame, path: str) -> DataFrame:
    """Replace the stored staged lines only when every cart price can be read.

    Returns the unreadable price texts, none when the table was replaced. It
    is kept in versions (``sources.versions``), so the lines stored before
    stay until the new ones are complete.
    """
    unreadable = materialize(staging.unreadable_prices(events), "unreadable-prices")
    if unreadable.isEmpty():
        write_version(staging.stage_sales_lines(events), path)
    return unreadable
