"""Declarative data-quality checks and their reports.

A check names a table, a column and a rule; running it counts the rows (or
values) that violate the rule. Row-level rules of one table (not NULL,
accepted values, expressions) are fused into a single aggregate per table;
uniqueness takes one grouped count; a relationship counts the child's rows per
key first, so that one row per key reaches the join with the parent, however
many lines a best seller has. Only counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .catalog import ACCEPTED_CATALOG_CURRENCIES, UNKNOWN_PRODUCT_ID


@dataclass(frozen=True)
class Check:
    table: str
    kind: str  # not_null | unique | relationship | accepted_values | expression
    column: str
    severity: str = "error"  # error | warn
    rule: str | None = None  # expression text for kind == "expression"
    values: tuple = ()
    parent: str | None = None  # "table.column" for relationships
    placeholders: tuple = ()  # parent keys that stand for "unknown" and so are no parents
    layer: str = ""

    @property
    def name(self) -> str:
        if self.kind == "expression":
            return f"{self.column} {self.rule}"
        if self.kind == "relationship":
            return f"{self.column} -> {self.parent}"
        return f"{self.kind}({self.column})"


def _nn(table, cols, layer):
    return [Check(table, "not_null", c, layer=layer) for c in cols]


def _expr(table, col, rule, layer, severity="error"):
    return Check(table, "expression", col, rule=rule, layer=layer, severity=severity)


# The declared checks of every layer.
DECLARED_CHECKS: list[Check] = [
    *_nn("stage_products", ["product_id", "product_name", "min_price_original",
                            "max_price_original", "price_currency"], "staging"),
    Check("stage_products", "unique", "product_id", layer="staging"),
    Check("stage_products", "accepted_values", "price_currency",
          values=ACCEPTED_CATALOG_CURRENCIES, layer="staging"),
    _expr("stage_products", "min_price_original", ">= 0", "staging"),
    _expr("stage_products", "max_price_original", ">= 0", "staging"),
    *_nn("stage_sales_lines", ["mongo_id", "order_id", "user_id", "product_id", "quantity",
                               "price_original", "currency_code", "order_date", "event_ts"],
         "staging"),
    _expr("stage_sales_lines", "quantity", "> 0", "staging"),
    _expr("stage_sales_lines", "price_original", ">= 0", "staging"),
    *_nn("stage_ip_locations", ["ip_address", "location_key", "country_name"], "staging"),
    *_nn("dim_product", ["product_key", "product_id", "product_name", "min_price", "max_price"],
         "dimensions"),
    Check("dim_product", "unique", "product_key", layer="dimensions"),
    Check("dim_product", "unique", "product_id", layer="dimensions"),
    _expr("dim_product", "min_price", ">= 0", "dimensions"),
    _expr("dim_product", "max_price", ">= min_price", "dimensions"),
    *_nn("dim_customer", ["user_id"], "dimensions"),
    Check("dim_customer", "unique", "user_id", layer="dimensions"),
    *_nn("dim_store", ["store_id", "store_name"], "dimensions"),
    Check("dim_store", "unique", "store_id", layer="dimensions"),
    *_nn("dim_location", ["location_key", "country_name"], "dimensions"),
    Check("dim_location", "unique", "location_key", layer="dimensions"),
    *_nn("dim_date", ["date_key", "date_day", "year", "quarter", "month", "day_of_week"],
         "dimensions"),
    Check("dim_date", "unique", "date_key", layer="dimensions"),
    Check("dim_date", "unique", "date_day", layer="dimensions"),
    _expr("dim_date", "year", "BETWEEN 2020 AND 2030", "dimensions"),
    _expr("dim_date", "quarter", "BETWEEN 1 AND 4", "dimensions"),
    _expr("dim_date", "month", "BETWEEN 1 AND 12", "dimensions"),
    _expr("dim_date", "day_of_week", "BETWEEN 1 AND 7", "dimensions"),
    *_nn("dim_currency_rate", ["currency_code", "exchange_rate_to_usd"], "dimensions"),
    Check("dim_currency_rate", "unique", "currency_code", layer="dimensions"),
    _expr("dim_currency_rate", "exchange_rate_to_usd", "> 0", "dimensions"),
    *_nn("fact_sales_lines", ["sales_order_item_key", "date_key", "product_key", "user_id",
                              "store_id", "currency_code", "order_id", "order_date", "quantity",
                              "price_original", "price_usd", "line_total_usd", "is_paypal"],
         "fact"),
    Check("fact_sales_lines", "relationship", "date_key", parent="dim_date.date_key", layer="fact"),
    Check("fact_sales_lines", "relationship", "product_key", parent="dim_product.product_key",
          placeholders=(UNKNOWN_PRODUCT_ID,), severity="warn", layer="fact"),
    Check("fact_sales_lines", "relationship", "user_id", parent="dim_customer.user_id",
          layer="fact"),
    Check("fact_sales_lines", "relationship", "store_id", parent="dim_store.store_id",
          layer="fact"),
    Check("fact_sales_lines", "relationship", "location_key",
          parent="dim_location.location_key", layer="fact"),
    Check("fact_sales_lines", "relationship", "currency_code",
          parent="dim_currency_rate.currency_code", layer="fact"),
    _expr("fact_sales_lines", "quantity", "> 0", "fact"),
    _expr("fact_sales_lines", "price_original", ">= 0", "fact"),
    _expr("fact_sales_lines", "price_usd", ">= 0", "fact"),
    _expr("fact_sales_lines", "line_total_usd", ">= 0", "fact"),
    _expr("fact_sales_lines", "is_paypal", "IN (true, false)", "fact"),
]

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("check_kind", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failing_rows", T.LongType()),
    T.StructField("status", T.StringType()),
])


def select_checks(checks=None, tables=None, layers=None, kinds=None) -> list[Check]:
    """Narrow a check list by table, layer or kind."""
    out = list(DECLARED_CHECKS if checks is None else checks)
    if tables:
        out = [c for c in out if c.table in tables]
    if layers:
        out = [c for c in out if c.layer in layers]
    if kinds:
        out = [c for c in out if c.kind in kinds]
    return out


def row_violation(check: Check) -> Column:
    """The predicate a violating row satisfies (NULL values pass all but not-NULL)."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(*check.values)
    if check.kind == "expression":
        ok = F.expr(f"`{check.column}` {check.rule}")
        return ~F.coalesce(ok, F.lit(True))
    raise ValueError(check.kind)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Repeated non-NULL values with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field_: str,
                       placeholders: tuple = ()) -> DataFrame:
    """Non-NULL keys of the child that no parent row has, each with its number of rows ``n``.

    Parent keys among ``placeholders`` (an unknown member, say) don't count.
    """
    keys = parent.select(F.col(field_).alias("__k"))
    if placeholders:
        keys = keys.where(~F.col("__k").isin(*placeholders))
    counts = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(keys, F.col(col) == F.col("__k"), "left_anti")


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def check_expression(df: DataFrame, predicate: str) -> DataFrame:
    return df.where(~F.coalesce(F.expr(predicate), F.lit(True)))


def _status(failing: int, severity: str) -> str:
    if not failing:
        return "PASS"
    return "WARN" if severity == "warn" else "ERROR"


def violation_counts(tables: dict[str, DataFrame], checks: list[Check],
                     count_tables: tuple[str, ...] = ()) -> DataFrame:
    """One (slot, n) row per check, plus one per table in ``count_tables``.

    Row-level checks of a table share one aggregate (one scan); each
    uniqueness and relationship check is a grouped count. All of them are unioned
    into a single small frame, so one Spark job runs every check of a layer.
    Slots are check positions; table row counts use negative slots.
    """
    parts: list[DataFrame] = []
    slot_of_count = {t: -(i + 1) for i, t in enumerate(count_tables)}
    by_table: dict[str, list[int]] = {}
    for i, c in enumerate(checks):
        by_table.setdefault(c.table, []).append(i)
    for table in sorted(set(by_table) | set(count_tables)):
        df = tables[table]
        idxs = by_table.get(table, [])
        aggs = [F.count_if(row_violation(checks[i])).alias(f"c{i}") for i in idxs
                if checks[i].kind in ("not_null", "accepted_values", "expression")]
        if table in slot_of_count:
            aggs.append(F.count(F.lit(1)).alias(f"n{-slot_of_count[table]}"))
        if aggs:
            row = df.agg(*aggs)
            parts.append(row.select(F.explode(F.map_from_arrays(
                F.array(*[F.lit(_slot(a)) for a in row.columns]),
                F.array(*[F.col(a).cast("long") for a in row.columns]))).alias("slot", "n")))
        for i in idxs:
            c = checks[i]
            if c.kind == "unique":
                dup = check_unique(df, c.column).agg(F.count(F.lit(1)).alias("n"))
                parts.append(dup.select(F.lit(i).alias("slot"), F.col("n").cast("long")))
            if c.kind == "relationship":
                ptable, pcol = c.parent.split(".")
                orphans = check_relationship(df, c.column, tables[ptable], pcol, c.placeholders)
                parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(F.lit(i).alias("slot"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _slot(alias: str) -> int:
    """Slot of an aggregate column: ``c<i>`` is check i, ``n<j>`` the j-th row count."""
    return -int(alias[1:]) if alias.startswith("n") else int(alias[1:])


def run_checks(tables: dict[str, DataFrame], checks=None,
               count_tables: tuple[str, ...] = ()) -> list[tuple[Check, int]]:
    """Count violations of each check whose table is given, in one Spark job.

    Returns (check, count) pairs; with ``count_tables``, returns
    ``(pairs, {table: rows})`` instead.
    """
    checks = [c for c in (DECLARED_CHECKS if checks is None else checks) if c.table in tables]
    if not checks and not count_tables:
        return ([], {}) if count_tables else []
    got = {r.slot: r.n for r in violation_counts(tables, checks, count_tables).collect()}
    pairs = [(c, int(got.get(i) or 0)) for i, c in enumerate(checks)]
    if count_tables:
        return pairs, {t: int(got.get(-(i + 1)) or 0) for i, t in enumerate(count_tables)}
    return pairs


def results_frame(spark: SparkSession, results: list[tuple[Check, int]]) -> DataFrame:
    rows = [(c.table, c.layer, c.kind, c.column, c.name, c.severity, n, _status(n, c.severity))
            for c, n in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def quality_report(tables: dict[str, DataFrame], checks=None, **select) -> DataFrame:
    """One row per check with its failure count and PASS, WARN or ERROR."""
    chosen = select_checks(checks, **select) if select else checks
    spark = next(iter(tables.values())).sparkSession
    return results_frame(spark, run_checks(tables, chosen))


def fact_not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    res = run_checks(tables, select_checks(tables=["fact_sales_lines"], kinds=["not_null"]))
    rows = [(c.column, n, _status(n, c.severity)) for c, n in res]
    return tables["fact_sales_lines"].sparkSession.createDataFrame(
        rows, "column_name string, failing_rows long, status string")


def fact_relationship_report(tables: dict[str, DataFrame]) -> DataFrame:
    res = run_checks(tables, select_checks(tables=["fact_sales_lines"], kinds=["relationship"]))
    rows = [(c.column, c.parent, n, c.severity, _status(n, c.severity)) for c, n in res]
    return tables["fact_sales_lines"].sparkSession.createDataFrame(
        rows, "column_name string, parent string, failing_rows long, severity string, status string")


def fact_expression_report(tables: dict[str, DataFrame]) -> DataFrame:
    res = run_checks(tables, select_checks(tables=["fact_sales_lines"], kinds=["expression"]))
    rows = [(f"{c.column} {c.rule}", n, _status(n, c.severity)) for c, n in res]
    return tables["fact_sales_lines"].sparkSession.createDataFrame(
        rows, "rule string, failing_rows long, status string")


def key_uniqueness_report(tables: dict[str, DataFrame]) -> DataFrame:
    res = run_checks(tables, select_checks(kinds=["unique"]))
    rows = [(c.table, c.column, n, _status(n, c.severity)) for c, n in res]
    return next(iter(tables.values())).sparkSession.createDataFrame(
        rows, "table_name string, column_name string, duplicated_values long, status string")


@dataclass
class Verdict:
    results: list = field(default_factory=list)

    @property
    def errors(self) -> int:
        return sum(1 for c, n in self.results if n and c.severity != "warn")

    @property
    def warnings(self) -> int:
        return sum(1 for c, n in self.results if n and c.severity == "warn")
