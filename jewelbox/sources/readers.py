"""Readers for the warehouse's raw inputs.

Each reader takes a path and a session and applies the declared schema.
Parquet is the default; the rate seed may also be a CSV file with a header,
as hand-kept seeds often are.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from . import schemas


def _read(spark: SparkSession, path: str, schema, fmt: str | None = None) -> DataFrame:
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)


def read_tracking_events(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.TRACKING_EVENTS)


def read_event_arrivals(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.EVENT_ARRIVALS)


def read_products_raw(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.PRODUCTS_RAW)


def read_ip_locations(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.IP_LOCATIONS)


def read_currency_rates(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.CURRENCY_RATES)


def read_domain_countries(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.DOMAIN_COUNTRIES)


def spread(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Spread rows over all cores when their source scans as fewer partitions.

    A large input stored as many files already scans in parallel, and ``df``
    is returned as it is. An input stored as one big file (one row group)
    scans as one task, and everything pipelined above the scan would run on
    one core; a round-robin repartition of ``df`` (already filtered and
    narrowed) lets the per-line work above it use every core.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (source if source is not None else df).rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass(frozen=True)
class Sources:
    """The five raw inputs of one warehouse build."""

    tracking_events: DataFrame
    products_raw: DataFrame
    ip_locations: DataFrame
    currency_rates: DataFrame
    domain_countries: DataFrame


def source_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Read every raw input stored as ``<table>.parquet`` in one folder."""
    return Sources(
        tracking_events=read_tracking_events(spark, source_path(source_dir, "tracking_events")),
        products_raw=read_products_raw(spark, source_path(source_dir, "products_raw")),
        ip_locations=read_ip_locations(spark, source_path(source_dir, "ip_locations")),
        currency_rates=read_currency_rates(spark, source_path(source_dir, "currency_rates")),
        domain_countries=read_domain_countries(spark, source_path(source_dir, "domain_countries")),
    )
