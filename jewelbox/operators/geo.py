"""Cleaning and auditing the IP geolocation table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import encode_parts, surrogate_key

LOCATION_PARTS = ("country_name", "region_name", "city_name")


def location_key(country="country_name", region="region_name", city="city_name") -> F.Column:
    """Key of a (country, region, city) triple; NULL parts are kept distinct from text."""
    return surrogate_key(country, region, city)


def stage_ip_locations(ips: DataFrame) -> DataFrame:
    """One location per IP text: the first by country, region, city with NULLs last.

    The geolocation table can list an IP twice with different places; keeping
    one row per IP stops the fact join from multiplying lines. The pick is a
    ``min_by`` aggregate, so a heavily repeated IP is reduced map-side.
    """
    order = F.struct(F.col("country_long").isNull(), F.col("country_long"),
                     F.col("region").isNull(), F.col("region"),
                     F.col("city").isNull(), F.col("city"))
    best = (ips.where(F.col("ip").isNotNull())
            .groupBy("ip")
            .agg(F.min_by(F.struct("country_long", "region", "city"), order).alias("__p"))
            .select("ip", "__p.*"))
    return best.select(
        F.col("ip").alias("ip_address"),
        F.col("country_long").alias("country_name"),
        F.col("region").alias("region_name"),
        F.col("city").alias("city_name"),
        location_key("country_long", "region", "city").alias("location_key"),
    )


def ip_conflict_audit(ips: DataFrame) -> DataFrame:
    """IPs that the table maps to more than one place (NULL equal to NULL)."""
    place = encode_parts("country_long", "region", "city")
    return (ips.where(F.col("ip").isNotNull())
            .groupBy("ip")
            .agg(F.count(F.lit(1)).alias("location_rows"),
                 F.count_distinct(place).alias("distinct_locations"))
            .where(F.col("distinct_locations") >= 2))
