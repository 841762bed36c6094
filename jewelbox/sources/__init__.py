"""Declared schemas, readers for the raw inputs, and table writers."""

from .readers import Sources, load_sources, read_currency_rates, read_domain_countries, \
    read_ip_locations, read_products_raw, read_tracking_events

__all__ = [
    "Sources", "load_sources", "read_tracking_events", "read_products_raw",
    "read_ip_locations", "read_currency_rates", "read_domain_countries",
]
