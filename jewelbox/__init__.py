"""jewelbox: a Spark-native sales warehouse for a multi-country web shop.

It flattens checkout events into cart lines, cleans locale-formatted prices
and currency labels, converts amounts to USD, builds a star schema and a
day-partitioned reporting mart, checks data quality, and answers revenue,
product, customer, store and geography questions on top. Every job is a
DataFrame transformation, so Catalyst plans it and Spark scales it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
