"""Order analytics on Spark.

Turns a marketplace's flat order export into five typed tables (customers,
products, shipping methods, orders, payments), checks their quality, and
computes revenue trends, RFM customer segments, and shipping, payment,
category and regional performance as DataFrame functions built from Spark's
own expressions. Results are published as SQL views and CSV extracts.
"""

from lapak.model import Config, Tables, load_marts

__all__ = ["Config", "Tables", "load_marts"]
