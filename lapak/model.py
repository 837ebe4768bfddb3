"""Data model: the five stored tables, their declared schemas, and settings.

``orders`` is the fact table; it points at ``customers`` (one per city and
province pair), ``products`` (one per category string) and
``shipping_methods`` (one per shipping option). ``payments`` point at orders.
Money is ``decimal(15,2)``; order time is a timestamp without zone.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

# Declared columns of the five stored tables, in order. Only the optional
# columns are nullable.
SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("customer_name", T.StringType(), False),
        T.StructField("city", T.StringType(), False),
        T.StructField("province", T.StringType(), False),
        T.StructField("phone", T.StringType(), True),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.StringType(), False),
        T.StructField("category_name", T.StringType(), False),
        T.StructField("num_categories", T.IntegerType(), False),
    ]),
    "shipping_methods": T.StructType([
        T.StructField("shipping_id", T.StringType(), False),
        T.StructField("method_name", T.StringType(), False),
        T.StructField("courier_name", T.StringType(), True),
        T.StructField("service_type", T.StringType(), True),
    ]),
    "orders": T.StructType([
        T.StructField("order_id", T.StringType(), False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("product_id", T.StringType(), False),
        T.StructField("shipping_id", T.StringType(), False),
        T.StructField("total_qty", T.IntegerType(), False),
        T.StructField("total_weight_gr", T.IntegerType(), False),
        T.StructField("total_returned_qty", T.IntegerType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("cancellation_reason", T.StringType(), True),
        T.StructField("order_timestamp", T.TimestampNTZType(), False),
        T.StructField("year_month", T.StringType(), False),
        T.StructField("source_file", T.StringType(), True),
    ]),
    "payments": T.StructType([
        T.StructField("payment_id", T.StringType(), False),
        T.StructField("order_id", T.StringType(), False),
        T.StructField("payment_method", T.StringType(), False),
        T.StructField("discount_amount", MONEY, False),
        T.StructField("shipping_paid_by_buyer", MONEY, False),
        T.StructField("estimated_shipping_discount", MONEY, False),
        T.StructField("total_payment", MONEY, False),
        T.StructField("estimated_shipping_cost", MONEY, False),
    ]),
}

TABLE_NAMES = ("customers", "products", "shipping_methods", "orders", "payments")

PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "shipping_methods": "shipping_id",
    "orders": "order_id",
    "payments": "payment_id",
}

# Length limits, in characters, of the stored text columns.
LENGTH_LIMITS = {
    "customer_id": 32, "product_id": 32, "shipping_id": 32,
    "order_id": 50, "phone": 20, "year_month": 7,
    "category_name": 255, "source_file": 255,
    "customer_name": 100, "city": 100, "province": 100, "method_name": 100,
    "courier_name": 100, "service_type": 100, "status": 100, "payment_method": 100,
}


@dataclass(frozen=True)
class Config:
    """Business rules shared by the reports."""

    completed_status: str = "Selesai"
    cancelled_status: str = "Batal"
    top_provinces: int = 10
    top_provinces_per_courier: int = 10
    top_categories: int = 20
    high_value: int = 500000
    cod_match: str = "exact"
    headline_top_provinces: int = 3


DEFAULT = Config()


@dataclass(frozen=True)
class Tables:
    """The five stored tables as DataFrames; ``dealt`` if orders and payments are partitioned alike by order id."""

    customers: DataFrame
    products: DataFrame
    shipping_methods: DataFrame
    orders: DataFrame
    payments: DataFrame
    dealt: bool = False

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, location: str, pattern: str = "{name}") -> Tables:
    """Read the five tables from parquet under ``location``.

    ``pattern`` names each table's path inside ``location``. Columns are
    selected by their declared names, so extra columns in the files are ignored
    and the scan reads only what a report needs.
    """
    frames = {}
    for name in TABLE_NAMES:
        path = os.path.join(location, pattern.format(name=name))
        df = spark.read.parquet(path)
        frames[name] = df.select(*[f.name for f in SCHEMAS[name].fields])
    return Tables(**frames)


def load_marts(spark: SparkSession, data_dir: str) -> Tables:
    """The stored tables as delivered in a data folder (``mart_<name>.parquet``)."""
    return load_tables(spark, data_dir, "mart_{name}.parquet")


def mart_names(data_dir: str) -> dict[str, str]:
    """What SQL calls each stored table of a data folder."""
    return {name: f"parquet.`{os.path.join(data_dir, f'mart_{name}.parquet')}`" for name in TABLE_NAMES}


def read_export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export rows as delivered in a data folder (``export_rows.parquet``)."""
    return spark.read.parquet(os.path.join(data_dir, "export_rows.parquet"))
