"""The joined row sets the reports start from.

Orders and payments are both fact tables, so their join shuffles on
``order_id`` and merges. Neither is ever broadcast: by the size of its compressed
files, a table of millions of orders can pass for a small one. The dimensions
are joined by key and left to Spark's size check: a dimension under the
broadcast threshold is broadcast, a larger one is shuffled, and adaptive
execution splits skewed partitions (one customer may hold a tenth of all
orders). Every side is projected to the columns a report needs before the
join, so the parquet scans read only those columns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from lapak.model import Tables

#: Payments that one task joins and groups, whatever the tables' size.
TASK_PAYMENTS = 125_000


def deal_by_order(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows with all rows of an order id in one partition, by default of as many as a shuffle makes.

    The number is fixed: adaptive execution would choose another one for each table, and their join would shuffle again.
    """
    return rows.repartition(partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "order_id")


def known_ids(orders: DataFrame, rows: DataFrame) -> DataFrame:
    """The distinct order ids of ``rows`` that ``orders`` has.

    Orders may be far more than rows, so they are cut down before their ids are made distinct.
    """
    return orders.select("order_id").join(rows.select("order_id"), "order_id", "left_semi").distinct()


def keep_dealt(t: Tables) -> Tables:
    """The tables with orders and payments dealt by order id and kept on the executors' disks.

    Many reports can then join them without a shuffle. Call ``unpersist`` on both when the reports are done.
    """
    # A multiple of the cores, so that no few tasks run last.
    cores = t.payments.sparkSession.sparkContext.defaultParallelism
    partitions = cores * max(1, -(-t.payments.count() // (TASK_PAYMENTS * cores)))
    orders, payments = (deal_by_order(rows, partitions).persist(StorageLevel.DISK_ONLY) for rows in (t.orders, t.payments))
    for rows in (orders, payments):
        # Stored now: until then Spark does not know how they are partitioned.
        rows.count()
    return replace(t, orders=orders, payments=payments, dealt=True)


def orders_with_payments(t: Tables, order_cols: list[str], payment_cols: list[str]) -> DataFrame:
    """Every (order row, payment row) pair with the same order id.

    More payments are dealt to more tasks. Adaptive execution would merge compressed shuffle partitions to about
    one for each core, however many rows they hold.
    """
    orders = t.orders.select("order_id", *[c for c in order_cols if c != "order_id"])
    payments = t.payments.select("order_id", *[c for c in payment_cols if c != "order_id"])
    tasks = 0 if t.dealt else t.payments.count() // TASK_PAYMENTS
    if tasks > payments.sparkSession.sparkContext.defaultParallelism:
        orders, payments = deal_by_order(orders, tasks), deal_by_order(payments, tasks)
    return orders.join(payments.hint("merge"), "order_id", "inner")


def first_of_order(*keys: str) -> Column:
    """1 for one row of each order in a group by ``keys``, else 0; the sum counts the group's distinct orders.

    All rows of an order come out of the join in one task, so they are numbered there. A distinct
    count at several grains would shuffle every row once for each of them.
    """
    return (F.row_number().over(Window.partitionBy("order_id", *keys).orderBy("order_id")) == 1).cast("int")


def with_customers(rows: DataFrame, t: Tables, customer_cols: list[str]) -> DataFrame:
    """Inner join to the customer dimension: rows with an unknown customer drop out."""
    customers = t.customers.select("customer_id", *[c for c in customer_cols if c != "customer_id"])
    return rows.join(customers, "customer_id", "inner")


def with_products(rows: DataFrame, t: Tables, product_cols: list[str]) -> DataFrame:
    """Inner join to the product dimension."""
    products = t.products.select("product_id", *[c for c in product_cols if c != "product_id"])
    return rows.join(products, "product_id", "inner")


def with_shipping(rows: DataFrame, t: Tables, shipping_cols: list[str]) -> DataFrame:
    """Left join to the shipping dimension: an unknown option keeps its row with NULLs."""
    shipping = t.shipping_methods.select("shipping_id", *[c for c in shipping_cols if c != "shipping_id"])
    return rows.join(shipping, "shipping_id", "left")
