"""Small hand-built store tables for edge-case tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lapak.model import SCHEMAS, Tables


def nullable(schema):
    from pyspark.sql import types as T
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def order(order_id, status="Selesai", customer_id="c1", product_id="p1", shipping_id="s1", qty=1,
          ts=dt.datetime(2024, 1, 5, 10, 0, 0), weight=100):
    ym = ts.strftime("%Y-%m") if ts else "2024-01"
    return (order_id, customer_id, product_id, shipping_id, qty, weight, 0, status, None, ts, ym, None)


def payment(payment_id, order_id, total, method="Transfer Bank", discount="0", fee="0"):
    money = lambda v: None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))
    return (payment_id, order_id, method, money(discount), money(fee), money(0), money(total), money(0))


def make_tables(spark, orders, payments, customers=None, products=None, shipping=None) -> Tables:
    customers = customers if customers is not None else [("c1", "Buyer", "Kota A", "Prov A", None)]
    products = products if products is not None else [("p1", "Cat A", 1)]
    shipping = shipping if shipping is not None else [("s1", "Hemat - Kurir", "Hemat", "Kurir")]
    frames = {
        "customers": customers, "products": products, "shipping_methods": shipping,
        "orders": orders, "payments": payments,
    }
    return Tables(**{name: spark.createDataFrame(rows, nullable(SCHEMAS[name])) for name, rows in frames.items()})
