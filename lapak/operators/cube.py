"""The sales cube: orders, revenue and exact customer counts for any mix of four dimensions."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions import measures as M
from lapak.functions.grains import at_each_grain, numbered
from lapak.model import DEFAULT, Config, Tables
from lapak.operators import joins
from lapak.operators.views import payment_category_contains

DIMENSIONS = ("order_month", "province", "courier", "payment_category")
MIXES = [[name for name, on in zip(DIMENSIONS, chosen) if on] for chosen in product((True, False), repeat=len(DIMENSIONS))]


def sales_cube(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Orders, completions, cancellations, revenue and customers for all 16 mixes of month, province, courier and payment class.

    ``level`` names the chosen dimensions; the others are NULL. A missing value is a group of its own.
    """
    rows = joins.orders_with_payments(t, ["customer_id", "shipping_id", "status", "order_timestamp"], ["payment_method", "total_payment"])
    rows = joins.with_shipping(joins.with_customers(rows, t, ["province"]), t, ["courier_name"])
    rows = rows.join(numbered(t.customers.select("customer_id")), "customer_id")
    done = M.is_completed(cfg)
    facts = rows.select(
        "order_id", "_number", M.month_start().alias("order_month"), "province", F.col("courier_name").alias("courier"),
        payment_category_contains().alias("payment_category"), M.flag(done).alias("completed"), M.flag(M.is_cancelled(cfg)).alias("cancelled"),
        F.when(done, F.col("total_payment")).alias("revenue"))
    total = at_each_grain(facts, DIMENSIONS, MIXES, {"completed": "sum", "cancelled": "sum", "revenue": "sum"}, {"customers": F.lit(True)})
    names = F.array(*[F.lit("+".join(mix) or "total") for mix in MIXES])
    return total.select(
        F.get(names, F.col("_grain")).alias("level"), *DIMENSIONS, F.col("orders").alias("total_orders"),
        F.col("completed").cast("bigint").alias("completed_orders"), F.col("cancelled").cast("bigint").alias("cancelled_orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("total_revenue"), F.col("customers").alias("unique_customers"))
