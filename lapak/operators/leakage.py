"""Revenue that leaks away through cancelled orders and returned items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions import measures as M
from lapak.model import DEFAULT, Config, Tables
from lapak.operators import joins
from lapak.operators.payments import COD, payment_category
from lapak.session import materialize


def revenue_leakage(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Value of cancelled orders by reason and of orders with returned items, COD against digital.

    A returned order counts with its whole payment, even if only some items
    came back. Shares are of all payments of the payment category.
    """
    rows = joins.orders_with_payments(
        t, ["status", "cancellation_reason", "total_qty", "total_returned_qty"], ["payment_method", "total_payment"])
    returned = M.is_completed(cfg) & (F.col("total_returned_qty") > 0)
    leak = F.when(M.is_cancelled(cfg), F.lit("cancelled")).when(returned, F.lit("returned"))
    is_cod = payment_category("contains") == COD
    # Orders without a leak only add to the category's total, so their ids are dropped at once.
    per_order = rows.withColumn("leak", leak).groupBy(
        F.when(is_cod, F.lit("COD")).otherwise(F.lit("Digital")).alias("payment_category"), "leak",
        F.when(F.col("leak") == "cancelled", F.col("cancellation_reason")).alias("reason"),
        F.when(F.col("leak").isNotNull(), F.col("order_id")).alias("order_id"),
    ).agg(F.sum(F.when(F.col("leak") == "cancelled", F.col("total_qty")).otherwise(F.col("total_returned_qty"))).alias("_items"),
          F.sum("total_payment").alias("_value"))
    groups = materialize(per_order.groupBy("payment_category", "leak", "reason").agg(
        F.count("order_id").alias("orders"), F.sum("_items").alias("items"), F.sum("_value").alias("_value")))
    # Two rows: one a payment category.
    totals = groups.groupBy("payment_category").agg(F.sum("_value").alias("_all"))
    value = F.coalesce(F.col("_value"), F.lit(0)).cast(M.dec(25, 2))
    return groups.where(F.col("leak").isNotNull()).join(F.broadcast(totals), "payment_category").select(
        "payment_category", "leak", "reason", "orders", "items", value.alias("value"),
        M.money_pct(value, F.col("_all")).alias("value_pct"),
    ).orderBy("payment_category", "leak", F.col("value").desc(), "reason")
