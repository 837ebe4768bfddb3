"""Approximate monthly figures for histories too large for exact answers.

``percentile_approx`` keeps a bounded summary per month instead of every
value, and ``approx_count_distinct`` a HyperLogLog++ sketch instead of every
key, so a month holding a third of all rows costs no more memory than any
other month and both aggregate partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions import measures as M
from lapak.model import DEFAULT, Config, Tables

QUANTILES = (0.25, 0.5, 0.75, 0.9)
# Rank error of percentile_approx is 1 / accuracy of the month's row count.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_order_value_quantiles(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per month of completed orders: row count and approximate payment quartiles and p90."""
    pairs = (t.orders.where(M.is_completed(cfg) & F.col("order_timestamp").isNotNull())
             .select("order_id", "order_timestamp")
             .join(t.payments.select("order_id", "total_payment").where(F.col("total_payment").isNotNull()),
                   "order_id"))
    agg = pairs.groupBy(F.date_format("order_timestamp", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("completed_rows"),
        F.percentile_approx("total_payment", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "year_month", "completed_rows",
        *[F.col("_q")[i].cast(M.dec(15, 2)).alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
    ).transform(M.sort_bounded, "year_month")


def approx_monthly_customers(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per month of order time: exact order rows and sketched distinct buyers and orders."""
    agg = (t.orders.where(F.col("order_timestamp").isNotNull())
           .groupBy(F.date_format("order_timestamp", "yyyy-MM").alias("year_month"))
           .agg(F.count(F.lit(1)).alias("order_rows"),
                F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("_customers"),
                F.approx_count_distinct("order_id", DISTINCT_RSD).alias("_orders")))
    return agg.select(
        "year_month", "order_rows",
        F.least(F.col("_customers"), F.col("order_rows")).alias("approx_customers"),
        F.least(F.col("_orders"), F.col("order_rows")).alias("approx_orders"),
    ).transform(M.sort_bounded, "year_month")
