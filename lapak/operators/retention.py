"""Customer retention: monthly cohorts, and moves between RFM segments.

Both start from the completed orders of known customers, summed per customer
and month. Later steps work on those sums, so a customer with very many orders
weighs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions import measures as M
from lapak.functions.ranking import exact_ntiles
from lapak.model import DEFAULT, Config, Tables
from lapak.operators import joins, rfm
from lapak.session import materialize

CUSTOMER = ["customer_id", "city", "province"]


def _completed_rows(t: Tables, cfg: Config) -> DataFrame:
    rows = joins.orders_with_payments(t, ["customer_id", "status", "order_timestamp"], ["total_payment"])
    dated = rows.where(M.is_completed(cfg) & F.col("order_timestamp").isNotNull())
    return joins.with_customers(dated, t, ["city", "province"]).withColumn("order_month", M.month_start())


def customer_cohorts(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per month of first purchase and month of buying: customers who came back, and what they spent."""
    months = _completed_rows(t, cfg).groupBy("customer_id", "order_month").agg(F.sum("total_payment").alias("_paid"))
    # A customer has one row a month here.
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohorts = months.withColumn("cohort_month", first).groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_paid").alias("_paid"))
    # Every customer buys in the first month, so its row counts the whole cohort.
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", size).select(
        "cohort_month", "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since_first"),
        "cohort_customers", "active_customers",
        M.count_pct(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct"),
        F.coalesce(F.col("_paid"), F.lit(0)).cast(M.dec(25, 2)).alias("revenue"),
    ).transform(M.sort_bounded, "cohort_month", "order_month")


def month_end_measures(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """RFM measures of every customer at the end of every month that has completed orders.

    A customer appears from the month of the first completed order on. An order
    id counts towards the frequency once, in its earliest month.
    """
    orders = _completed_rows(t, cfg).groupBy(*CUSTOMER, "order_id", "order_month").agg(
        F.max("order_timestamp").alias("_last"), F.sum("total_payment").alias("_paid"))
    earliest = F.min("order_month").over(Window.partitionBy(*CUSTOMER, "order_id"))
    active = materialize(orders.withColumn("_new", M.flag(F.col("order_month") == earliest))
                         .groupBy(*CUSTOMER, "order_month")
                         .agg(F.max("_last").alias("_last"), F.sum("_paid").alias("_paid"), F.sum("_new").alias("_new")))
    by_month = Window.partitionBy(*CUSTOMER).orderBy("order_month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = active.select(
        *CUSTOMER, "order_month", F.lead("order_month").over(by_month).alias("_until"),
        F.max("_last").over(so_far).alias("_last"),
        F.sum("_new").over(so_far).alias("frequency"),
        F.sum("_paid").over(so_far).cast(M.dec(25, 2)).alias("monetary"))
    # One row holding one date a calendar month.
    calendar = active.agg(F.collect_set("order_month").alias("_months"))
    valid = F.filter("_months", lambda m: (m >= F.col("order_month")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    return (totals.crossJoin(F.broadcast(calendar))
            .withColumn("as_of", F.explode(valid)).withColumn("as_of", F.last_day("as_of"))
            .select("as_of", *CUSTOMER, F.datediff("as_of", F.to_date("_last")).alias("recency_days"),
                    "frequency", "monetary"))


def rfm_segment_migration(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per month end: customers by segment then and at the month end before; NULL for new customers."""
    scored = exact_ntiles(materialize(month_end_measures(t, cfg)), rfm.SCORES, "customer_id", within=["as_of"])
    before = Window.partitionBy(*CUSTOMER).orderBy("as_of")
    moves = rfm.segment(scored).withColumn("from_segment", F.lag("segment").over(before))
    return moves.groupBy("as_of", "from_segment", F.col("segment").alias("to_segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("monetary"), F.lit(0)).cast(M.dec(25, 2)).alias("monetary"),
    ).transform(M.sort_bounded, "as_of", "from_segment", "to_segment")
