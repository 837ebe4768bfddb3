"""Dashboard views: headline, monthly, shipping, payment, category and province.

All inner-join orders to payments, so a second payment or a repeated order
row counts again; ``total_orders`` is always a distinct count of order ids.
Money is rounded to whole rupiah at the end, from unrounded sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions import measures as M
from lapak.functions.ranking import rank_desc
from lapak.model import DEFAULT, Config, Tables
from lapak.operators import joins


def dashboard_executive(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """One headline row over every order-payment-product row, of any status."""
    rows = joins.with_products(
        joins.orders_with_payments(
            t, ["customer_id", "product_id", "status", "total_qty", "order_timestamp"],
            ["total_payment", "discount_amount"]),
        t, [])
    done, cancelled = M.is_completed(cfg), M.is_cancelled(cfg)
    agg = rows.agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum(M.flag(done)).cast("bigint").alias("completed_orders"),
        F.sum(M.flag(cancelled)).cast("bigint").alias("cancelled_orders"),
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("customer_id").alias("total_customers"),
        F.countDistinct("product_id").alias("total_products"),
        M.sum_else_zero(done, "total_payment").alias("_revenue"),
        M.sum_where(done, "total_payment").alias("_paid"),
        M.count_values_where(done, "total_payment").alias("_paid_n"),
        M.sum_else_zero(done, "total_qty").cast("bigint").alias("total_items_sold"),
        M.sum_else_zero(done, "discount_amount").alias("_discounts"),
        F.min("order_timestamp").alias("_first"),
        F.max("order_timestamp").alias("_last"),
    )
    return agg.select(
        "total_orders", "completed_orders", "cancelled_orders",
        M.count_pct(F.col("cancelled_orders"), F.col("_rows")).alias("cancellation_rate_pct"),
        "total_customers", "total_products",
        M.rounded(F.col("_revenue"), 0).alias("total_revenue"),
        M.rounded(M.mean(F.col("_paid"), F.col("_paid_n")), 0).alias("avg_order_value"),
        "total_items_sold",
        M.rounded(F.col("_discounts"), 0).alias("total_discounts"),
        F.to_date("_first").alias("first_order_date"),
        F.to_date("_last").alias("last_order_date"),
    )


def monthly_figures(rows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Figures of each ``order_month``, from groups of month and customer, so that a customer counts once without a distinct count."""
    done, cancelled = M.is_completed(cfg), M.is_cancelled(cfg)
    parts = rows.withColumn("_first", joins.first_of_order("order_month")).groupBy("order_month", "customer_id").agg(
        F.sum("_first").alias("_orders"), F.sum(M.flag(done)).alias("_done"), F.sum(M.flag(cancelled)).alias("_cancelled"),
        M.sum_else_zero(done, "total_payment").alias("_revenue"), M.sum_where(done, "total_payment").alias("_paid"),
        M.count_values_where(done, "total_payment").alias("_paid_n"), M.sum_else_zero(done, "total_qty").alias("_items"))
    return parts.groupBy("order_month").agg(
        F.sum("_orders").alias("total_orders"), F.sum("_done").alias("completed_orders"), F.sum("_cancelled").alias("cancelled_orders"),
        F.sum("_revenue").alias("_revenue"), F.sum("_paid").alias("_paid"), F.sum("_paid_n").alias("_paid_n"),
        F.sum("_items").cast("bigint").alias("total_items_sold"), F.count("customer_id").alias("unique_customers"),
        F.count(F.when(F.col("_done") > 0, F.col("customer_id"))).alias("paying_customers"))


def revenue_monthly(t: Tables, cfg: Config = DEFAULT, exact: bool = False) -> DataFrame:
    """Per calendar month of order time: orders, completions, revenue, items, customers.

    With ``exact`` a last column ``exact_revenue`` holds the unrounded revenue.
    """
    rows = joins.orders_with_payments(
        t, ["customer_id", "status", "total_qty", "order_timestamp"], ["total_payment"]
    ).where(F.col("order_timestamp").isNotNull())
    agg = monthly_figures(rows.withColumn("order_month", M.month_start()), cfg)
    return agg.select(
        "order_month",
        M.year_month(F.col("order_month")).alias("year_month"),
        F.year("order_month").alias("order_year"),
        F.month("order_month").alias("order_month_num"),
        "total_orders", "completed_orders", "cancelled_orders",
        M.rounded(F.col("_revenue"), 0).alias("total_revenue"),
        M.rounded(M.mean(F.col("_paid"), F.col("_paid_n")), 0).alias("avg_order_value"),
        "total_items_sold", "unique_customers", "paying_customers",
        *([F.col("_revenue").cast("decimal(25,2)").alias("exact_revenue")] if exact else []),
    ).transform(M.sort_bounded, "order_month")


def _group_measures(cfg: Config) -> list:
    """Figures of a group of rows whose ``_first`` marks one row of each order."""
    done, cancelled = M.is_completed(cfg), M.is_cancelled(cfg)
    return [
        F.sum("_first").alias("total_orders"),
        F.sum(M.flag(done)).cast("bigint").alias("completed_orders"),
        F.sum(M.flag(cancelled)).cast("bigint").alias("cancelled_orders"),
        F.count(F.lit(1)).alias("_rows"),
        M.sum_else_zero(done, "total_payment").alias("_revenue"),
        M.sum_where(done, "total_payment").alias("_paid"),
        M.count_values_where(done, "total_payment").alias("_paid_n"),
    ]


def shipping_summary(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per raw (courier, service type): orders, cancellation, revenue, fees, order share.

    No customer join, so orders of unknown customers count. A NULL courier or
    service is shown as 'Unknown' after grouping.
    """
    rows = joins.with_shipping(
        joins.orders_with_payments(t, ["shipping_id", "status"], ["total_payment", "shipping_paid_by_buyer"]),
        t, ["courier_name", "service_type"])
    done = M.is_completed(cfg)
    agg = rows.withColumn("_first", joins.first_of_order("courier_name", "service_type")).groupBy("courier_name", "service_type").agg(
        *_group_measures(cfg),
        M.sum_where(done, "shipping_paid_by_buyer").alias("_fee"),
        M.count_values_where(done, "shipping_paid_by_buyer").alias("_fee_n"),
    )
    everything = Window.partitionBy()
    return agg.select(
        M.unknown_if_null("courier_name").alias("courier"),
        M.unknown_if_null("service_type").alias("service_type"),
        "total_orders", "completed_orders", "cancelled_orders",
        M.count_pct(F.col("cancelled_orders"), F.col("_rows")).alias("cancellation_rate_pct"),
        M.rounded(F.col("_revenue"), 0).alias("total_revenue"),
        M.rounded(M.mean(F.col("_paid"), F.col("_paid_n")), 0).alias("avg_order_value"),
        M.rounded(M.mean(F.col("_fee"), F.col("_fee_n")), 0).alias("avg_shipping_cost"),
        M.count_pct(F.col("_rows"), F.sum("_rows").over(everything)).alias("order_share_pct"),
    ).transform(M.sort_bounded, F.col("total_orders").desc(), *M.label_sort("courier"), *M.label_sort("service_type"))


def payment_category_contains(method: str = "payment_method") -> F.Column:
    """'COD' when the method mentions COD in any case, else 'Digital' (NULL included)."""
    return F.when(F.coalesce(F.col(method).ilike("%cod%"), F.lit(False)), F.lit("COD")).otherwise(F.lit("Digital"))


def payment_summary(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per payment method text: COD or digital by substring, orders, revenue, order share."""
    rows = joins.orders_with_payments(t, ["status"], ["payment_method", "total_payment", "discount_amount"])
    done = M.is_completed(cfg)
    agg = rows.withColumn("_first", joins.first_of_order("payment_method")).groupBy("payment_method").agg(
        *_group_measures(cfg),
        M.sum_else_zero(done, "discount_amount").alias("_discounts"),
    )
    everything = Window.partitionBy()
    return agg.select(
        "payment_method",
        payment_category_contains().alias("payment_category"),
        "total_orders", "completed_orders", "cancelled_orders",
        M.count_pct(F.col("cancelled_orders"), F.col("_rows")).alias("cancellation_rate_pct"),
        M.rounded(F.col("_revenue"), 0).alias("total_revenue"),
        M.rounded(M.mean(F.col("_paid"), F.col("_paid_n")), 0).alias("avg_order_value"),
        M.rounded(F.col("_discounts"), 0).alias("total_discounts"),
        M.count_pct(F.col("_rows"), F.sum("_rows").over(everything)).alias("order_share_pct"),
        F.col("_revenue"), F.col("_rows"),
    ).transform(M.sort_bounded, F.col("_revenue").desc(), F.col("payment_method").asc_nulls_last()) \
        .drop("_revenue", "_rows")


def payment_summary_with_raw(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Payment summary plus its unrounded revenue and joined-row count, for headline shares."""
    rows = joins.orders_with_payments(t, ["status"], ["payment_method", "total_payment"])
    done = M.is_completed(cfg)
    return rows.groupBy("payment_method").agg(
        M.sum_else_zero(done, "total_payment").alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("payment_category", payment_category_contains())


def category_summary(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per category name: orders, completions, revenue, order value, items, buyers, rank."""
    rows = joins.with_products(
        joins.orders_with_payments(t, ["product_id", "customer_id", "status", "total_qty"], ["total_payment"]),
        t, ["category_name"])
    done = M.is_completed(cfg)
    agg = rows.groupBy("category_name").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum(M.flag(done)).cast("bigint").alias("completed_orders"),
        M.sum_else_zero(done, "total_payment").alias("_revenue"),
        M.sum_where(done, "total_payment").alias("_paid"),
        M.count_values_where(done, "total_payment").alias("_paid_n"),
        M.sum_else_zero(done, "total_qty").cast("bigint").alias("total_items_sold"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )
    return agg.select(
        "category_name", "total_orders", "completed_orders",
        M.rounded(F.col("_revenue"), 0).alias("total_revenue"),
        M.rounded(M.mean(F.col("_paid"), F.col("_paid_n")), 0).alias("avg_order_value"),
        "total_items_sold",
        "unique_customers",
        rank_desc("_revenue").alias("revenue_rank"),
    ).transform(M.sort_bounded, F.col("revenue_rank"), F.col("category_name"))


def province_revenue(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per province: the unrounded measures of :func:`province_summary`."""
    rows = joins.with_customers(
        joins.orders_with_payments(t, ["customer_id", "status"], ["total_payment"]),
        t, ["province"])
    done = M.is_completed(cfg)
    return rows.withColumn("_first", joins.first_of_order("province")).groupBy("province").agg(
        *_group_measures(cfg),
        F.countDistinct("customer_id").alias("unique_customers"),
    ).withColumn("revenue_rank", rank_desc("_revenue"))


def province_summary(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per buyer province: orders, revenue, buyers, revenue rank and national revenue share."""
    agg = province_revenue(t, cfg)
    everything = Window.partitionBy()
    return agg.select(
        "province", "total_orders", "completed_orders", "cancelled_orders",
        M.rounded(F.col("_revenue"), 0).alias("total_revenue"),
        M.rounded(M.mean(F.col("_paid"), F.col("_paid_n")), 0).alias("avg_order_value"),
        "unique_customers", "revenue_rank",
        M.money_pct(F.col("_revenue"), F.sum("_revenue").over(everything)).alias("revenue_share_pct"),
    ).transform(M.sort_bounded, "revenue_rank", "province")
