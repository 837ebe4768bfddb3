"""Every report, view and job as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the stored tables as ``mart_<table>.parquet``
and the raw export as ``export_rows.parquet``. Each function reads what it
needs from there and returns the result as a DataFrame; jobs that write files
put them in a fresh folder under the session's checkpoint folder and return
a manifest of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapak.model import load_marts, mart_names, read_export_table
from lapak.plans import publish
from lapak.session import fresh_dir, materialize
from lapak.operators import (affinity, approx, cube, export_quality, ingest, leakage,
                              retention, views)


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dashboard of orders, completions, revenue, items and customers."""
    return views.revenue_monthly(load_marts(spark, data_dir))


def dashboard_executive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headline row of orders, revenue, customers and date span."""
    return views.dashboard_executive(load_marts(spark, data_dir))


def shipping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier and service type: orders, cancellations, revenue, fees and share."""
    return views.shipping_summary(load_marts(spark, data_dir))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment method: COD or digital, orders, revenue, discounts and share."""
    return views.payment_summary(load_marts(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category name: orders, revenue, order value, items, buyers and rank."""
    return views.category_summary(load_marts(spark, data_dir))


def province_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer province: orders, revenue, buyers, rank and national share."""
    return views.province_summary(load_marts(spark, data_dir))


def _report(operator):
    """Wrap a ``Tables -> DataFrame`` operator as a ``(spark, data_dir)`` job."""

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return operator(load_marts(spark, data_dir))

    run.__name__ = operator.__name__
    run.__doc__ = operator.__doc__
    return run
approx_order_value_quantiles = _report(approx.approx_order_value_quantiles)
approx_monthly_customers = _report(approx.approx_monthly_customers)
customer_cohorts = _report(retention.customer_cohorts)
rfm_segment_migration = _report(retention.rfm_segment_migration)
revenue_leakage = _report(leakage.revenue_leakage)
category_affinity = _report(affinity.category_affinity)
sales_cube = _report(cube.sales_cube)


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.with_keys(ingest.clean_export_rows(read_export_table(spark, data_dir)))


def _payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's payments; the export is read and cleaned once for orders and payments."""
    keyed = materialize(_keyed(spark, data_dir).select("row_no", "method_name", "order_timestamp", *ingest.PAYMENT_TUPLE))
    return ingest.build_payments(keyed, keyed.where(ingest.is_accepted()))


def clean_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export field typed: stripped text, lenient numbers and times, load defaults."""
    return ingest.clean_export_rows(read_export_table(spark, data_dir))


def export_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, product and shipping keys of each export row."""
    return ingest.export_row_keys(read_export_table(spark, data_dir))


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension of the export: one per city and province pair."""
    return ingest.build_customers(_keyed(spark, data_dir))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension of the export: one per category string."""
    return ingest.build_products(_keyed(spark, data_dir))


def build_shipping_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping dimension of the export: distinct options split into courier and service."""
    return ingest.build_shipping_methods(_keyed(spark, data_dir))


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted export rows as order rows with keys and month."""
    return ingest.build_orders(_keyed(spark, data_dir))


def rejected_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows the load drops, with the reason."""
    return ingest.rejected_export_rows(ingest.clean_export_rows(read_export_table(spark, data_dir)))


def build_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One payment per export row of an accepted order id, with a deterministic key."""
    return _payment_rows(spark, data_dir).select(*ingest.PAYMENT_COLUMNS)


def new_orders_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders whose id the stored orders lack; first row of the batch wins."""
    return ingest.new_orders(ingest.build_orders(_keyed(spark, data_dir)), load_marts(spark, data_dir).orders)


def new_payments_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export payments beyond the copies of their values already stored."""
    return ingest.new_payments(_payment_rows(spark, data_dir), load_marts(spark, data_dir).payments)


def register_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven dashboard views for SQL; return their row counts."""
    return publish.register_dashboard_views(spark, mart_names(data_dir))


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten report and view exports as CSV under the checkpoint folder."""
    with publish.Results(load_marts(spark, data_dir)) as results:
        return publish.export_report_csv(spark, results, fresh_dir(spark, "exports"))


def export_views_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three views as fully quoted comma and pipe files under the checkpoint folder."""
    with publish.Results(load_marts(spark, data_dir)) as results:
        return publish.export_views_quoted(spark, results, fresh_dir(spark, "bi"))


def publish_dashboard_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four numbered dashboard tabs under the checkpoint folder."""
    with publish.Results(load_marts(spark, data_dir)) as results:
        return publish.publish_dashboard_bundle(spark, results, fresh_dir(spark, "bundle"))


def export_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows, accepted rows, rejections, repeats and late rows."""
    return export_quality.export_file_quality(read_export_table(spark, data_dir))
