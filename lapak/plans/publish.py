"""Publishing reports: SQL views, CSV exports, BI files and the dashboard bundle.

Each job computes its reports over the stored tables, writes them with the
executors, and returns a manifest DataFrame. Row counts in a manifest are
taken from the written files, so a manifest always describes what is on disk.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapak.functions import measures as M
from lapak.model import DEFAULT, Config, Tables
from lapak.operators import categories, joins, payments, quality, revenue, rfm, shipping, views
from lapak.session import materialize
from lapak.sinks import csv, files

Report = Callable[[Tables, Config], DataFrame]

# SQL view -> the query whose rows it holds.
DASHBOARD_VIEWS = {
    "vw_dashboard_executive": "dashboard_executive",
    "vw_revenue_monthly": "revenue_monthly",
    "vw_rfm_summary": "rfm_summary",
    "vw_shipping_summary": "shipping_summary",
    "vw_payment_summary": "payment_summary",
    "vw_category_summary": "category_summary",
    "vw_province_summary": "province_summary",
}

# Export file -> (source name, operator).
REPORT_EXPORTS: dict[str, tuple[str, Report]] = {
    "dashboard_executive.csv": ("dashboard_executive", views.dashboard_executive),
    "dashboard_revenue_monthly.csv": ("revenue_monthly", views.revenue_monthly),
    "dashboard_rfm_summary.csv": ("rfm_summary", rfm.rfm_summary),
    "dashboard_shipping_summary.csv": ("shipping_summary", views.shipping_summary),
    "category_analysis.csv": ("category_analysis", categories.category_analysis),
    "data_quality_report.csv": ("data_quality_report", quality.data_quality_report),
    "revenue_trend.csv": ("revenue_trend", revenue.revenue_trend),
    "rfm_segmentation.csv": ("rfm_segmentation", rfm.rfm_segmentation),
    "shipping_performance.csv": ("shipping_performance", shipping.shipping_performance),
    "payment_analysis.csv": ("payment_analysis", payments.payment_analysis),
}

QUOTED_VIEWS: dict[str, Report] = {
    "dashboard_executive": views.dashboard_executive,
    "rfm_summary": rfm.rfm_summary,
    "revenue_monthly": views.revenue_monthly,
}

BUNDLE: dict[str, tuple[str, Report]] = {
    "01_revenue_monthly.csv": ("revenue_monthly", views.revenue_monthly),
    "02_rfm_summary.csv": ("rfm_summary", rfm.rfm_summary),
    "03_shipping_summary.csv": ("shipping_summary", views.shipping_summary),
    "04_category_analysis.csv": ("category_analysis", categories.category_analysis),
}

MANIFEST = T.StructType([T.StructField("file_name", T.StringType()),
                         T.StructField("data_rows", T.LongType()),
                         T.StructField("columns", T.IntegerType())])


def store_dashboard_views(spark: SparkSession, tables: dict[str, str]) -> None:
    """Store the seven dashboard views in the catalog, for all sessions.

    ``tables`` tells what SQL calls each stored table (see ``lapak.sources.store.sql_names``).
    The views replace earlier ones and read the tables whenever they are queried.
    """
    text = resources.files("lapak.plans").joinpath("dashboard_views.sql").read_text()
    for statement in text.format(**tables, segment=rfm.segment_sql()).split(";\n"):
        spark.sql(statement)


def view_count(spark: SparkSession, name: str) -> DataFrame:
    """The row count of a stored view."""
    return spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")


def register_dashboard_views(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """:func:`store_dashboard_views`; return each view's row count."""
    store_dashboard_views(spark, tables)
    return reduce(DataFrame.unionByName, [view_count(spark, name) for name in DASHBOARD_VIEWS])


def csv_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per file in a folder: data rows (lines minus the header), header, bytes."""
    lines = (spark.read.text(os.path.join(folder, "*"))
             .select("value", F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_size").alias("size"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("seq")))
    return lines.groupBy("file_name").agg(
        (F.count(F.lit(1)) - 1).alias("data_rows"),
        F.min_by("value", F.struct("block", "seq")).alias("header"),
        F.first("size").cast("bigint").alias("bytes"))


class Results:
    """Reports over one state of the tables, each computed once however many files it goes to.

    Used in a ``with`` statement, orders and payments are shuffled once for all reports, and kept until its end.
    """

    def __init__(self, t: Tables, cfg: Config = DEFAULT):
        self.tables, self.cfg, self.done = t, cfg, {}

    def __enter__(self) -> Results:
        self.tables = joins.keep_dealt(self.tables)
        return self

    def __exit__(self, *error) -> None:
        self.tables.orders.unpersist()
        self.tables.payments.unpersist()

    def get(self, name: str, report: Report) -> DataFrame:
        if name not in self.done:
            self.done[name] = materialize(report(self.tables, self.cfg))
        return self.done[name]


def export_report_csv(spark: SparkSession, results: Results, out_dir: str) -> DataFrame:
    """Publish the ten report and view exports under ``out_dir``; return each file's rows and columns."""
    staging = files.staging_dir(out_dir)
    for file_name, (source, report) in REPORT_EXPORTS.items():
        csv.write_csv(results.get(source, report), os.path.join(staging, file_name))
    return _manifest(spark, files.publish(spark, staging, out_dir))


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    """File name, data rows and header field count of every file in a written folder."""
    return csv_profile(spark, folder).select(
        "file_name", "data_rows", F.size(F.split("header", ",")).cast("int").alias("columns")
    ).transform(M.sort_bounded, "file_name")


def export_views_quoted(spark: SparkSession, results: Results, out_dir: str) -> DataFrame:
    """Write three views as fully quoted comma (NAME_clean.csv) and pipe (NAME.txt) files."""
    staging = files.staging_dir(out_dir)
    written = []
    for name, view in QUOTED_VIEWS.items():
        df = results.get(name, view)
        for file_name, sep in ((f"{name}_clean.csv", ","), (f"{name}.txt", "|")):
            csv.write_quoted(df, os.path.join(staging, file_name), sep)
            written.append((file_name, sep, len(df.columns)))
    version = files.publish(spark, staging, out_dir)
    profile = csv_profile(spark, version).select("file_name", "data_rows")
    meta = spark.createDataFrame(written, "file_name string, delimiter string, columns int")
    return meta.join(profile, "file_name").select("file_name", "delimiter", "data_rows", "columns") \
        .transform(M.sort_bounded, "file_name")


def publish_dashboard_bundle(spark: SparkSession, results: Results, out_dir: str) -> DataFrame:
    """Publish the four numbered dashboard tabs under ``out_dir``; return each file's rows and columns."""
    staging = files.staging_dir(out_dir)
    for file_name, (source, report) in BUNDLE.items():
        csv.write_csv(csv.fixed_two_places(results.get(source, report)), os.path.join(staging, file_name))
    return _manifest(spark, files.publish(spark, staging, out_dir))


def refresh_reports(spark: SparkSession, export_rows: DataFrame, store_dir: str, exports_dir: str,
                    bundle_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Monthly refresh: load the export, then publish every export and the dashboard bundle anew.

    Reports are computed over the store as it is after the load. A set of files is
    replaced as a whole, and left as it is if nothing in it changed.
    """
    from lapak.plans.ingest_job import ingest_export
    from lapak.sources.store import read_store

    ingest_export(spark, export_rows, store_dir)
    with Results(read_store(spark, store_dir), cfg) as results:
        written = export_report_csv(spark, results, exports_dir).unionByName(publish_dashboard_bundle(spark, results, bundle_dir))
    sources = [(name, source) for name, (source, _) in [*REPORT_EXPORTS.items(), *BUNDLE.items()]]
    return spark.createDataFrame(sources, "file_name string, source string").join(written, "file_name").select(
        "file_name", "source", "data_rows").transform(M.sort_bounded, "file_name")
