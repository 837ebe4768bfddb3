"""Corrections to a loaded store: take a file back, merge split locations, win back rejected rows.

Taking a file back and merging write a new store and leave the old one as it is,
so a failed run changes nothing. Winning rows back is one more load.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.functions import text as X
from lapak.model import TABLE_NAMES, Tables
from lapak.operators import ingest
from lapak.plans.ingest_job import count_rows, load_clean_rows
from lapak.session import materialize
from lapak.sources import store

REJECTED = "still_rejected"


def withdraw_export_file(spark: SparkSession, before_load: Tables, export_rows: DataFrame, store_dir: str, source_file: str,
                         out_dir: str) -> DataFrame:
    """Write to ``out_dir`` the store as if one file of a loaded export had never come.

    ``before_load`` are the tables that ``export_rows`` were loaded into, and
    ``store_dir`` holds the result of that load. Which order or customer only the
    file brought can't be told from the stored rows, as other files may carry them
    too; so the export is loaded again without the file. Returns each table's rows
    before and after.
    """
    clean = ingest.clean_export_rows(export_rows)
    store.copy_tables(before_load, out_dir)
    report = load_clean_rows(spark, clean.where(~F.col("source_file").eqNullSafe(F.lit(source_file))), out_dir)
    before, after = count_rows(store.read_store(spark, store_dir)), {r.table_name: r.rows_after for r in report.collect()}
    rows = [(name, before[name], before[name] - after[name], after[name]) for name in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def _plain(name: str) -> Column:
    """A place name in lower case, with single spaces."""
    return F.lower(X.strip(F.regexp_replace(name, f"[{X.WHITE_SPACE}]+", " "))).alias(name)


def merge_customer_locations(stored: Tables, out_dir: str) -> DataFrame:
    """Write to ``out_dir`` the tables with one customer for each location.

    Customers are one location if city and province differ in case or white space
    only. The smallest customer_id is kept and takes over the orders of the others.
    Returns a row for each customer of such a location, with the orders it had.
    """
    places = stored.customers.select("customer_id", _plain("city"), _plain("province")).distinct()
    groups = places.groupBy("city", "province").agg(F.min("customer_id").alias("kept_customer_id"), F.count(F.lit(1)).alias("location_customers"))
    merged = materialize(places.join(groups.where("location_customers > 1"), ["city", "province"]).select(
        "customer_id", "kept_customer_id", "location_customers"))
    moved = merged.where("customer_id <> kept_customer_id").select("customer_id", "kept_customer_id")
    orders = stored.orders.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id"))
    store.copy_tables(replace(stored, orders=orders, customers=stored.customers.join(moved, "customer_id", "left_anti")), out_dir)
    counts = stored.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_rows"))
    return merged.join(counts, "customer_id", "left").withColumn("order_rows", F.coalesce("order_rows", F.lit(0)))


def _date_parts(value: Column, pattern: str, order: str, century: str = "") -> Column:
    """A time from the digits that ``pattern`` finds in ``value``; ``order`` names its groups by first letter."""
    found = {letter: F.regexp_extract(value, pattern, i) for i, letter in enumerate(order, 1)}
    clock = F.concat(found["H"], F.lit(":"), found["M"]) if "H" in found else F.lit("00:00")
    joined = F.concat(F.lit(century), found["y"], F.lit("-"), found["m"], F.lit("-"), found["d"], F.lit(" "), clock, F.lit(":00"))
    return F.when(value.rlike(pattern), joined.try_cast("timestamp_ntz"))


def recover_rejected_rows(spark: SparkSession, export_rows: DataFrame, store_dir: str, out_dir: str) -> DataFrame:
    """Complete the export rows that a load dropped from what else they say, and load those that are complete.

    A blank shipping option becomes 'Unknown'. A missing order time is read from
    the export's text as day/month/year, or else is the day that the order id
    begins with. Rows still without a time go to ``out_dir/still_rejected`` with
    the reason. Returns one row for each dropped row, with the source of its time
    and whether it brought the store a new order.
    """
    raw = export_rows.withColumn("_time", X.strip(F.col("waktu_pesanan_dibuat")))
    dropped = ingest.clean_export_rows(raw, keep=("_time",)).where(~ingest.is_accepted())
    day_first = _date_parts(F.col("_time"), r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$", "dmyHM")
    by_id = _date_parts(F.col("order_id"), r"^([0-9]{2})([0-9]{2})([0-9]{2})", "ymd", "20")
    source = F.when(F.col("order_timestamp").isNotNull(), "export").when(day_first.isNotNull(), "day_first").when(by_id.isNotNull(), "order_id")
    rows = materialize(dropped.withColumns({
        "time_source": source, "order_timestamp": F.coalesce("order_timestamp", day_first, by_id),
        "method_name": F.when(F.col("method_name") == "", "Unknown").otherwise(F.col("method_name"))}))
    rows.where("time_source is null").select("row_no", "order_id", F.lit("bad_timestamp").alias("reason")) \
        .write.mode("errorifexists").parquet(os.path.join(out_dir, REJECTED))

    complete = rows.where("time_source is not null")
    known = store.related(store.read_store(spark, store_dir), store_dir, complete.select("order_id")).orders.select("order_id").distinct()
    new = complete.join(known, "order_id", "left_anti").groupBy("order_id").agg(F.min("row_no").alias("row_no"))
    new = materialize(new.select("row_no", F.lit(True).alias("order_added")))
    load_clean_rows(spark, complete.drop("_time", "time_source"), store_dir)
    return rows.join(new, "row_no", "left").select(
        "row_no", "order_id", "method_name", "order_timestamp", "time_source", F.coalesce("order_added", F.lit(False)).alias("order_added"))
