"""Load the monthly export files themselves as they land in a folder.

Structured Streaming finds new files and remembers which ones are done; each
file is then read whole, by its own header, and loaded as one batch. Before the
load, a log entry says what the file brings and its rejected rows are kept with
their reason. Entries appear under their final name only when complete, so a
file whose load was interrupted keeps the entry of its first attempt: by the
second, the store may already hold its orders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.functions import measures as M
from lapak.operators import ingest, joins
from lapak.plans.ingest_job import ingest_export
from lapak.session import materialize
from lapak.sinks import files
from lapak.sources import store
from lapak.sources.export_csv import read_export

LOG = "log"
REJECTED = "rejected"


def file_summary(clean: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Per source file: rows, accepted and rejected rows, and order ids new to the store."""
    known = joins.known_ids(stored_orders, clean).withColumn("_known", F.lit(True))
    rows = clean.select("source_file", "order_id", ingest.is_accepted().alias("_accepted")).join(known, "order_id", "left")
    accepted = F.col("_accepted")
    name = F.when(F.col("source_file") != "", F.col("source_file"))
    return rows.groupBy(name.alias("source_file")).agg(
        F.count(F.lit(1)).alias("data_rows"), F.count_if(accepted).alias("accepted_rows"),
        F.count_if(~accepted).alias("rejected_rows"),
        F.countDistinct(F.when(accepted & F.col("_known").isNull(), F.col("order_id"))).alias("new_orders"))


def load_file(spark: SparkSession, path: str, store_dir: str, work_dir: str, label: str) -> None:
    """Load one export file into the store and log it under ``label``."""
    clean = materialize(ingest.clean_export_rows(read_export(spark, path)))
    stored = store.related(store.read_store(spark, store_dir), store_dir, clean.select("order_id"))
    summary = file_summary(clean, stored.orders)
    files.write_once(summary, os.path.join(work_dir, LOG), label)
    files.write_once(ingest.rejected_export_rows(clean), os.path.join(work_dir, REJECTED), label)
    ingest_export(spark, clean, store_dir, True)


def start_file_stream(spark: SparkSession, source_dir: str, store_dir: str, work_dir: str, available_now: bool = True):
    """Start loading the files of a folder, oldest first and one a batch; returns the running query."""
    def handle(batch: DataFrame, epoch: int) -> None:
        # One file a batch, so this brings one path to the driver.
        for (path,) in batch.select("path").collect():
            load_file(spark, path, store_dir, work_dir, f"batch={epoch:09d}")

    # Only the paths are asked for, so the files' content is not read here.
    found = (spark.readStream.format("binaryFile").option("maxFilesPerTrigger", 1)
             .schema("path string, modificationTime timestamp, length long, content binary").load(source_dir))
    writer = found.select("path").writeStream.option("checkpointLocation", os.path.join(work_dir, "checkpoint")).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def file_log(spark: SparkSession, work_dir: str) -> DataFrame:
    """What every file brought when it first landed."""
    entries = spark.read.parquet(os.path.join(work_dir, LOG))
    first = entries.groupBy("source_file").agg(
        F.min_by(F.struct("data_rows", "accepted_rows", "rejected_rows", "new_orders"), "batch").alias("_first"))
    return first.select("source_file", "_first.*").transform(M.sort_bounded, F.col("source_file").asc_nulls_last())
