"""Load export rows continuously with Structured Streaming.

Export rows dropped into a folder are read as a stream with a declared schema;
``foreachBatch`` loads each micro-batch into the store with the rules of the batch
load, and restates the monthly figures of the months it touched. Progress lives in
the query's checkpoint folder.

The result equals one batch load of all rows, whatever the batch boundaries. Keys
that the store lacks are all a batch adds, and rows arrive in ``row_no`` order, so
the lowest ``row_no`` still wins. A payment's number counts equal payments of its
order over the whole export. The cleaned rows are therefore kept in a plain table
with a partition for each batch, and a batch is loaded together with all earlier
rows of its orders.

Replays are harmless: a batch's partition appears once, complete, and the store
only gains rows that it lacks.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapak.model import DEFAULT, TABLE_NAMES, Config
from lapak.operators import ingest
from lapak.plans import monthly
from lapak.plans.ingest_job import add_clean_rows, count_rows
from lapak.session import materialize
from lapak.sinks import files
from lapak.sources import store

EXPORT_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in ingest.EXPORT_COLUMNS[1:]])

ARRIVED = "arrived"


def rows_of_batch_orders(spark: SparkSession, arrived_dir: str, schema: T.StructType, epoch: int) -> tuple[DataFrame, DataFrame]:
    """The order ids of batch ``epoch``, and all rows up to that batch that have one of them."""
    rows = spark.read.schema(T.StructType([*schema, T.StructField("batch", T.LongType())])).parquet(arrived_dir)
    ids = materialize(rows.where(F.col("batch") == epoch).select("order_id").distinct())
    # Order ids start with the month, so the files' statistics rule out most earlier batches.
    prefixes = [r[0] for r in ids.select(F.substring("order_id", 1, store.PREFIX)).distinct().collect()]
    alike = reduce(lambda a, b: a | b, [F.col("order_id").startswith(p) for p in prefixes], F.lit(False))
    return ids, rows.where((F.col("batch") <= epoch) & alike).join(ids, "order_id", "left_semi").select(*schema.names)


def ingest_batch(spark: SparkSession, export_rows: DataFrame, epoch: int, store_dir: str, work_dir: str) -> DataFrame:
    """Load one micro-batch into the store, with the earlier rows of its orders; return its order ids."""
    clean = ingest.clean_export_rows(export_rows)
    arrived = os.path.join(work_dir, ARRIVED)
    files.write_once(clean, arrived, f"batch={epoch}")
    ids, rows = rows_of_batch_orders(spark, arrived, clean.schema, epoch)
    add_clean_rows(store.read_store(spark, store_dir), rows, store_dir)
    return ids


def read_export_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Export files of a folder as a stream, with the declared all-text schema."""
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_ingest_stream(spark: SparkSession, source_dir: str, store_dir: str, work_dir: str,
                        files_per_batch: int | None = 1, monthly_dir: str | None = None,
                        available_now: bool = True, cfg: Config = DEFAULT):
    """Start the continuous load; returns the running query.

    ``work_dir`` holds the query checkpoint and the rows that arrived. With
    ``monthly_dir`` the monthly figures there are restated after every batch.
    """
    if monthly_dir:
        monthly.ensure_months(spark, store_dir, monthly_dir, cfg)

    def handle(batch: DataFrame, epoch: int) -> None:
        ids = ingest_batch(spark, batch, epoch, store_dir, work_dir)
        if monthly_dir:
            monthly.restate(spark, store_dir, monthly_dir, ids, epoch + 1, cfg)

    writer = read_export_stream(spark, source_dir, files_per_batch).writeStream \
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint")).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_totals(spark: SparkSession, store_dir: str, baseline: dict[str, int]) -> DataFrame:
    """Rows added over the stream (against a baseline count) and rows now stored."""
    now = count_rows(store.read_store(spark, store_dir))
    rows = [(name, now[name] - baseline[name], now[name]) for name in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint, rows_after bigint")
