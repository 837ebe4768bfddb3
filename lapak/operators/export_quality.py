"""Quality of each monthly export file, watched before and after a load.

Per source file: rows, rows the load accepts, rejections by reason, exact
repeats of an earlier row, accepted rows repeating an earlier accepted order
id, and late rows (an order month earlier than the file's month). Repeats are
numbered with :func:`lapak.functions.ranking.occurrence_number`, so a row
copied many times does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions import measures as M
from lapak.functions.ranking import occurrence_number
from lapak.operators import ingest
from lapak.session import materialize


def export_file_quality(export_rows: DataFrame) -> DataFrame:
    """One row per source file of the export with its load figures."""
    # A digest stands for the whole row, so that rows are compared without moving their text.
    marked = export_rows.withColumn("_raw", F.md5(ingest.tuple_text(ingest.EXPORT_COLUMNS[1:])))
    clean = materialize(ingest.clean_export_rows(marked, keep=("_raw",)).select(
        "row_no", "order_id", "source_file", "method_name", "order_timestamp", "_raw"))
    rows = occurrence_number(clean, "_raw", "row_no", "_copy").withColumn("_accepted", ingest.is_accepted())
    first_ids = occurrence_number(rows.where(F.col("_accepted")).select("row_no", "order_id"),
                                  "order_id", "row_no", "_id_copy")
    rows = rows.join(first_ids.select("row_no", "_id_copy"), "row_no", "left")
    file_month = F.regexp_extract(F.col("source_file"), r"(\d{4}-\d{2})", 1)
    late = F.col("_accepted") & (file_month != "") & (F.date_format("order_timestamp", "yyyy-MM") < file_month)
    agg = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_accepted")).alias("accepted_rows"),
        F.count_if(F.col("method_name") == "").alias("missing_shipping_option"),
        F.count_if((F.col("method_name") != "") & F.col("order_timestamp").isNull()).alias("bad_timestamp"),
        F.count_if(F.col("_copy") > 1).alias("duplicate_rows"),
        F.count_if(F.col("_id_copy") > 1).alias("repeated_order_ids"),
        F.count_if(late).alias("late_rows"),
    )
    return agg.transform(M.sort_bounded, F.col("source_file").asc_nulls_last())
