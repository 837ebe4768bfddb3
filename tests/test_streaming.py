"""The streamed load equals one batch load, across batch boundaries and a restart."""

import os
import uuid

import pytest
from lapak.session import checkpoint_root
from lapak.streaming import ingest_stream


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_a_batch_is_read_once_for_its_order_ids(spark):
    root = os.path.join(checkpoint_root(spark), "tests", f"ids-{uuid.uuid4().hex[:8]}")
    rows = spark.createDataFrame([(1, "2501A", 0), (2, "2501B", 0), (3, "2501A", 1), (4, "2501A", 1), (5, "2501B", 2)], "row_no long, order_id string, batch long")
    rows.write.partitionBy("batch").parquet(root)
    ids, found = ingest_stream.rows_of_batch_orders(spark, root, rows.drop("batch").schema, 1)
    # Later steps take the ids as they are stored, without reading or joining the arrived rows again.
    assert ids.inputFiles() == [] and "Join" not in ids._jdf.queryExecution().executedPlan().toString()
    assert [r.order_id for r in ids.collect()] == ["2501A"]
    assert sorted(r.row_no for r in found.collect()) == [1, 3, 4]
