"""The store's layout pays off: joins without a shuffle, loads that read few partitions, figures restated by month."""

import datetime as dt
import os
import re
import uuid

import pytest
from lapak.operators import joins
from lapak.session import checkpoint_root


def _dir(spark, label):
    return os.path.join(checkpoint_root(spark), "tests", f"{label}-{uuid.uuid4().hex[:8]}")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_known_ids_are_those_of_the_given_rows(spark):
    orders = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "order_id string")
    rows = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "order_id string")
    assert [r.order_id for r in joins.known_ids(orders, rows).collect()] == ["a"]
