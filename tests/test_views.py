"""The SQL views hold the rows of their reports, in every session."""

import datetime as dt
import os
import re
import uuid

import pytest

from lapak.model import load_marts
from lapak.operators import joins
from lapak.plans import publish, queries


def test_no_view_or_report_broadcasts_orders_or_payments(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    queries.register_dashboard_views(spark, data_dir)
    for name in publish.DASHBOARD_VIEWS:
        plan = spark.table(name)._jdf.queryExecution().sparkPlan().toString()
        assert re.findall(r"(\w+Join) \[order_id", plan) == ["SortMergeJoin"], name
    joined = joins.orders_with_payments(load_marts(spark, data_dir), ["status"], ["total_payment"])
    assert "SortMergeJoin" in joined._jdf.queryExecution().sparkPlan().toString()
