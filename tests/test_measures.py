"""Known answers of the shared measures, on small made-up tables."""

import datetime as dt

from lapak.operators import joins, views
from tables import make_tables, order, payment


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_executive_row_on_empty_input(spark):
    t = make_tables(spark, [], [])
    rows = views.dashboard_executive(t).collect()
    assert len(rows) == 1
    assert rows[0].total_orders == 0 and rows[0].total_revenue is None and rows[0].cancellation_rate_pct is None


def test_more_payments_are_joined_by_more_tasks(spark, monkeypatch):
    t = make_tables(spark, [order(f"o{i}") for i in range(40)], [payment(f"p{i}", f"o{i}", i) for i in range(40)])
    monkeypatch.setattr(joins, "TASK_PAYMENTS", 2)
    joined = joins.orders_with_payments(t, ["status"], ["total_payment"])
    assert joined.rdd.getNumPartitions() == 20
    assert sorted(int(r.total_payment) for r in joined.collect()) == list(range(40))


def _repeated_orders(spark):
    """One order with two payments by different methods, and one stored twice with different customers."""
    orders = [order("o1"), order("o2"), order("o2", customer_id="c2")]
    return make_tables(spark, orders, [payment("p1", "o1", 10, "COD"), payment("p2", "o1", 20), payment("p3", "o2", 5)])


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_shipping_summary_counts_orders_without_a_distinct_count(spark):
    report = views.shipping_summary(_repeated_orders(spark))
    assert "distinct" not in _plan(report)
    assert [(r.total_orders, r.completed_orders) for r in report.collect()] == [(2, 4)]


def test_months_count_orders_and_customers_without_a_distinct_count(spark):
    report = views.revenue_monthly(_repeated_orders(spark))
    assert "distinct" not in _plan(report)
    assert [(r.total_orders, r.completed_orders, r.unique_customers, r.paying_customers) for r in report.collect()] == [(2, 4, 2, 2)]
