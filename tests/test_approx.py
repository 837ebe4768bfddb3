"""Approximate monthly figures stay within their allowed error of the exact answers."""

import math
import os
from decimal import Decimal

import oracle
from lapak.model import load_marts
from lapak.operators import approx


def test_monthly_customers_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.year_month: r for r in approx.approx_monthly_customers(load_marts(spark, data_dir)).collect()}
    con = oracle.duck_connection(data_dir)
    exact = con.execute("""
        SELECT strftime(order_timestamp, '%Y-%m'), count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM mart_orders WHERE order_timestamp IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for month, rows, customers, orders in exact:
        row = got[month]
        assert row.order_rows == rows
        assert abs(row.approx_customers - customers) <= 0.05 * customers
        assert abs(row.approx_orders - orders) <= 0.05 * orders
        assert row.approx_customers <= rows and row.approx_orders <= rows


def test_monthly_quantiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.year_month: r for r in approx.approx_order_value_quantiles(load_marts(spark, data_dir)).collect()}
    con = oracle.duck_connection(data_dir)
    values = {}
    for month, pay in con.execute("""
            SELECT strftime(o.order_timestamp, '%Y-%m'), p.total_payment
            FROM mart_orders o JOIN mart_payments p ON o.order_id = p.order_id
            WHERE o.status = 'Selesai' AND o.order_timestamp IS NOT NULL AND p.total_payment IS NOT NULL""").fetchall():
        values.setdefault(month, []).append(Decimal(pay))
    assert set(got) == set(values)
    for month, pays in values.items():
        pays.sort()
        n = len(pays)
        row = got[month]
        assert row.completed_rows == n
        picks = [row.p25, row.p50, row.p75, row.p90]
        assert picks == sorted(picks)
        for q, pick in zip((0.25, 0.5, 0.75, 0.9), picks):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(pays) if v == pick]
            assert positions, f"{month} p{int(q * 100)} is not one of the month's values"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9
