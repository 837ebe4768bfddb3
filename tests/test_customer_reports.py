"""Cohorts, segment moves, leakage, affinity and exact quantiles, against figures worked out by hand on made-up rows."""

import datetime as dt
from decimal import Decimal

from lapak.operators import affinity, leakage, retention
from tables import make_tables, order, payment

JAN, FEB, APR = (dt.datetime(2025, m, 5, 10) for m in (1, 2, 4))
PLACES = [("c1", "Buyer", "Kota A", "Prov A", None), ("c2", "Buyer", "Kota B", "Prov B", None)]


def test_cohorts_and_segment_moves(spark):
    t = make_tables(
        spark, customers=PLACES,
        orders=[order("a", ts=JAN), order("b", ts=APR), order("c", ts=JAN, customer_id="c2"), order("d", "Batal", ts=FEB),
                order("e", ts=None)],
        payments=[payment("1", "a", 10), payment("2", "b", None), payment("3", "c", 5), payment("4", "d", 9), payment("5", "e", 9)])
    rows = [tuple(r) for r in retention.customer_cohorts(t).collect()]
    first, later = dt.date(2025, 1, 1), dt.date(2025, 4, 1)
    assert rows == [(first, first, 0, 2, 2, Decimal("100.00"), Decimal("15.00")),
                    (first, later, 3, 2, 1, Decimal("50.00"), Decimal("0.00"))]
    moves = retention.rfm_segment_migration(t).collect()
    # February has no completed order, so April follows January.
    assert {r.as_of for r in moves} == {dt.date(2025, 1, 31), dt.date(2025, 4, 30)}
    assert sum(r.customers for r in moves if r.from_segment is None) == 2
    assert sum(r.monetary for r in moves if r.from_segment is not None) == 15


def test_leakage_shares_cover_all_payments_of_the_category(spark):
    returned = ("r", "c1", "p1", "s1", 3, 100, 2, "Selesai", None, JAN, "2025-01", None)
    cancelled = [(i, "c1", "p1", "s1", 1, 100, 0, "Batal", "Stok habis", JAN, "2025-01", None) for i in ("x", "x")]
    t = make_tables(spark, [returned, order("ok"), *cancelled],
                    [payment("1", "r", 30, "cod kurir"), payment("2", "ok", 60, "COD"), payment("3", "x", 5, "COD"),
                     payment("4", "x", 0, None)])
    assert [tuple(r) for r in leakage.revenue_leakage(t).collect()] == [
        ("COD", "cancelled", "Stok habis", 1, 2, Decimal("10.00"), Decimal("10.00")),
        ("COD", "returned", None, 1, 2, Decimal("30.00"), Decimal("30.00")),
        ("Digital", "cancelled", "Stok habis", 1, 2, Decimal("0.00"), None)]


def test_affinity_ignores_order_and_repeats(spark):
    t = make_tables(spark, [order("a", product_id="p1"), order("a", product_id="p2"), order("b", product_id="p2"),
                            order("c", product_id="p3"), order("d", product_id="p4")], [],
                    products=[("p1", "Tas, Baju", 2), ("p2", "Baju, Tas, Tas, ", 2), ("p3", "Tas", 1), ("p4", "", 1)])
    assert [tuple(r) for r in affinity.category_affinity(t).collect()] == [("Baju", "Tas", 2, 2, 3, 1.0)]
