"""Cleaning, keys, dimensions and loading, on made-up export rows."""

import datetime as dt
import hashlib
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from lapak.operators import ingest
from lapak.session import checkpoint_root

COLUMNS = ingest.EXPORT_COLUMNS


def export(spark, rows):
    """Export rows from dicts; missing fields are NULL. Every value is made up for the tests."""
    base = {
        "order_id": "240101AAAA0001", "kota_kabupaten": "Kota A", "provinsi": "Prov A",
        "product_categories": "Cat A", "num_product_categories": "1", "opsi_pengiriman": "Hemat - Kurir X",
        "waktu_pesanan_dibuat": "2025-07-01 10:00:00", "total_qty": "1", "total_weight_gr": "100",
        "total_returned_qty": "0", "status_pesanan": "Selesai", "alasan_pembatalan": None,
        "source_file": "pesanan_2025-07.csv", "metode_pembayaran": "Transfer Bank", "total_diskon": "0",
        "ongkos_kirim_dibayar_pembeli": "1000", "estimasi_potongan_ongkir": "0", "total_pembayaran": "5000",
        "perkiraan_ongkos_kirim": "1000",
    }
    data = []
    for i, row in enumerate(rows):
        full = dict(base, **row)
        data.append(tuple([i] + [full[c] for c in COLUMNS[1:]]))
    schema = "row_no bigint, " + ", ".join(f"{c} string" for c in COLUMNS[1:])
    return spark.createDataFrame(data, schema)


def clean_rows(spark, rows):
    return {r.row_no: r for r in ingest.clean_export_rows(export(spark, rows)).collect()}


def test_strip_and_na_tokens(spark):
    got = clean_rows(spark, [
        {"kota_kabupaten": "\t Kota B ", "order_id": "NA", "status_pesanan": None},
        {"kota_kabupaten": " NA ", "metode_pembayaran": "   ", "alasan_pembatalan": "  "},
        {"metode_pembayaran": None, "alasan_pembatalan": "", "source_file": " x.csv "},
    ])
    assert got[0].city == "Kota B" and got[0].order_id == "nan" and got[0].status == ""
    assert got[1].city == "NA" and got[1].payment_method == "" and got[1].cancellation_reason == ""
    assert got[2].payment_method == "Unknown" and got[2].cancellation_reason is None and got[2].source_file == "x.csv"


def test_lenient_numbers(spark):
    got = clean_rows(spark, [
        {"total_qty": "2.9", "total_pembayaran": "1,5", "num_product_categories": "x"},
        {"total_qty": "x", "total_pembayaran": "-", "total_weight_gr": "-3.7"},
        {"total_qty": None, "total_pembayaran": "12.345", "total_diskon": "0.005"},
    ])
    assert (got[0].total_qty, got[0].total_payment, got[0].num_categories) == (2, Decimal("0.00"), 1)
    assert (got[1].total_qty, got[1].total_payment, got[1].total_weight_gr) == (0, Decimal("0.00"), -3)
    assert (got[2].total_qty, got[2].total_payment, got[2].discount_amount) == (0, Decimal("12.35"), Decimal("0.01"))


def test_order_time_layouts(spark):
    texts = ["2025-07-01 10:11:12", "2025-07-01 10:11", "2025-07-01T10:11:12", "2025-07-01T10:11",
             "01/07/2025 10:11", "2025-02-30 10:00:00", "belum tercatat", " 2025-07-01 10:11:12 "]
    got = clean_rows(spark, [{"waktu_pesanan_dibuat": t} for t in texts])
    stamps = [got[i].order_timestamp for i in range(len(texts))]
    assert stamps[:4] == [dt.datetime(2025, 7, 1, 10, 11, 12), dt.datetime(2025, 7, 1, 10, 11),
                          dt.datetime(2025, 7, 1, 10, 11, 12), dt.datetime(2025, 7, 1, 10, 11)]
    assert stamps[4:7] == [None, None, None]
    assert stamps[7] == dt.datetime(2025, 7, 1, 10, 11, 12)


def test_keys_and_location_collision(spark):
    keyed = ingest.with_keys(ingest.clean_export_rows(export(spark, [
        {"kota_kabupaten": "AB", "provinsi": "C"}, {"kota_kabupaten": "A", "provinsi": "BC"},
        {"opsi_pengiriman": "   "}]))).collect()
    md5 = lambda s: hashlib.md5(s.encode("utf-8")).hexdigest()[:20]
    assert keyed[0].customer_id == keyed[1].customer_id == md5("ABC")
    assert keyed[0].product_id == md5("Cat A")
    assert keyed[2].shipping_id is None


def test_shipping_option_split(spark):
    options = ["A-B", "A - B-C", "A", "A-", "-B", ""]
    keyed = ingest.with_keys(ingest.clean_export_rows(export(spark, [{"opsi_pengiriman": o} for o in options])))
    got = {r.method_name: (r.courier_name, r.service_type) for r in ingest.build_shipping_methods(keyed).collect()}
    assert got == {"A-B": ("A", "B"), "A - B-C": ("A", "B-C"), "A": ("A", None), "A-": ("A", ""), "-B": ("", "B")}


def test_first_seen_wins_and_rejections(spark):
    keyed = ingest.with_keys(ingest.clean_export_rows(export(spark, [
        {"product_categories": "Cat Z", "num_product_categories": None, "kota_kabupaten": "KOTA A"},
        {"product_categories": "Cat Z", "num_product_categories": "3"},
        {"order_id": "X1", "opsi_pengiriman": None},
        {"order_id": "X1", "waktu_pesanan_dibuat": "junk", "total_pembayaran": "777"},
        {"order_id": "X1"},
    ])))
    products = {r.category_name: r.num_categories for r in ingest.build_products(keyed).collect()}
    assert products["Cat Z"] == 1
    cities = {r.city for r in ingest.build_customers(keyed).collect()}
    assert {"KOTA A", "Kota A"} <= cities
    rejected = {r.row_no: r.reason for r in ingest.rejected_export_rows(keyed).collect()}
    assert rejected == {2: "missing_shipping_option", 3: "bad_timestamp"}
    orders = ingest.build_orders(keyed)
    payments = ingest.build_payments(keyed, orders).collect()
    # The rejected rows share an accepted order id, so they still yield payments.
    assert sorted(r.row_no for r in payments if r.order_id == "X1") == [2, 3, 4]
    assert len({r.payment_id for r in payments}) == len(payments)


def test_identical_payments_get_distinct_keys(spark):
    keyed = ingest.with_keys(ingest.clean_export_rows(export(spark, [{}, {}, {"total_pembayaran": "9"}])))
    rows = ingest.build_payments(keyed, ingest.build_orders(keyed)).orderBy("row_no").collect()
    assert [r._k for r in rows] == [1, 2, 1]
    assert rows[0].payment_id != rows[1].payment_id


def _store(spark):
    root = checkpoint_root(spark)
    return os.path.join(root, "tests", f"store-{uuid.uuid4().hex[:8]}")


def test_parsing_at_the_edges(spark):
    from lapak.functions import text

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09 02:30:00", "0.00499999999999", "0.99999999999")], "t string, m string, n string")
        row = df.select(text.parse_order_time(F.col("t")).cast("string").alias("t"), text.parse_money(F.col("m")).cast("string").alias("m"),
                        text.parse_int(F.col("n"), 7).alias("n")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2025-03-09 02:30:00", "0.00", 0)


def test_texts_with_separators_stay_apart(spark):
    from lapak.operators.ingest import tuple_text

    df = spark.createDataFrame([("a\x1fb", "c"), ("a", "b\x1fc"), ("1:a", None), (None, "1:a")], "x string, y string")
    assert df.select(tuple_text(["x", "y"])).distinct().count() == 4


def test_payments_of_a_dealt_batch_are_not_shuffled_again(spark):
    from lapak.model import SCHEMAS
    from lapak.operators import joins

    rows = export(spark, [{"order_id": "D1"}, {"order_id": "D1"}, {"order_id": "D1"}, {"order_id": "D2"}, {"order_id": "D3", "opsi_pengiriman": ""}])
    keyed = ingest.with_keys(joins.deal_by_order(ingest.clean_export_rows(rows))).persist()
    payments = ingest.build_payments(keyed, ingest.build_orders(keyed))
    first = payments.where("row_no = 0").select(*[f.name for f in SCHEMAS["payments"].fields])
    new = ingest.new_payments(payments, spark.createDataFrame(first.collect(), first.schema))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "ENSURE_REQUIREMENTS" not in plan
    assert sorted(r.row_no for r in new.collect()) == [1, 2, 3]
    keyed.unpersist()
