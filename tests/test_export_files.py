"""Export files as the marketplace delivers them: no row numbers, any column order. All rows are made up for the tests."""

import os
import uuid
from lapak.operators.ingest import EXPORT_HEADERS
from lapak.session import checkpoint_root
from lapak.sources.export_csv import read_export

HEADERS = [header for name, header in EXPORT_HEADERS if name != "row_no"]
ROW = {"order_id": "o1", "Kota/Kabupaten": "Kota A", "Provinsi": "Prov A", "product_categories": "Cat A",
       "num_product_categories": "1", "Opsi Pengiriman": "Hemat - Kurir X", "Waktu Pesanan Dibuat": "2025-07-01 10:00",
       "total_qty": "1", "Status Pesanan": "Selesai", "source_file": "2025-07.csv", "Metode Pembayaran": "COD",
       "Total Pembayaran": "5000"}


def _folder(spark):
    folder = os.path.join(checkpoint_root(spark), "tests", f"files-{uuid.uuid4().hex[:8]}").replace("file:", "")
    os.makedirs(os.path.join(folder, "in"))
    return folder


def _write(path, rows, headers=HEADERS):
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(";".join(headers) + "\n")
        for row in rows:
            out.write(";".join({**ROW, **row}.get(h, "") for h in headers) + "\n")


def test_files_with_their_own_headers_and_line_breaks(spark):
    folder = os.path.join(_folder(spark), "in")
    _write(os.path.join(folder, "a.csv"), [{"order_id": "a1", "Alasan Pembatalan": '"two\nlines; and ""quotes"""'}, {"order_id": "a2"}])
    _write(os.path.join(folder, "b.csv"), [{"order_id": "b1"}, {"order_id": "NULL"}, {"order_id": "b3"}], headers=HEADERS[::-1])
    open(os.path.join(folder, "empty.csv"), "w").close()
    rows = sorted(read_export(spark, folder).collect())
    assert [(r.row_no, r.order_id) for r in rows] == [(0, "a1"), (1, "a2"), (2, "b1"), (3, None), (4, "b3")]
    assert rows[0].alasan_pembatalan == 'two\nlines; and "quotes"'
    assert {r.provinsi for r in rows} == {"Prov A"}


def test_row_numbers_follow_the_lines_of_a_split_file(spark):
    path = os.path.join(_folder(spark), "in", "long.csv")
    _write(path, [{"order_id": f"o{i}"} for i in range(3000)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = read_export(spark, path, multi_line=False).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.row_no, r.order_id) for r in rows) == [(i, f"o{i}") for i in range(3000)]


def test_only_files_with_line_breaks_in_fields_are_read_whole(spark):
    folder = os.path.join(_folder(spark), "in")
    plain, broken = os.path.join(folder, "plain rows.csv"), os.path.join(folder, "broken.csv")
    headers = ["row_no", *HEADERS]
    _write(plain, [{"row_no": str(i), "order_id": '"say ""a"""'} for i in range(3000)], headers)
    _write(broken, [{"row_no": str(i), "order_id": '"two\nlines"'} for i in range(3000, 6000)], headers)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert read_export(spark, plain).rdd.getNumPartitions() > 1
        assert read_export(spark, broken).rdd.getNumPartitions() == 1
        rows = read_export(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.row_no, r.order_id) for r in rows) == [(i, 'say "a"' if i < 3000 else "two\nlines") for i in range(6000)]
