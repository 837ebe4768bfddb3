"""Exports round-trip, the quoted BI format, the bundle's number format and the export audit."""

import datetime as dt
import glob
import os
import uuid
from decimal import Decimal
from pyspark.sql import types as T
from lapak.plans import publish
from lapak.session import checkpoint_root
from lapak.sinks import files
from test_ingest import export


def _dir(spark, label):
    return os.path.join(checkpoint_root(spark), "tests", f"{label}-{uuid.uuid4().hex[:8]}")


def _lines(path):
    local = path.replace("file:", "")
    if os.path.isfile(local):
        with open(local, encoding="utf-8") as handle:
            return handle.read()
    text = ""
    for part in sorted(glob.glob(os.path.join(local, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            text += handle.read()
    return text


SCHEMA = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("n", T.IntegerType()),
    T.StructField("amount", T.DecimalType(25, 2)), T.StructField("day", T.DateType()),
    T.StructField("ratio", T.DoubleType()),
])
ROWS = [
    ("plain", 1, Decimal("10.50"), dt.date(2025, 1, 1), 0.5),
    ('with, comma and "quote"', 2, Decimal("-3.00"), None, None),
    ("two\nlines", None, None, dt.date(2025, 2, 1), 1.25),
    ("", 4, Decimal("0.00"), dt.date(2025, 3, 1), 2.0),
    (None, 5, Decimal("7.10"), dt.date(2025, 4, 1), 3.0),
]


def test_a_second_refresh_changes_no_file(spark):
    folder = _dir(spark, "refresh")
    store_dir, reports, bundle = (os.path.join(folder, name) for name in ("store", "exports", "dashboard"))
    rows = export(spark, [{"order_id": "2507A"}, {"order_id": "2507B", "status_pesanan": "Batal"}])
    first = publish.refresh_reports(spark, rows, store_dir, reports, bundle).collect()
    paths = glob.glob(os.path.join(folder.replace("file:", ""), "*", "current", "*.csv"))
    assert len(first) == len(paths) == 14 and all(os.path.isfile(path) for path in paths)
    times = {path: os.stat(path).st_mtime_ns for path in paths}
    assert publish.refresh_reports(spark, rows, store_dir, reports, bundle).collect() == first
    assert {path: os.stat(path).st_mtime_ns for path in paths} == times
