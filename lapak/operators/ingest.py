"""From the flat order export to the five stored tables.

Cleaning and key derivation are narrow (no shuffle). Keys are MD5 prefixes of
the cleaned texts, so a row's foreign keys need no lookup join. Dimensions
keep the values of the row with the lowest ``row_no`` through ``min_by``,
which aggregates partially before the shuffle, so a location or category
holding a large share of the rows does not end up whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions import text as X
from lapak.model import SCHEMAS
from lapak.operators import joins

# Export columns in order, with the header text the export files carry.
EXPORT_HEADERS = [
    ("row_no", "row_no"),
    ("order_id", "order_id"),
    ("kota_kabupaten", "Kota/Kabupaten"),
    ("provinsi", "Provinsi"),
    ("product_categories", "product_categories"),
    ("num_product_categories", "num_product_categories"),
    ("opsi_pengiriman", "Opsi Pengiriman"),
    ("waktu_pesanan_dibuat", "Waktu Pesanan Dibuat"),
    ("total_qty", "total_qty"),
    ("total_weight_gr", "total_weight_gr"),
    ("total_returned_qty", "total_returned_qty"),
    ("status_pesanan", "Status Pesanan"),
    ("alasan_pembatalan", "Alasan Pembatalan"),
    ("source_file", "source_file"),
    ("metode_pembayaran", "Metode Pembayaran"),
    ("total_diskon", "Total Diskon"),
    ("ongkos_kirim_dibayar_pembeli", "Ongkos Kirim Dibayar oleh Pembeli"),
    ("estimasi_potongan_ongkir", "Estimasi Potongan Biaya Pengiriman"),
    ("total_pembayaran", "Total Pembayaran"),
    ("perkiraan_ongkos_kirim", "Perkiraan Ongkos Kirim"),
]
EXPORT_COLUMNS = [name for name, _ in EXPORT_HEADERS]

MONEY_FIELDS = [
    ("total_diskon", "discount_amount"),
    ("ongkos_kirim_dibayar_pembeli", "shipping_paid_by_buyer"),
    ("estimasi_potongan_ongkir", "estimated_shipping_discount"),
    ("total_pembayaran", "total_payment"),
    ("perkiraan_ongkos_kirim", "estimated_shipping_cost"),
]
PAYMENT_TUPLE = ["order_id", "payment_method", "discount_amount", "shipping_paid_by_buyer",
                 "estimated_shipping_discount", "total_payment", "estimated_shipping_cost"]

CLEAN_COLUMNS = [
    "row_no", "order_id", "city", "province", "category_name", "num_categories", "method_name",
    "order_timestamp", "total_qty", "total_weight_gr", "total_returned_qty", "status",
    "cancellation_reason", "source_file", "payment_method", "discount_amount", "shipping_paid_by_buyer",
    "estimated_shipping_discount", "total_payment", "estimated_shipping_cost",
]
ORDER_COLUMNS = ["row_no"] + [f.name for f in SCHEMAS["orders"].fields]
PAYMENT_COLUMNS = ["row_no"] + [f.name for f in SCHEMAS["payments"].fields]


def clean_export_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every export field: strip text, parse numbers and order time, apply defaults.

    Columns named in ``keep`` are passed on as they are.
    """
    def text(name: str):
        return X.na_to_null(F.col(name), X.strip(F.col(name)))

    def text_or(name: str, default: str):
        return F.coalesce(text(name), F.lit(default))

    # An NA token is neither a number nor a time, so those fields need no test for one.
    return raw.select(
        F.col("row_no").cast("bigint").alias("row_no"),
        text_or("order_id", "nan").alias("order_id"),
        text_or("kota_kabupaten", "nan").alias("city"),
        text_or("provinsi", "nan").alias("province"),
        text_or("product_categories", "nan").alias("category_name"),
        X.parse_int(F.col("num_product_categories"), 1).alias("num_categories"),
        text_or("opsi_pengiriman", "").alias("method_name"),
        X.parse_order_time(F.col("waktu_pesanan_dibuat")).alias("order_timestamp"),
        X.parse_int(F.col("total_qty"), 0).alias("total_qty"),
        X.parse_int(F.col("total_weight_gr"), 0).alias("total_weight_gr"),
        X.parse_int(F.col("total_returned_qty"), 0).alias("total_returned_qty"),
        text_or("status_pesanan", "").alias("status"),
        text("alasan_pembatalan").alias("cancellation_reason"),
        text("source_file").alias("source_file"),
        text_or("metode_pembayaran", "Unknown").alias("payment_method"),
        *[X.parse_money(F.col(src)).alias(dst) for src, dst in MONEY_FIELDS],
        *keep,
    )


def with_keys(clean: DataFrame) -> DataFrame:
    """Add customer, product and shipping keys; no shipping key for a blank option."""
    return clean.withColumns({
        "customer_id": X.md5_key(F.concat(F.col("city"), F.col("province"))),
        "product_id": X.md5_key(F.col("category_name")),
        "shipping_id": F.when(F.col("method_name") == "", F.lit(None).cast("string"))
        .otherwise(X.md5_key(F.col("method_name"))),
    })


def export_row_keys(raw: DataFrame) -> DataFrame:
    return with_keys(clean_export_rows(raw)).select("row_no", "customer_id", "product_id", "shipping_id")


def placeholder_name(customer_id: F.Column) -> F.Column:
    """A stable placeholder name derived from the customer key alone."""
    return F.concat(F.lit("Pelanggan "), F.upper(F.substring(customer_id, 1, 6)))


def placeholder_phone(customer_id: F.Column) -> F.Column:
    """A stable placeholder phone number derived from the customer key alone."""
    digits = F.lpad(F.conv(F.substring(customer_id, 1, 7), 16, 10), 9, "0")
    return F.concat(F.lit("08"), F.substring(digits, 1, 2), F.lit("-"), F.substring(digits, 3, 3),
                    F.lit("-"), F.substring(digits, 6, 4))


def build_customers(keyed: DataFrame) -> DataFrame:
    """One customer per location key; city and province of the lowest row_no."""
    first = keyed.groupBy("customer_id").agg(
        F.min_by(F.struct("city", "province"), F.col("row_no")).alias("_first"))
    return first.select(
        "customer_id",
        placeholder_name(F.col("customer_id")).alias("customer_name"),
        F.col("_first.city").alias("city"),
        F.col("_first.province").alias("province"),
        placeholder_phone(F.col("customer_id")).alias("phone"),
    )


def build_products(keyed: DataFrame) -> DataFrame:
    """One product per category string; the count of its lowest row_no wins."""
    return keyed.groupBy("product_id", "category_name").agg(
        F.min_by("num_categories", F.col("row_no")).alias("num_categories"))


def build_shipping_methods(keyed: DataFrame) -> DataFrame:
    """Distinct non-blank options, split at the first hyphen into courier and service."""
    options = keyed.where(F.col("method_name") != "").select("shipping_id", "method_name").distinct()
    parts = F.split(F.col("method_name"), "-", 2)
    has_hyphen = F.col("method_name").contains("-")
    return options.select(
        "shipping_id", "method_name",
        F.when(has_hyphen, X.strip(F.get(parts, 0))).otherwise(F.col("method_name")).alias("courier_name"),
        F.when(has_hyphen, X.strip(F.get(parts, 1))).alias("service_type"),
    )


def is_accepted() -> F.Column:
    """True for cleaned rows that become orders: a shipping option and a readable time."""
    return (F.col("method_name") != "") & F.col("order_timestamp").isNotNull()


def build_orders(keyed: DataFrame) -> DataFrame:
    """Accepted rows (an option and a readable time) as order rows with keys and month."""
    return keyed.where(is_accepted()).withColumn(
        "year_month", F.date_format("order_timestamp", "yyyy-MM")).select(*ORDER_COLUMNS)


def rejected_export_rows(clean: DataFrame) -> DataFrame:
    """Rows the load does not accept, with the reason, kept as a quarantine output."""
    reason = F.when(F.col("method_name") == "", F.lit("missing_shipping_option")).otherwise(F.lit("bad_timestamp"))
    return clean.where(~is_accepted()).select("row_no", "order_id", reason.alias("reason"))


def tuple_text(columns: list[str]) -> F.Column:
    """A text that is equal for two rows exactly when the columns are (NULL equal to NULL)."""
    texts = [F.col(c).cast("string") for c in columns]
    # Each text follows its length, so no text can pass for the border between two.
    return F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def payment_id(tuple_column: F.Column, k: F.Column) -> F.Column:
    """Deterministic payment key from the payment's values and its occurrence number."""
    return F.substring(F.sha2(F.concat_ws("\u001e", tuple_column, k.cast("string")), 256), 1, 32)


def build_payments(clean: DataFrame, orders: DataFrame) -> DataFrame:
    """One payment per cleaned row whose order id was accepted, keyed by values and occurrence.

    Equal payments have one order id, so they are numbered where the order's rows were joined.
    """
    accepted_ids = orders.select("order_id").distinct()
    rows = clean.join(accepted_ids.hint("merge"), "order_id", "left_semi").withColumn("_tuple", tuple_text(PAYMENT_TUPLE))
    equal = Window.partitionBy("order_id", "_tuple").orderBy("row_no")
    numbered = rows.withColumn("_k", F.row_number().over(equal).cast("bigint"))
    return numbered.withColumn("payment_id", payment_id(F.col("_tuple"), F.col("_k"))) \
        .select(*PAYMENT_COLUMNS, "_tuple", "_k")


def new_orders(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch orders whose id the store lacks; the lowest row_no wins per id."""
    first = incoming.groupBy("order_id").agg(
        F.min_by(F.struct(*[c for c in ORDER_COLUMNS if c != "order_id"]), F.col("row_no")).alias("_r"))
    firsts = first.select("order_id", "_r.*").select(*ORDER_COLUMNS)
    return firsts.join(stored.select("order_id").distinct(), "order_id", "left_anti").select(*ORDER_COLUMNS)


def new_payments(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch payments beyond the copies of their value tuple already stored.

    A tuple seen j times in the batch and m times in the store yields its
    batch rows numbered m + 1 .. j, those of highest row_no.
    """
    copies = joins.deal_by_order(stored.select(*PAYMENT_TUPLE)).select("order_id", tuple_text(PAYMENT_TUPLE).alias("_tuple")).groupBy("order_id", "_tuple").agg(
        F.count(F.lit(1)).alias("_m"))
    # Counted beside the batch's rows: a join by the whole tuple would shuffle them again.
    both = incoming.withColumn("_m", F.lit(None).cast("bigint")).unionByName(copies, allowMissingColumns=True)
    known = F.max("_m").over(Window.partitionBy("order_id", "_tuple"))
    return both.withColumn("_known", known).where(F.col("_k") > F.coalesce("_known", F.lit(0))).select(*PAYMENT_COLUMNS)


def new_dimension(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Dimension rows whose key the store lacks."""
    return incoming.join(stored.select(key).distinct(), key, "left_anti")
