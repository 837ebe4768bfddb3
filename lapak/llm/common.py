"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.session import fresh_dir

#: The characters that separate words, in every operator that counts words.
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps, and retries after a lost executor, start from the stored rows.
    Spark holds thousands of rows of a file in memory at once, so tables whose rows
    take megabytes should set ``rows_per_file`` (0: no limit).
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, path: str | None = None) -> bytes:
    """Content of a tokenizer file: ``path``, or ``name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def int32_lists(values: np.ndarray, lengths) -> pa.Array:
    """An Arrow list column whose rows are consecutive slices of ``values``."""
    offsets = np.concatenate(([0], np.cumsum(np.asarray(lengths, dtype=np.int64)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=pa.int32()))


class Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def crc_bucket(doc_id, buckets: int):
    """``crc32`` of the id written as text, modulo ``buckets``; a missing id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets
