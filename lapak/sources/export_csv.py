"""The raw order export: ';'-separated UTF-8 files with a header row.

Columns are picked by header name, and every file is read by its own header, so
files may order their columns differently. Every field is read as text with an
explicit schema (no inference); empty fields and spreadsheet NA tokens become
NULL. Quoted fields may hold line breaks, for which a file must be read by one
task. A first pass over the lines finds the files that have any; the others are
split. ``multi_line=False`` saves that pass.

The marketplace's own files carry no row number. Rows are then numbered from 0
in the order of file path and line.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapak.functions.text import na_to_null
from lapak.operators.ingest import EXPORT_HEADERS
from lapak.session import materialize
from lapak.sinks import files


def header_fields(line: str, sep: str = ";") -> tuple[str, ...]:
    """Column names in the first line of an export file."""
    return tuple(field.strip('"') for field in line.lstrip("\ufeff").rstrip("\r\n").split(sep))


def _pick(headers: tuple[str, ...]) -> list[F.Column]:
    """The export columns by header text or column name; ``row_no`` only if the file has it."""
    picked = []
    for name, header in EXPORT_HEADERS:
        source = next((h for h in (header, name) if h in headers), None)
        if source is None and name != "row_no":
            raise ValueError(f"export files lack the column {header!r}")
        if name == "row_no":
            picked.append((F.col("row_no") if source else F.lit(None)).cast("bigint").alias(name))
        else:
            picked.append(na_to_null(F.col(f"`{source}`")).alias(name))
    return picked


def _numbered(rows: DataFrame) -> DataFrame:
    """Fill ``row_no`` in the order of the files' lines.

    A scan hands out increasing ids inside each piece of a file. The pieces are
    counted, and their running total turns the ids into one gapless sequence.
    """
    rows = materialize(rows)
    # One row a piece of a file, so this window stays small.
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows")) \
        .select("_file", "_start", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return rows.join(pieces, ["_file", "_start"]).withColumn("row_no", F.col("_before") + F.col("_id") - F.col("_first"))


def _whole_files(spark: SparkSession, paths: list[str]) -> set[str]:
    """The files with a line break inside a field, which can't be split.

    A field that goes on in the next line leaves an odd number of quotes in its first line. Lines of
    white space only also count, as only a file read whole keeps them.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    found = spark.read.text(paths).where((quotes % 2 == 1) | F.col("value").rlike(r"^[\x00-\x20]+$"))
    names = {r[0] for r in found.select("_metadata.file_path").distinct().collect()}
    return {path for path in paths if files.uri(spark, path) in names}


def read_export(spark: SparkSession, path: str, sep: str = ";", multi_line: bool = True) -> DataFrame:
    """Export rows as text columns named after the export table; ``row_no`` as bigint.

    ``path`` is a file, a folder (sub-folders included) or a pattern. Only the
    first line of each file is read beforehand. Files must either all carry row
    numbers or all lack them.
    """
    by_header = defaultdict(list)
    for file in files.list_files(spark, path):
        line = files.first_line(spark, file)
        if line:
            by_header[header_fields(line, sep)].append(file)
    names = [name for name, _ in EXPORT_HEADERS]
    if not by_header:
        return spark.createDataFrame([], T.StructType(
            [T.StructField(n, T.LongType() if n == "row_no" else T.StringType()) for n in names]))
    with_numbers = {"row_no" in headers for headers in by_header}
    if len(with_numbers) > 1:
        raise ValueError("some export files carry row_no and others do not")
    whole = _whole_files(spark, [path for paths in by_header.values() for path in paths]) if multi_line else set()
    groups = [(headers, [p for p in paths if (p in whole) == together], together) for headers, paths in by_header.items() for together in (False, True)]
    parts = []
    for headers, paths, together in groups:
        if not paths:
            continue
        schema = T.StructType([T.StructField(h, T.StringType(), True) for h in headers])
        raw = (spark.read.schema(schema).option("header", True)
               .option("sep", sep).option("quote", '"').option("escape", '"')
               .option("multiLine", together).option("mode", "PERMISSIVE").option("encoding", "UTF-8")
               .csv(paths))
        place = [] if with_numbers == {True} else [
            F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_id")]
        parts.append(raw.select(*_pick(headers), *place))
    rows = reduce(DataFrame.unionByName, parts)
    return (rows if with_numbers == {True} else _numbered(rows)).select(*names)
