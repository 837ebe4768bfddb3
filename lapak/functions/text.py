"""Text cleaning and lenient parsing of export fields, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts a spreadsheet export uses for a missing value (the defaults of the
# pandas CSV reader); matched exactly, so a token with spaces around stays text.
NA_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Unicode white space (the White_Space property): tab to carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space.
WHITE_SPACE = "".join(chr(c) for c in (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Accepted order time layouts, tried in order.
TIMESTAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$"

KEY_LENGTH = 20


def na_to_null(column: Column, value: Column | None = None) -> Column:
    """NULL for an empty field or an exact NA token, else ``value``, by default the text unchanged."""
    return F.when((column == F.lit("")) | column.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(column if value is None else value)


def strip(column: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(column, F.lit(WHITE_SPACE))


def _number(column: Column) -> Column:
    """Text as a decimal number, NULL if it is none.

    Digits after the tenth decimal place are cut off, not rounded: they cannot
    change how the number truncates, or rounds half away from zero to 2 places.
    """
    text = strip(column)
    # Shorter texts have no eleventh place to look for.
    exact = F.when(F.length(column) > 11, F.regexp_replace(text, r"^([^eE]*\.\d{10})\d+$", "$1")).otherwise(text)
    return exact.try_cast(T.DecimalType(38, 10))


def parse_int(column: Column, default: int) -> Column:
    """Text as a decimal number with '.' as point, truncated toward zero; else ``default``."""
    number = _number(column)
    return F.coalesce(number.try_cast(T.IntegerType()), F.lit(default))


def parse_money(column: Column) -> Column:
    """Text as a number rounded half away from zero to 2 places; else 0."""
    number = _number(column)
    return F.coalesce(F.round(number, 2).try_cast(T.DecimalType(15, 2)), F.lit(0).cast(T.DecimalType(15, 2)))


def parse_order_time(column: Column) -> Column:
    """Order time from one of the accepted layouts; NULL otherwise.

    The text is never read as a time of the session's zone, where an hour may be
    missing when summer time begins.
    """
    text = strip(column)
    return F.when(text.rlike(TIMESTAMP_LAYOUT), text.try_cast(T.TimestampNTZType()))


def md5_key(column: Column) -> Column:
    """First 20 lowercase hex digits of the MD5 of the UTF-8 text."""
    return F.substring(F.md5(column), 1, KEY_LENGTH)
