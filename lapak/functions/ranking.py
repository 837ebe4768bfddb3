"""Exact quantile buckets without a single-partition window.

``ntile`` over a whole table sorts every row in one task. ``exact_ntile``
gives the same buckets, ties broken by a unique id, while spreading the work:

1. Each row gets a coarse range key: its NULL class, the number of
   approximate value boundaries below its value, whether the value is itself a
   boundary, and, only for such boundary values, a prefix of its id. A value
   holding many rows is always a boundary, and all its rows share the value,
   so splitting them by id prefix keeps range keys ordered like
   ``(value, id)``.
2. Rows are counted per range key. That table is small by construction (at
   most ``2 x (boundaries + 1) x prefixes`` rows), so a running sum over it
   gives each range its starting position, and it can be broadcast.
3. A ``row_number`` inside each range adds the position within the range.

With ``n`` rows, ``q, r = divmod(n, tiles)``, the first ``r`` buckets hold
``q + 1`` rows and the others ``q``, exactly as ``ntile`` distributes them.
A value shared by a third of all rows is still split by the id prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOUNDARIES = 63
ID_PREFIX_CHARS = 2


@dataclass(frozen=True)
class SortSpec:
    """One sort column: ``ascending`` direction and where NULLs go."""

    column: str
    ascending: bool = True
    nulls_first: bool = False

    def order(self) -> Column:
        """The same order as a sort expression."""
        column = F.col(self.column)
        if self.ascending:
            return column.asc_nulls_first() if self.nulls_first else column.asc_nulls_last()
        return column.desc_nulls_first() if self.nulls_first else column.desc_nulls_last()


def exact_ntile(df: DataFrame, spec: SortSpec, id_column: str, out_column: str,
                tiles: int = 4, boundaries: int = BOUNDARIES,
                id_prefix_chars: int = ID_PREFIX_CHARS) -> DataFrame:
    """Add ``out_column``: the ntile bucket (1..tiles) of each row.

    Rows are ordered by ``spec`` and then by ``id_column`` ascending, which
    must be unique. Equal to ``ntile(tiles)`` over that order.
    """
    return exact_ntiles(df, [(spec, out_column)], id_column, tiles, boundaries, id_prefix_chars)


def exact_ntiles(df: DataFrame, specs: list[tuple[SortSpec, str]], id_column: str,
                 tiles: int = 4, boundaries: int = BOUNDARIES,
                 id_prefix_chars: int = ID_PREFIX_CHARS, within: list[str] | None = None) -> DataFrame:
    """Add one ntile column per ``(spec, out_column)``, all from one pass.

    ``within`` names columns without NULLs; each combination of their values
    gets buckets of its own, and ids need be unique only inside it.
    """
    return _with_ntiles(df, specs, id_column, tiles, boundaries, id_prefix_chars, within or [])


def ordered_positions(df: DataFrame, specs: list[SortSpec], id_column: str,
                      boundaries: int = BOUNDARIES, id_prefix_chars: int = ID_PREFIX_CHARS,
                      within: list[str] | None = None) -> DataFrame:
    """Add ``__i<k>``, the 1-based position of each row in the order of
    ``specs[k]`` then ``id_column``, and ``__n<k>``, the number of rows, both
    inside the row's ``within`` group.

    The boundaries of every spec come from one aggregate and the range sizes
    of every spec from one grouping-sets aggregate, so the input is read a
    fixed number of times however many orders are asked for.
    """
    within = within or []
    keyed_cols = {}
    for k, spec in enumerate(specs):
        value = F.col(spec.column)
        keyed_cols[f"__s{k}"] = value if spec.ascending else -value
        keyed_cols[f"__z{k}"] = F.when(value.isNull(), F.lit(0 if spec.nulls_first else 1)) \
            .otherwise(F.lit(1 if spec.nulls_first else 0))
    keyed = df.withColumns(keyed_cols)

    probabilities = [(i + 1) / (boundaries + 1) for i in range(boundaries)]
    bounds = keyed.groupBy(*within).agg(*[F.percentile_approx(f"__s{k}", probabilities).alias(f"__b{k}")
                                          for k in range(len(specs))])
    # Without groups, the boundary arrays are one row; with groups, Spark decides by their size.
    ranged = keyed.join(bounds, within) if within else keyed.crossJoin(F.broadcast(bounds))

    range_cols = {}
    for k in range(len(specs)):
        signed, limits = F.col(f"__s{k}"), F.col(f"__b{k}")
        # Missing values are all alike, so they are split by id as well.
        heavy = signed.isNull() | F.coalesce(F.array_contains(limits, signed), F.lit(False))
        range_cols[f"__u{k}"] = F.when(signed.isNull() | limits.isNull(), F.lit(0)) \
            .otherwise(F.size(F.filter(limits, _below(signed))))
        range_cols[f"__h{k}"] = heavy.cast("int")
        range_cols[f"__p{k}"] = F.when(heavy, F.substring(F.col(id_column), 1, id_prefix_chars)) \
            .otherwise(F.lit(""))
    ranged = ranged.withColumns(range_cols).drop(*[f"__b{k}" for k in range(len(specs))])

    keys = [[f"__z{k}", f"__u{k}", f"__h{k}", f"__p{k}"] for k in range(len(specs))]
    all_keys = within + [c for key in keys for c in key]
    sizes = ranged.groupingSets([within + key for key in keys], *all_keys).agg(
        F.count(F.lit(1)).alias("__size"),
        *[F.grouping(key[0]).alias(f"__g{k}") for k, key in enumerate(keys)])

    out = ranged
    for k, key in enumerate(keys):
        everything = Window.partitionBy(*within).orderBy(*key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        before = Window.partitionBy(*within).orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
        # At most 2 x (boundaries + 1) x (id prefixes) rows a group: bounded, so
        # one window task a group is safe, and so is a broadcast of one group.
        offsets = sizes.where(F.col(f"__g{k}") == 0).select(
            *within, *key,
            F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"),
            F.sum("__size").over(everything).alias(f"__n{k}"))
        inside = Window.partitionBy(*within, *key).orderBy(F.col(f"__s{k}").asc(), F.col(id_column).asc())
        out = (out.join(offsets if within else F.broadcast(offsets), within + key)
               .withColumn(f"__i{k}", F.col("__offset") + F.row_number().over(inside))
               .drop("__offset"))
    return out.drop(*keyed_cols.keys(), *range_cols.keys())


def _below(value: Column):
    """Predicate for ``F.filter``: array element strictly below ``value``."""
    return lambda bound: bound < value


def _with_ntiles(df: DataFrame, specs: list[tuple[SortSpec, str]], id_column: str, tiles: int,
                 boundaries: int, id_prefix_chars: int, within: list[str]) -> DataFrame:
    positioned = ordered_positions(df, [spec for spec, _ in specs], id_column, boundaries, id_prefix_chars, within)
    scored = positioned.withColumns({
        out_column: _tile(F.col(f"__i{k}"), F.col(f"__n{k}"), tiles) for k, (_, out_column) in enumerate(specs)})
    return scored.drop(*[f"__i{k}" for k in range(len(specs))], *[f"__n{k}" for k in range(len(specs))])


def _tile(i: Column, n: Column, tiles: int) -> Column:
    q = F.floor(n / tiles).cast("long")
    r = (n % tiles).cast("long")
    big = r * (q + 1)
    first = F.floor((i - 1) / (q + 1)) + 1
    rest = r + F.floor((i - 1 - big) / q) + 1
    return F.when(i <= big, first).otherwise(rest).cast("int")


def rank_desc(column: str) -> Column:
    """1 + number of rows with a strictly greater value; NULLs rank last.

    Used on tables already aggregated to a dimension (provinces, couriers,
    payment methods, categories), whose size is bounded by that dimension.
    """
    return F.rank().over(Window.orderBy(F.col(column).desc_nulls_last())).cast("int")


def occurrence_number(df: DataFrame, group_column: str, order_column: str, out_column: str,
                      bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``out_column``: 1 for the first row of its group in ``order_column``
    order, 2 for the second, and so on. ``order_column`` must be a unique integer.

    Rows are split into ``order_column`` ranges of ``bucket_width``; a group's
    rows are counted per range, a running sum over the ranges gives each range's
    offset, and ``row_number`` runs inside (group, range). A group holding a
    third of all rows is thereby spread over many tasks of bounded size.
    """
    bucketed = df.withColumn("__ob", F.floor(F.col(order_column) / F.lit(bucket_width)))
    sizes = bucketed.groupBy(group_column, "__ob").agg(F.count(F.lit(1)).alias("__c"))
    earlier = Window.partitionBy(group_column).orderBy("__ob").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group_column, "__ob", F.coalesce(F.sum("__c").over(earlier), F.lit(0)).alias("__off"))
    inside = Window.partitionBy(group_column, "__ob").orderBy(order_column)
    return (bucketed.join(offsets, [group_column, "__ob"])
            .withColumn(out_column, (F.col("__off") + F.row_number().over(inside)).cast("bigint"))
            .drop("__ob", "__off"))
