"""Group facts once and get exact figures, distinct counts included, at several grains.

Distinct counts don't add up, so Spark copies every row for each grain and each
distinct count. ``finest_groups`` reads and groups the facts once, at the finest
grain, and keeps what coarser groups need:

* Customers get numbers, and a group keeps a bitmap of those it has. The bitmap of
  a coarser group is the union of the finer ones.
* Nearly every order lies in one finest group and counts once in each coarser
  group, so its count adds up. The few orders that are spread over several groups
  are counted at each grain on their own.

``at_each_grain`` then merges these small groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.session import materialize

#: How the figures of finer groups combine.
MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def numbered(ids: DataFrame) -> DataFrame:
    """The distinct ids of a one-column table with a ``_number`` each; stored, so that every task sees the same numbers."""
    return materialize(ids.where(F.col(ids.columns[0]).isNotNull()).distinct().withColumn("_number", F.monotonically_increasing_id()))


def _chosen(dimensions: Sequence[str], grain: Sequence[str]) -> Callable[[Column], Column]:
    """Clears the dimensions of a place that don't belong to the grain."""
    return lambda place: F.struct(*[F.when(F.lit(name in grain), place[name]).alias(name) for name in dimensions])


def finest_groups(rows: DataFrame, dimensions: Sequence[str], grains: Sequence[Sequence[str]], figures: dict[str, str],
                  members: dict[str, Column]) -> DataFrame:
    """Group facts with an ``order_id`` and a customer's ``_number`` by all dimensions and by ranges of customers.

    ``figures`` maps each figure's column to how it merges, ``members`` the name of
    each customer count to the condition for a row's customer to count. The
    result has a column ``_grain``: NULL, or the grain for which a row counts
    orders that are spread over several groups.
    """
    flags = {f"_is_{name}": F.max(condition.cast("int")) for name, condition in members.items()}
    parts = rows.groupBy("order_id", F.struct(*dimensions).alias("place"), "_number").agg(
        *[MERGE[how](name).alias(name) for name, how in figures.items()], *[value.alias(name) for name, value in flags.items()])
    values = ["_number", *figures, *flags]
    kinds = {f.name: f.dataType for f in parts.schema}
    orders = parts.groupBy("order_id").agg(F.collect_list(F.struct("place", *values)).alias("parts"))

    def cell(grain: int | None, place: Column, part: Column | None, count: Column) -> Column:
        return F.struct(F.lit(grain).cast("int").alias("grain"), place.alias("place"), count.cast("bigint").alias("orders"),
                        *[(part[name] if part is not None else F.lit(None)).cast(kinds[name]).alias(name) for name in values])

    places = F.array_distinct(F.col("parts.place"))
    lone = F.size(places) == 1
    # One part of an order that lies in one group carries its count.
    main = F.transform("parts", lambda part, i: cell(None, part["place"], part, F.when(lone & (i == 0), 1).otherwise(0)))

    def spread(number: int, grain: Sequence[str]) -> Column:
        here = F.array_distinct(F.transform(places, _chosen(dimensions, grain)))
        return F.transform(here, lambda place: cell(number, place, None, F.lit(1)))

    cells = orders.select(F.explode(F.when(lone, main).otherwise(
        F.concat(main, *[spread(number, grain) for number, grain in enumerate(grains)]))).alias("c"))
    number = F.col("c._number")
    return cells.groupBy(F.col("c.grain").alias("_grain"), *[F.col(f"c.place.{d}").alias(d) for d in dimensions],
                         F.bitmap_bucket_number(number).alias("_range")).agg(
        F.sum("c.orders").alias("orders"), *[MERGE[how](f"c.{name}").alias(name) for name, how in figures.items()],
        *[F.bitmap_construct_agg(F.when(F.col(f"c._is_{name}") == 1, F.bitmap_bit_position(number))).alias(name) for name in members])


def at_each_grain(rows: DataFrame, dimensions: Sequence[str], grains: Sequence[Sequence[str]], figures: dict[str, str],
                  members: dict[str, Column]) -> DataFrame:
    """Orders, figures and customer counts for every group of every grain.

    ``_grain`` is the grain's place in ``grains``; dimensions outside it are NULL.
    Arguments as in ``finest_groups``.
    """
    fine = materialize(finest_groups(rows, dimensions, grains, figures, members))
    merged = [F.sum("orders").alias("orders"), *[MERGE[how](name).alias(name) for name, how in figures.items()]]
    bits = {sum(1 << (len(dimensions) - 1 - i) for i, d in enumerate(dimensions) if d not in grain): number for number, grain in enumerate(grains)}
    number = F.create_map(*[F.lit(x) for pair in bits.items() for x in pair])[F.grouping_id().cast("int")]
    ranges = fine.where("_grain is null").groupingSets([[F.col("_range"), *map(F.col, grain)] for grain in grains], "_range", *dimensions).agg(
        number.alias("_grain"), *merged, *[F.bitmap_count(F.bitmap_or_agg(name)).alias(name) for name in members])
    spread = fine.where("_grain is not null").drop("_range", *members)
    return ranges.drop("_range").unionByName(spread, allowMissingColumns=True).groupBy("_grain", *dimensions).agg(
        *merged, *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in members])
