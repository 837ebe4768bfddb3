"""Find near-duplicate vectors of one label by p-stable hashing and exact cosines.

A hash table cuts random Gaussian projections of the unit vectors into steps and
puts vectors with the same steps into a bucket. Close vectors share a bucket in
most tables' draws, far ones hardly ever. The number of projections follows the
number of vectors, so that buckets stay small at any size; the number of tables
follows from the chance that a pair at the threshold may be missed in all.

Equal vectors are compared as one. A bucket that is large all the same is cut
into blocks, and every pair of blocks is compared by a task of its own. A
comparison returns how many links each vector has and a spanning forest of them,
never the pairs. A pair that meets in several tables counts in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from lapak.llm.common import stored
from lapak.llm.simhash import components

#: Width of a step, as a multiple of the distance of two vectors at the threshold.
STEPS = 8
#: Chance that a pair at the threshold shares no bucket; closer pairs are missed less often.
MISS = 1e-5
#: Vectors that one comparison holds at most from each of its two blocks, about.
BLOCK = 2000
SEED = 13


def _meet(width: float, distance: float) -> float:
    """Chance that two points ``distance`` apart fall into the same step of a Gaussian projection."""
    t = width / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def layout(rows: int, threshold: float) -> tuple[float, int, int]:
    """Step width, projections a table and number of tables for ``rows`` vectors of a label."""
    near = math.sqrt(max(2 - 2 * threshold, 1e-12))
    width = STEPS * near
    projections = max(1, math.ceil(math.log(20 * max(rows, 1)) / -math.log(_meet(width, math.sqrt(2)))))
    tables = math.ceil(math.log(MISS) / math.log1p(-_meet(width, near) ** projections))
    return width, projections, tables


def _scaled(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows, each scaled by a power of two so that squares neither overflow nor vanish."""
    x = column.flatten().to_numpy().astype(np.float64).reshape(-1, size)
    return np.ldexp(x, -np.frexp(np.abs(x).max(1, initial=0))[1][:, None])


def _hashed(size: int, width: float, projections: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(SEED)
        directions = rng.standard_normal((size, tables * projections))
        shift = rng.uniform(0, width, tables * projections)
        mix = rng.integers(1, 2 ** 63, projections, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            x = _scaled(batch.column("v"), size)
            x /= np.sqrt((x ** 2).sum(1))[:, None]
            steps = np.floor((x @ directions + shift) / width).astype(np.int64).astype(np.uint64)
            codes = ((steps.reshape(-1, tables, projections) * mix).sum(2) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            offsets = pa.array(np.arange(0, codes.size + 1, tables, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))],
                                             [*batch.schema.names, "codes"])

    return run


def _linked(x: np.ndarray, codes: np.ndarray, table: int, own: np.ndarray, across: bool, threshold: float) -> np.ndarray:
    """Which vectors of a bucket are near each other, and met in no earlier table."""
    length = np.sqrt((x ** 2).sum(1))
    near = x @ x.T / np.outer(length, length) >= threshold
    np.fill_diagonal(near, False)
    if across:
        near &= own[:, None] != own
    for earlier in codes[:, :table].T:
        if not near.any():
            break
        near &= earlier[:, None] != earlier
    return near


def _compare(size: int, threshold: float):
    """For ``mapInArrow`` over rows sorted by group: links and connected parts of each group."""

    def solve(rows: pa.Table) -> list[np.ndarray]:
        keys, weight = rows["key"].to_numpy(), rows["weight"].to_numpy()
        codes = rows["codes"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        near = _linked(_scaled(rows["v"].combine_chunks(), size), codes, rows["table"][0].as_py(), rows["own"].to_numpy(), rows["across"][0].as_py(), threshold)
        at = np.flatnonzero(near.any(1))
        near = near[np.ix_(at, at)]
        root, before = np.arange(len(at)), None
        while len(at) and not np.array_equal(root, before):
            before = root
            root = np.minimum(root, np.where(near, root, len(at)).min(1))
            root = root[root]
        return [keys[at], keys[at[root]], near @ weight[at]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(rows: pa.Table) -> pa.RecordBatch:
            groups = rows["group"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(rows)]
            found = [solve(rows.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "root", "n"])

        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            groups = held["group"].to_numpy()
            last = int(np.flatnonzero(groups != groups[-1])[-1]) + 1 if len(groups) and groups[0] != groups[-1] else 0
            if last:
                yield answer(held.slice(0, last))
                held = held.slice(last)
        if held is not None and len(held):
            yield answer(held)

    return run


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Per row of (vec_id, embedding, label): its links and the smallest vec_id that they lead to.

    Rows of equal label link if their cosine is at least ``threshold``. Returns
    (vec_id, n_links, component_id, kept); ``kept`` marks the row that stands for
    its component.

    Rows whose label or vector is missing, and vectors that are zero, empty or
    have a missing or non-finite component, link with nothing. Short vectors are
    filled up with zeros. Every row counts on its own, also if it repeats an id; a
    missing id stays missing and never names a component that has another id.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    size = table.agg(F.max(F.size("embedding"))).first()[0] or 1
    filled = F.concat("embedding", F.array_repeat(F.lit(0).cast(table.schema["embedding"].dataType.elementType), F.lit(size) - F.size("embedding")))
    rows = table.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), F.struct("label", filled.alias("v"))).alias("point"))
    rows = rows.withColumn("key", F.when(F.col("point").isNotNull(), F.xxhash64("point")))
    points = rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight"), F.first("point").alias("point"))
    points = stored(points.select("key", "first_id", "weight", F.xxhash64("point.label").alias("label"), "point.v"), "distinct-vectors")

    largest = points.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    width, projections, tables = layout(largest, threshold)
    plain = points.select("key", "weight", "label", "v")
    hashed = plain.mapInArrow(_hashed(size, width, projections, tables), StructType([*plain.schema, StructField("codes", ArrayType(IntegerType()))]))
    hashed = stored(hashed, "hashed-vectors")
    placed = hashed.select("key", "label", F.posexplode("codes").alias("table", "code")).select("key", "table", F.xxhash64("label", "table", "code").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = placed.join(shared, "bucket").select("key", "table", "bucket", blocks.alias("blocks"), F.pmod(F.xxhash64("key"), blocks).cast("int").alias("own"))
    met = met.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = met.select("key", "table", "own", (F.col("own") != F.col("other")).alias("across"),
                     F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group"))
    met = met.join(hashed.drop("label"), "key").repartition("group").sortWithinPartitions("group")
    links = stored(met.mapInArrow(_compare(size, threshold), "key long, root long, n long"), "vector-links")

    counts = links.groupBy("key").agg(F.sum("n").alias("n"))
    parts = components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    named = points.select("key", "first_id", "weight").join(counts, "key", "left").join(
        parts.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("lowest"))
    named = named.join(lowest, "root").select("key", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"), "lowest")
    component = F.coalesce("lowest", "vec_id")
    return rows.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
