"""Exact top-k search by inner product: a Voronoi join of queries and vectors.

Every vector belongs to the cell of its nearest pivot. A cell is summed up by
its size, its radius and the distances of the few vectors nearest to the pivot.
For a query q and a vector x at distance d from pivot p, the score q.x lies
within |q| * d of q.p. The nearest vectors of all cells thus guarantee a query
its k-th best score, and only cells whose radius still allows as much are
searched. Queries are copied, as they are far fewer than the vectors.

Large cells are cut into blocks, and the queries that visit a cell into batches,
so no task holds more than a block and a batch, even if a third of all vectors
are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.llm.common import stored

PIVOTS = 64
BLOCK_VECTORS, BATCH_QUERIES = 4096, 2048


def integer_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, v) with components floor(scale * x); vectors that are missing or have a missing or non-finite component are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).where(~bad)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; short vectors are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, int)
    if len(sizes) and (sizes == width).all():
        return column.flatten().to_numpy().reshape(-1, width)
    out = np.zeros((len(sizes), width))
    for row, values in zip(out, column.to_pylist()):
        row[:len(values)] = values
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors ** 2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots ** 2).sum(1)
    return np.sqrt(np.maximum(square, 0))


def _assign(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_matrix(batch.column(1), pivots.shape[1]), pivots)
            cell = far.argmin(1)
            # Rounding may make a distance too small by a hair; bounds must not.
            distance = far[np.arange(len(far)), cell] * (1 + 1e-9) + 1e-3
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)], ["vec_id", "v", "cell", "distance"])

    return run


def _visits(pivots: np.ndarray, cells: np.ndarray, radius: np.ndarray, near_ids: np.ndarray, near_cells: np.ndarray, near: np.ndarray, k: int):
    """Send each query to the cells that may hold one of its ``k`` best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = _matrix(batch.column(1), pivots.shape[1])
            norm = np.sqrt((q ** 2).sum(1))[:, None] * (1 + 1e-9)
            middle = q @ pivots.T
            sure = middle[:, near_cells] - norm * near
            # Rows with the query's own id, however many, are no candidates and guarantee nothing.
            sure[batch.column(0).to_numpy()[:, None] == near_ids] = -np.inf
            at_least = -np.partition(-sure, k - 1, axis=1)[:, k - 1] if sure.shape[1] >= k else np.full(len(q), -np.inf)
            row, at = np.nonzero(middle[:, cells] + norm * radius >= at_least[:, None] - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(cells[at].astype(np.int32))],
                ["query_id", "q", "cell"])

    return run


def _solve(width: int, k: int):
    """The ``k`` best vectors of one block for each query id of one batch, by the id's best-matching vector."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids = vectors["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        x = _matrix(vectors["v"].combine_chunks(), width)[order] if len(ids) else np.zeros((0, width))
        queries = queries.sort_by("query_id")
        query_ids, starts = np.unique(queries["query_id"].to_numpy(), return_index=True)
        q = _matrix(queries["q"].combine_chunks(), width) if len(query_ids) else np.zeros((0, width))
        exact = np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * width < 2 ** 53
        whole = None if exact else np.array([[int(a) for a in row] for row in x.tolist()], dtype=object)
        found = []
        for query_id, start, end in zip(query_ids, starts, [*starts[1:], len(q)]):
            scores = np.full(len(ids), -2 ** 63, dtype=np.int64)
            for row in q[start:end]:
                if exact:
                    product = (x @ row).astype(np.int64)
                else:
                    product = np.array([max(-2 ** 63, min(2 ** 63 - 1, s)) for s in whole @ [int(a) for a in row.tolist()]], dtype=np.int64)
                scores = np.maximum(scores, product)
            others = np.flatnonzero(ids != query_id)
            scores = scores[others]
            if len(scores) > k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                above = np.flatnonzero(scores > least)
                best = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
            else:
                best = np.arange(len(scores))
            found.append((np.full(len(best), query_id), ids[others[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["query_id", "vec_id", "score"])

    return run


def _counted(column: str, counts: dict[int, int], size: int) -> Column:
    """Number of parts of at most about ``size`` rows for the cell in ``column``."""
    parts = [F.lit(-(-counts.get(cell, 0) // size) or 1) for cell in range(PIVOTS)]
    return F.get(F.array(*parts), F.col(column))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each id among the rows of (vec_id, v) that ``is_query`` picks: the ``k`` rows with the highest inner product.

    Returns (query_id, rank, vec_id, score), fewer than ``k`` if there are not as
    many other rows. Ties go to the smaller vec_id. Rows with the query's own id
    are no candidates. An id that stands in several picked rows is one query; if
    their vectors differ, a candidate's score is its highest with any of them. Vectors of different lengths are compared as if filled up
    with zeros. Scores beyond the range of a long are held at its ends.
    """
    vectors = stored(vectors, "vectors")
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.zeros((max(1, len(chosen)), width))
    for row, pivot in zip(pivots, chosen):
        row[:len(pivot["v"])] = pivot["v"]
    placed = stored(vectors.mapInArrow(_assign(pivots), "vec_id long, v array<double>, cell int, distance double"), "cells")

    summary = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    nearest = Window.partitionBy("cell").orderBy("distance")
    near = placed.select("vec_id", "cell", "distance").withColumn("r", F.row_number().over(nearest)).where(F.col("r") <= k + 1).collect()
    cells = np.array(sorted(summary), dtype=np.int64)
    radius = np.array([summary[c]["radius"] for c in cells.tolist()])
    near_ids, near_cells = (np.array([r[name] for r in near], dtype=np.int64) for name in ("vec_id", "cell"))
    visits = _visits(pivots, cells, radius, near_ids, near_cells, np.array([r["distance"] for r in near]), k)
    sent = stored(placed.where(is_query).select("vec_id", "v").distinct().mapInArrow(visits, "query_id long, q array<double>, cell int"), "visits")

    blocks = _counted("cell", {c: r["n"] for c, r in summary.items()}, BLOCK_VECTORS)
    batches = _counted("cell", {r["cell"]: r["count"] for r in sent.groupBy("cell").count().collect()}, BATCH_QUERIES)
    data = placed.select("vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), blocks).alias("block"),
                         F.explode(F.sequence(F.lit(0), batches - 1)).alias("batch"))
    asked = sent.select("query_id", "q", "cell", F.explode(F.sequence(F.lit(0).cast("long"), (blocks - 1).cast("long"))).alias("block"),
                        F.pmod(F.xxhash64("query_id"), batches).cast("int").alias("batch"))
    keys = ["cell", "block", "batch"]
    best = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(_solve(width, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
