"""Mine hard negatives: vectors of other labels that score almost as high as an anchor's positives.

BOND search over vertical fragments. A fragment stores a block of vectors
dimension by dimension. For each anchor the dimensions are read in descending
magnitude of the anchor's own components. After a few of them, every candidate's
score is known up to what the unread dimensions can still add or take away; the
bitmap of candidates drops those that can't reach a window of scores any more,
until the scores inside the windows are exact.

The first search looks for an anchor's positives, with one window without limits
among the vectors of its label. Their scores set the windows of the second
search, among the vectors of all other labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.llm.common import stored

#: Vectors in a fragment and anchors in a batch, at most about. Fragments are copied once a batch, anchors once a fragment.
FRAGMENT, BATCH = 65_536, 32_768
#: Dimensions read between two looks at the bitmap.
STEP = 8
#: Candidates whose whole scores are computed first.
LIKELY = 256
SCORES = "anchor_id long, positive_id long, vec_id long, score long"


def labelled_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, v) of the usable rows of (vec_id, embedding, label), v being floor(scale * x) of each component x.

    Rows without id, label or vector are left out, and so are those with a missing
    or non-finite component. An id that stands in several rows counts once, with
    its smallest label and vector. Short vectors are filled up with zeros.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(~bad)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    one = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", whole.alias("v"))).alias("row"))
    return one.select("vec_id", "row.label", "row.v")


def _fragment(vectors: pa.Table) -> pa.Table:
    """A block of vectors as one row, its components dimension by dimension."""
    vectors = vectors.sort_by("vec_id")
    columns = vectors["v"].combine_chunks().flatten().to_numpy().reshape(len(vectors), -1).T
    return pa.table({"fragment": vectors["fragment"][:1].cast(pa.int32()), "ids": [vectors["vec_id"].to_numpy()],
                     "labels": [vectors["label"].to_numpy()], "columns": [columns.ravel()]})


class Fragment:
    """A block of vectors, a dimension in each row of ``columns``; all components are whole numbers."""

    def __init__(self, columns: np.ndarray):
        self.columns, self.squares = columns, columns ** 2
        self.lengths = self.squares.sum(0)
        self.extremes = np.stack([columns.min(1, initial=0), columns.max(1, initial=0)], 1)


def best_in_windows(q: np.ndarray, fragment: Fragment, candidates: np.ndarray, windows: list[tuple[float, float]], keep: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (lowest, highest score): the ``keep`` best vectors within it, as (places in the fragment, scores).

    ``candidates`` is the bitmap of the vectors that may be chosen.
    """
    order = np.argsort(-np.abs(q), kind="stable")
    ends = q[:, None] * fragment.extremes

    def unread(values):
        return np.append(np.cumsum(values[order][::-1])[::-1], 0.0)

    least, most, length = unread(ends.min(1)), unread(ends.max(1)), np.sqrt(unread(q ** 2))
    # Nothing can be told apart before the dimensions that hold most of the anchor's length are read.
    end = int(np.searchsorted(-length, -length[0] / 2))
    read = order[:end]
    rows = np.flatnonzero(candidates)
    score = (q[read] @ fragment.columns[read])[rows]
    left = (fragment.lengths - fragment.squares[read].sum(0))[rows]
    # The whole scores of the most promising vectors tell what a window's best reach at least.
    likely = rows[np.argpartition(-score, LIKELY)[:LIKELY]] if len(rows) > LIKELY else rows
    sure = q @ fragment.columns[:, likely]
    floor, ceiling = np.inf, max(highest for _, highest in windows)
    for lowest, highest in windows:
        inside = np.sort(sure[(sure >= lowest) & (sure <= highest)])
        floor = min(floor, inside[-keep] if len(inside) >= keep else lowest)
    while len(rows):
        reach = length[end] * np.sqrt(np.maximum(left, 0))
        low, high = score + np.maximum(least[end], -reach), score + np.minimum(most[end], reach)
        # Scores are whole numbers, so half a point makes up for rounding.
        stay = np.flatnonzero((high >= floor - 0.5) & (low <= ceiling + 0.5))
        rows, score, left = rows[stay], score[stay], left[stay]
        if end == len(q):
            break
        read = order[end:end + STEP]
        end += len(read)
        score = score + q[read] @ fragment.columns[read].take(rows, 1)
        left = left - fragment.squares[read].take(rows, 1).sum(0)
    found = []
    for lowest, highest in windows:
        inside = np.flatnonzero((score >= lowest) & (score <= highest))
        inside = inside[np.argsort(-score[inside], kind="stable")[:keep]]
        found.append((rows[inside], score[inside]))
    return found


def _search(same_label: bool, keep: int):
    """Search one fragment for a batch of anchors."""

    def run(anchors: pa.Table, fragment: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(fragment):
            ids, labels = (fragment[name].combine_chunks().flatten().to_numpy() for name in ("ids", "labels"))
            columns = fragment["columns"].combine_chunks().flatten().to_numpy().reshape(-1, len(ids))
            largest = max(np.abs(part).max(initial=0) for part in (columns, anchors["q"].combine_chunks().flatten().to_numpy()))
            # Single precision where it holds every score exactly, with room for half a point.
            kind = np.float32 if len(columns) * largest ** 2 < 2 ** 22 else np.float64
            block = Fragment(columns.astype(kind))
            for anchor in anchors.select(["anchor_id", "label", "q", "windows"]).to_pylist():
                candidates = ((labels == anchor["label"]) == same_label) & (ids != anchor["anchor_id"])
                limits = [(w["lowest"], w["highest"]) for w in anchor["windows"]]
                best = best_in_windows(np.array(anchor["q"], kind), block, candidates, limits, keep)
                for window, (at, score) in zip(anchor["windows"], best):
                    found.append((np.full(len(at), anchor["anchor_id"]), np.full(len(at), window["positive_id"]), ids[at], score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 4
        names = ["anchor_id", "positive_id", "vec_id", "score"]
        return pa.table([pa.array(np.clip(c, -2 ** 63, 2 ** 63 - 1025).astype(np.int64) if c.dtype.kind == "f" else c) for c in columns], names=names)

    return run


def _best(anchors: DataFrame, fragments: DataFrame, n_fragments: int, batches: int, same_label: bool, keep: int) -> DataFrame:
    """The ``keep`` best vectors for each anchor and window, ranked, as (anchor_id, positive_id, rank, vec_id, score)."""
    asked = anchors.withColumn("batch", F.pmod(F.xxhash64("anchor_id"), F.lit(batches)).cast("int")).withColumn(
        "fragment", F.explode(F.sequence(F.lit(0), F.lit(n_fragments - 1))))
    held = fragments.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    keys = ["fragment", "batch"]
    scores = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(_search(same_label, keep), SCORES)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= keep)


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """Hard negatives of the rows of (vec_id, embedding, label) that ``is_anchor`` picks by vec_id.

    An anchor's positives are the ``positives`` other vectors of its label with the
    highest inner product. For each of them come the ``negatives`` best vectors of
    other labels whose score is ``lowest`` to ``highest`` percent of the positive's
    score. Ties go to the smaller vec_id. Returns (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score), nothing for anchors without any.

    ``labelled_vectors`` says which rows count. Scores are exact below 2^53.
    """
    vectors = labelled_vectors(table)
    size = F.lit(vectors.agg(F.max(F.size("v"))).first()[0] or 1)
    vectors = vectors.select("vec_id", F.xxhash64("label").alias("label"), F.concat("v", F.array_repeat(F.lit(0.0), size - F.size("v"))).alias("v"))
    vectors = stored(vectors, "labelled-vectors")
    total, n_anchors = vectors.agg(F.count("*"), F.count_if(is_anchor)).first()
    n_fragments = max(-(-total // FRAGMENT), min(total, table.sparkSession.sparkContext.defaultParallelism), 1)
    batches = -(-n_anchors // BATCH) or 1
    part = F.pmod(F.xxhash64("vec_id"), F.lit(n_fragments)).cast("int")
    fragments = vectors.withColumn("fragment", part).groupBy("fragment").applyInArrow(
        _fragment, "fragment int, ids array<long>, labels array<long>, columns array<double>")
    fragments = stored(fragments, "fragments")
    anchors = vectors.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", F.col("v").alias("q"))

    everything = F.struct(F.lit(0).cast("long").alias("positive_id"), F.lit(float("-inf")).alias("lowest"), F.lit(float("inf")).alias("highest"))
    near = _best(anchors.withColumn("windows", F.array(everything)), fragments, n_fragments, batches, True, positives)
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = near.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct(
        "positive_id", F.ceil(F.col("positive_score") * lowest / 100).cast("double").alias("lowest"),
        F.floor(F.col("positive_score") * highest / 100).cast("double").alias("highest"))).alias("windows"))
    far = _best(anchors.join(limits, "anchor_id"), fragments, n_fragments, batches, False, negatives)
    return far.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
