"""Distributed quartiles, median and occurrence numbers against brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lapak.functions.ranking import SortSpec, exact_ntile, exact_ntiles, occurrence_number


def brute_ntile(values, tiles, ascending, nulls_first):
    """ntile over (value, id) as a single sorted list."""
    def key(item):
        i, v = item
        null_rank = (0 if nulls_first else 1) if v is None else (1 if nulls_first else 0)
        signed = 0 if v is None else (v if ascending else -v)
        return (null_rank, signed, i)
    order = sorted(values.items(), key=key)
    n = len(order)
    q, r = divmod(n, tiles)
    out = {}
    for pos, (i, _) in enumerate(order, start=1):
        out[i] = (pos - 1) // (q + 1) + 1 if pos <= r * (q + 1) else r + (pos - 1 - r * (q + 1)) // q + 1
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 13, 40, 101])
@pytest.mark.parametrize("ascending,nulls_first", [(True, False), (False, True)])
def test_exact_ntile_equals_brute_force(spark, n, ascending, nulls_first):
    rng = random.Random(n)
    # A third of the rows share one value, a few are NULL, the rest spread.
    values = {}
    for i in range(n):
        roll = rng.random()
        values[f"{i:04x}{rng.randrange(16**4):04x}"] = None if roll < 0.1 else (7 if roll < 0.43 else rng.randrange(20))
    df = spark.createDataFrame(list(values.items()), "id string, v int")
    got = exact_ntile(df, SortSpec("v", ascending, nulls_first), "id", "tile", boundaries=3, id_prefix_chars=1)
    assert {r.id: r.tile for r in got.collect()} == brute_ntile(values, 4, ascending, nulls_first)


def test_several_scores_in_one_pass(spark):
    rng = random.Random(3)
    rows = [(f"{i:05d}", rng.randrange(5), rng.randrange(1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, a int, b int")
    got = exact_ntiles(df, [(SortSpec("a"), "ta"), (SortSpec("b", ascending=False), "tb")], "id",
                       boundaries=7, id_prefix_chars=2).collect()
    want_a = brute_ntile({r[0]: r[1] for r in rows}, 4, True, False)
    want_b = brute_ntile({r[0]: r[2] for r in rows}, 4, False, False)
    assert {r.id: r.ta for r in got} == want_a
    assert {r.id: r.tb for r in got} == want_b


def test_ntile_row_window_is_partitioned_by_range(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 7).alias("v"))
    plan = exact_ntile(df, SortSpec("v"), "id", "tile")._jdf.queryExecution().executedPlan().toString()
    # The row-level window is partitioned by the range key, never a single partition of all rows.
    assert re.search(r"row_number\(\) windowspecdefinition\(__z0#\d+, __u0#\d+, __h0#\d+, __p0#\d+", plan)


def test_occurrence_number_with_hot_group(spark):
    rng = random.Random(1)
    rows = [(i, "hot" if rng.random() < 0.4 else f"g{rng.randrange(5)}") for i in range(200)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "row_no long, g string")
    got = {r.row_no: r.k for r in occurrence_number(df, "g", "row_no", "k", bucket_width=16).collect()}
    seen = {}
    for row_no, g in sorted(rows):
        seen[g] = seen.get(g, 0) + 1
        assert got[row_no] == seen[g]
