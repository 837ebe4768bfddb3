"""Which single categories are bought together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions import measures as M
from lapak.model import DEFAULT, Config, Tables
from lapak.operators import joins
from lapak.session import materialize

SEPARATOR = ", "


def category_affinity(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per pair of categories sharing a completed order: orders with both, with each, and the lift.

    Orders with the same set of categories are counted first, so pairs are
    formed once a distinct set and weighted by its orders.
    """
    rows = joins.with_products(t.orders.where(M.is_completed(cfg)).select("order_id", "product_id"), t, ["category_name"])
    names = F.flatten(F.transform(F.collect_set("category_name"), lambda text: F.split(text, SEPARATOR)))
    baskets = rows.groupBy("order_id").agg(
        F.array_sort(F.array_distinct(F.filter(names, lambda name: name != ""))).alias("_set"))
    sets = materialize(baskets.where(F.size("_set") > 0).groupBy("_set").agg(F.count(F.lit(1)).alias("_orders")))

    each = sets.select(F.posexplode("_set").alias("_at", "category_a"), "_set", "_orders")
    later = F.slice("_set", F.col("_at") + 2, F.size("_set"))
    pairs = each.select("category_a", F.explode(later).alias("category_b"), "_orders") \
        .groupBy("category_a", "category_b").agg(F.sum("_orders").alias("orders_together"))
    alone = each.groupBy("category_a").agg(F.sum("_orders").alias("orders_a"))
    every = sets.agg(F.sum("_orders").alias("_n"))
    lift = F.col("orders_together").cast("double") * F.col("_n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(alone, "category_a")
            .join(alone.select(F.col("category_a").alias("category_b"), F.col("orders_a").alias("orders_b")), "category_b")
            .crossJoin(F.broadcast(every))
            .select("category_a", "category_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
            .orderBy(F.col("lift").desc(), "category_a", "category_b"))
