"""Ranking helpers: global top-k, top-k per group, and neighbours in key order.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps only its k best rows, so no
full sort or single-partition window ever runs.  The rank column is then
numbered over at most k rows.  Top-k per group uses ``row_number`` with a
filter, which Spark turns into a ``WindowGroupLimit`` that trims each
group to k rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, keys: list[str] | tuple[str, ...]) -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, k: int, measure: str, keys, rank_name: str = "rank") -> DataFrame:
    """The k rows with the largest ``measure``, ties broken by ``keys`` ascending.

    Returns ``rank`` (1..k) followed by the input columns.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = _order(measure, keys)
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_name, *df.columns)


def limit_rows(df: DataFrame, n: int, order_by) -> DataFrame:
    """The first ``n`` rows in a stated order (a capped preview); an order is required."""
    order_by = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    if not order_by:
        raise ValueError("limit_rows needs an order")
    return df.orderBy(*order_by).limit(n)


def top_k_per_group(df: DataFrame, k: int, group, measure: str, keys,
                    rank_name: str = "rank") -> DataFrame:
    """The k best rows of every group, numbered 1..k within the group."""
    group = [group] if isinstance(group, str) else list(group)
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*group).orderBy(*_order(measure, keys))
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def with_neighbour(df: DataFrame, key: str, cols: list[str], direction: str = "next",
                   bucket_width: int = 10000) -> DataFrame:
    """Attach, for each row, the columns of the row with the next larger
    (``direction='next'``) or next smaller (``'prev'``) ``key``.

    ``key`` must be unique in ``df``.  A plain ``lead`` over a window with
    no partition would move the whole table into one task, so keys are cut
    into fixed-width ranges: ``lead``/``lag`` runs inside each range in
    parallel, and only the first (or last) row of every range - one row per
    range - is looked up across ranges.  New columns are ``<direction>_<c>``
    for ``key`` and each of ``cols``.
    """
    fetch = [key] + [c for c in cols if c != key]
    bucket = F.floor(F.col(key) / F.lit(bucket_width))
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy("_bucket").orderBy(key)
    step = F.lead if direction == "next" else F.lag
    inner = b
    for c in fetch:
        inner = inner.withColumn(f"_in_{c}", step(c).over(w))
    pick = F.min_by if direction == "next" else F.max_by
    edge = (b.groupBy("_bucket")
            .agg(pick(F.struct(*[F.col(c) for c in fetch]), F.col(key)).alias("_edge")))
    # One row per non-empty range, so its size is bounded by the key span
    # divided by bucket_width; ordering it needs no parallelism.
    bw = Window.orderBy("_bucket")
    edge = edge.select(F.col("_bucket"), step("_edge").over(bw).alias("_cross"))
    out = inner.join(F.broadcast(edge), "_bucket", "left")
    inside = F.col(f"_in_{key}").isNotNull()
    for c in fetch:
        out = out.withColumn(f"{direction}_{c}",
                             F.when(inside, F.col(f"_in_{c}")).otherwise(F.col(f"_cross.{c}")))
    return out.drop("_bucket", "_cross", *[f"_in_{c}" for c in fetch])
