"""Reduce repeated and re-analysed rows to one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: str | Column | Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    The choice is made with ``max_by`` in an aggregate that combines before its
    shuffle, so each task keeps one candidate per key before the shuffle (map-side combine); a key that holds a
    large share of all rows is collapsed before it reaches a single reducer.
    ``order`` may be several columns; they are compared left to right with nulls
    lowest, so a null order value loses to any known one but still yields a row.
    Only ``columns`` (default: all) are carried through the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, (str, Column)) else list(order)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in orders]
    carried = list(columns) if columns is not None else df.columns
    payload = [c for c in carried if c not in keys]
    # Nulls compare lowest inside a struct ordering, and the struct itself is never null.
    ordering = F.struct(*[F.struct(o.isNotNull().alias("known"), o.alias("v")) for o in order_cols])
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in payload]), ordering).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_best").getField(c).alias(c) for c in payload])
