"""Rollups: named aggregate measures grouped by a key, and attaching them to a parent.

A rollup is one ``groupBy(key).agg(...)`` with every measure of a table, so the
table is scanned and shuffled once.  Spark aggregates each map partition
before the shuffle (partial aggregation), so a key that holds a large share of
the rows reaches the reducer as one partial row per map task: hot keys need
no salting here.  Every measure must be algebraic (count, sum, mean, max...)
for that to hold, and so for the same definitions to run as streaming state.

``attach`` left-joins rollups (one row per key) onto a parent table.  The
rollups come out hash-partitioned on the key, so the joins reuse that
partitioning and only the parent is shuffled; because every rollup has one
row per key, the joins cannot fan out and keep the parent's row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame


def rollup(df: DataFrame, key: str | Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """One row per distinct key (NULL keys form one group): the key, then the measures."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def attach(parent: DataFrame, rollups: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join each rollup onto ``parent`` by ``key``, in order.

    Parent rows without a match get NULL in every rollup column, counts too.
    Rollup rows whose key is NULL or absent from the parent are dropped.
    """
    out = parent
    for child in rollups:
        columns = out.columns + [c for c in child.columns if c != key]
        out = out.join(child, key, "left").select(*columns)
    return out
