"""Data-quality checks on any table: orphan keys, exact repeats, value spellings, key skew.

Each check pre-aggregates before it shuffles or joins: rows are first counted
per key (combined map-side, so a key holding a third of the table costs one
partial row per map task), and only those per-key counts meet the parent
table.  No check collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("bigint"))


def orphan_counts(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """One row: total_rows, null_key_rows and unknown_key_rows of ``child``.

    A row is unknown when its non-NULL key does not occur in ``parent``.  The
    child is reduced to one row per key before the join, and the parent to its
    distinct keys, so neither side can fan out or skew the join.
    """
    parent_key = parent_key or key
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    known = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    known = known.withColumn("__known", F.lit(True))
    joined = per_key.join(known, key, "left")
    return joined.agg(
        _zero_if_null(F.sum("__rows")).alias("total_rows"),
        _zero_if_null(F.sum(F.when(F.col(key).isNull(), F.col("__rows")))).alias("null_key_rows"),
        _zero_if_null(
            F.sum(F.when(F.col(key).isNotNull() & F.col("__known").isNull(), F.col("__rows")))
        ).alias("unknown_key_rows"),
    )


def repeat_counts(df: DataFrame) -> DataFrame:
    """One row: total_rows, distinct_rows and repeated_rows, rows equal in every column being one.

    NULL equals NULL here, as in grouping.  Identical rows are combined before
    the shuffle, so a row repeated very often does not skew it.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return per_row.agg(
        _zero_if_null(F.sum("__copies")).alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def count_matching(df: DataFrame, condition: Column) -> DataFrame:
    """One row: total_rows and late_rows, the rows where ``condition`` is true (NULL is not)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(condition, F.lit(False))).alias("late_rows"),
    )


def value_spellings(df: DataFrame, column: str, counted: Sequence[str]) -> DataFrame:
    """Each stored value of ``column`` (NULL included) with its row count and whether it is counted."""
    return (
        df.groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("matched", F.coalesce(F.col("value").isin(*counted), F.lit(False)))
    )


def heaviest_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` non-NULL keys with the most rows: rank, key, row_count and share of all rows.

    The per-key counts are combined map-side, the top ``k`` is taken with a
    distributed ordered limit (each partition keeps its own top ``k``), and the
    table total travels as one extra row beside them, so the share needs no
    join: the windows below see at most ``k + 1`` rows.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    top = (
        per_key.where(F.col(key).isNotNull())
        .orderBy(F.col("row_count").desc(), F.col(key).asc())
        .limit(k)
        .withColumn("__is_total", F.lit(False))
    )
    total = per_key.agg(F.sum("row_count").alias("row_count")).select(
        F.lit(None).cast(df.schema[key].dataType).alias(key), "row_count", F.lit(True).alias("__is_total")
    )
    everything = Window.partitionBy(F.lit(0))
    with_total = top.unionByName(total).withColumn(
        "__total", F.max(F.when(F.col("__is_total"), F.col("row_count"))).over(everything)
    )
    order = Window.orderBy(F.col("row_count").desc(), F.col(key).asc())
    return with_total.where(~F.col("__is_total")).select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col(key),
        F.col("row_count"),
        (F.col("row_count") / F.col("__total")).alias("share"),
    )


def distinct_keys_without_nulls(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys (deduplicated map-side first)."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()
