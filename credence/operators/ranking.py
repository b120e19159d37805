"""Exact ranks within many groups at once, without a task per group.

The rows of all groups are dealt by ranges of (group, value), so a large group
is cut into many pieces and small ones share a task.  Each piece is summed in
value order by itself; what lies in the lower pieces of the same group comes
from a table with one row per group and piece.  Equal values should be one row
with their counts, which Spark combines before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.session import staged


def with_totals_below(counts: DataFrame, group: str, value: str, sums: Sequence[str]) -> DataFrame:
    """``counts`` with ``<name>_below`` for each of ``sums``: its total over the group's rows with a smaller value.

    ``counts`` has one row per group and value; neither is NULL.
    """
    pieces = staged(
        counts.repartitionByRange(group, value).withColumn("piece", F.spark_partition_id()), "ranked-pieces"
    )
    inside = Window.partitionBy(group, "piece").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy(group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    totals = pieces.groupBy(group, "piece").agg(*[F.sum(name).alias(name) for name in sums])
    offsets = totals.select(group, "piece", *[F.coalesce(F.sum(n).over(lower), none).alias(f"{n}_lower") for n in sums])
    ranked = pieces.select("*", *[F.coalesce(F.sum(n).over(inside), none).alias(f"{n}_inside") for n in sums])
    return ranked.join(offsets, [group, "piece"]).select(
        *counts.columns, *[(F.col(f"{n}_lower") + F.col(f"{n}_inside")).alias(f"{n}_below") for n in sums]
    )


def quantiles(values: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Per group: ``count`` of the non-NULL values and their exact ``quantiles``, one for each of ``percents``.

    A quantile is the smallest value that at least so many percent of the
    values do not exceed.  Groups without values have no row.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("rows"))
    ranked = with_totals_below(counts, group, value, ["rows"])
    totals = counts.groupBy(group).agg(F.sum("rows").alias("count"))
    # In whole numbers, so that no rank is missed by rounding.
    reached, before = (F.col("rows_below") + F.col("rows")) * 100, F.col("rows_below") * 100
    wanted = [F.col("count") * percent for percent in percents]
    found = [F.max(F.when((before < w) & (reached >= w), F.col(value))) for w in wanted]
    return ranked.join(totals, group).groupBy(group, "count").agg(F.array(*found).alias("quantiles"))
