"""Column profiles, approximate quantiles and approximate distinct counts.

Each profile is a single aggregation over the table in long form: the
columns are unpivoted into (column, value) cells inside the scan's stage and
grouped by column, so every partition keeps one partial aggregate per column
and the shuffle carries a few rows per partition.  Quantiles use Spark's
mergeable percentile sketch and distinct counts HyperLogLog++, so neither
sorts nor deduplicates the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_form(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(column_name, value) for every cell of ``columns``, values as doubles, next to the columns ``keep`` of its row.

    An ``unpivot`` runs as an in-stage expand: nothing is materialised, and the
    aggregations below keep one partial entry per column in each partition.
    """
    doubles = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    return doubles.unpivot(list(keep), list(columns), "column_name", "value")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """position, column_name, non_null_count, null_count, min_value, max_value, mean_value."""
    columns = list(columns or df.columns)
    profiles = (
        long_form(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("non_null_count"),
            (F.count(F.lit(1)) - F.count("value")).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
    )
    position = F.array_position(F.lit(columns), F.col("column_name")).cast("int")
    return profiles.select(position.alias("position"), *profiles.columns)


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
    accuracy: int = 1000,
) -> DataFrame:
    """column_name, q, value: approximate percentiles of each column's non-NULL values.

    The rank error is at most n / ``accuracy``; the value is NULL for a column
    without values.
    """
    qs = [float(q) for q in probabilities]
    sketches = (
        long_form(df, columns)
        .groupBy("column_name")
        .agg(F.percentile_approx("value", F.array(*[F.lit(q) for q in qs]), accuracy).alias("values"))
    )
    return sketches.select(
        "column_name",
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"),
        "values",
    ).select("column_name", "q", F.col("values")[F.col("i")].alias("value"))


def approx_distinct(df: DataFrame, column: str, relative_sd: float = 0.01) -> DataFrame:
    """One row: distinct_keys, an estimate of the distinct non-NULL values of ``column``."""
    return df.agg(F.approx_count_distinct(column, relative_sd).alias("distinct_keys"))
