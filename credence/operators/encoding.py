"""Category vocabularies: fit them as a table, apply them by key lookup.

A vocabulary has one row per (column_name, value) with the value's row count
and its index: 0 for the most frequent value, ties going to the smaller string
in binary (code point) order.  NULL gets no entry.  Encoding maps a value to
its index, and NULL or a value the vocabulary lacks to k, the column's number
of entries, so indices never depend on the rows being encoded and a stored
vocabulary keeps them stable across snapshots.

The fit is one pass: the columns are unpivoted and counted with partial
aggregation, so skewed categories are combined before the shuffle.  Only the
ranking window sees one column's distinct values together, which are bounded
by the category's domain, not by the data.

Encoding joins each column to its slice of the vocabulary, at any size; Spark
plans those joins from their sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VOCABULARY_COLUMNS = ["column_name", "value", "value_count", "value_index"]


def index_column_name(column: str) -> str:
    """The encoded column's name: the lower-case input name plus ``_index``."""
    return f"{column.lower()}_index"


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value, value_count (bigint), value_index (int) for every non-NULL value."""
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    counts = (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("value_count"))
    )
    rank = Window.partitionBy("column_name").orderBy(
        F.col("value_count").desc(), F.col("value").asc()
    )
    return counts.withColumn("value_index", (F.row_number().over(rank) - 1).cast("int")).select(
        *VOCABULARY_COLUMNS
    )


def vocabulary_sizes(vocabulary: DataFrame) -> dict[str, int]:
    """Entries per column (one small aggregate; at most one row per encoded column)."""
    rows = vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).alias("k")).collect()
    return {row["column_name"]: int(row["k"]) for row in rows}


def encode(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str], key: str, drop_inputs: bool = True
) -> DataFrame:
    """Append ``<column>_index`` (double) for each column; optionally drop the inputs.

    ``key`` names the column that tells the rows apart.

    Each column is left-joined to its slice of the vocabulary.  A stored
    vocabulary's size is known to Spark, which then broadcasts it if it is small.
    """
    sizes = vocabulary_sizes(vocabulary)
    # A NULL matches nothing; with keys of their own, rows without a value spread over all tasks of a shuffled join.
    nowhere = F.concat(F.lit("\u0000"), F.xxhash64(key).cast("string"))
    out = df
    for column in columns:
        value, index = f"__vocab_value_{column}", f"__vocab_index_{column}"
        lookup = vocabulary.where(F.col("column_name") == column).select(
            F.col("value").alias(value), F.col("value_index").alias(index)
        )
        out = out.join(lookup, F.coalesce(F.col(column).cast("string"), nowhere) == F.col(value), "left")
        filled = F.coalesce(F.col(index), F.lit(sizes.get(column, 0))).cast("double")
        out = out.withColumn(index_column_name(column), filled).drop(value, index)
    return out.drop(*columns) if drop_inputs else out
