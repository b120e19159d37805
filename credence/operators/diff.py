"""Per-key comparison of two versions of a keyed table.

Both versions have one row per key, so a full outer join on the key cannot fan
out; it shuffles each side once by key.  Values compare exactly and null-safely
(NULL equals NULL, NULL differs from any value, NaN equals NaN), column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """key, change ('added', 'removed', 'changed') and changed_columns (table order).

    Keys whose rows are identical in both versions get no row; changed_columns
    is empty for added and removed keys.
    """
    columns = [c for c in new.columns if c != key]
    o = old.select(F.col(key), F.lit(True).alias("__in_old"), *[F.col(c).alias(f"o__{c}") for c in columns])
    n = new.select(F.col(key), F.lit(True).alias("__in_new"), *[F.col(c).alias(f"n__{c}") for c in columns])
    joined = o.join(n, key, "full_outer")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"o__{c}").eqNullSafe(F.col(f"n__{c}")), F.lit(c)) for c in columns]),
        lambda name: name.isNotNull(),
    )
    change = (
        F.when(F.col("__in_old").isNull(), F.lit("added"))
        .when(F.col("__in_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    both = F.col("__in_old").isNotNull() & F.col("__in_new").isNotNull()
    out = joined.select(
        F.col(key),
        change.alias("change"),
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
