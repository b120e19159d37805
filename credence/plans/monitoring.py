"""Which feature columns separate defaulters, and which have moved between two snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators import metrics
from credence.operators.profile import long_form
from credence.operators.ranking import quantiles, with_totals_below
from credence.plans import credit, reference_sql
from credence.plans.jobs import run_feature_table
from credence.session import staged

#: Quantiles compared between snapshots, in percent.
PERCENTS = (1, 25, 50, 75, 99)
#: What ``run_single_feature_auc`` returns, in the SQL of the tests' engine.
SINGLE_FEATURE_AUC_SQL = f"""WITH features AS ({reference_sql("feature_table")}),
wide AS (SELECT TARGET, CAST(COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET)) AS DOUBLE) FROM features),
cells AS (
    SELECT column_name, value, TARGET FROM wide UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE TARGET)))
),
counts AS (
    SELECT column_name, value, count(*) AS n,
        count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET = 0) AS neg
    FROM cells WHERE value IS NOT NULL GROUP BY column_name, value
),
ranked AS (
    SELECT *, sum(neg) OVER (PARTITION BY column_name ORDER BY value) - neg AS below FROM counts
),
scored AS (
    SELECT column_name, sum(n) AS n, sum(pos) AS pos, sum(pos * (below + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc
    FROM ranked GROUP BY column_name
)
SELECT names.column_name, CAST(coalesce(n, 0) AS BIGINT) AS filled_rows, CAST(coalesce(pos, 0) AS BIGINT) AS filled_defaults, roc_auc
FROM (SELECT DISTINCT column_name FROM cells) names LEFT JOIN scored USING (column_name)"""


def feature_columns(features: DataFrame) -> list[str]:
    """The columns that describe a client, without key and label."""
    return [name for name in features.columns if name not in (credit.CLIENT_KEY, credit.LABEL)]


def single_feature_auc(features: DataFrame) -> DataFrame:
    """Per feature column, how well it alone ranks defaulters above the rest.

    column_name, filled_rows, filled_defaults, and roc_auc over the rows where
    the column is filled: the exact share of (defaulter, other) pairs in which
    the defaulter has the higher value, ties counting one half.  Below 0.5, low
    values point to default.  NULL where one of the two kinds is absent.
    """
    columns = feature_columns(features)
    cells = long_form(features, columns, keep=[credit.LABEL])
    label = F.col(credit.LABEL)
    counts = cells.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(label == metrics.POSITIVE).alias("pos"),
        F.count_if(label == metrics.NEGATIVE).alias("neg"),
    )
    counts = staged(counts, "value-counts")
    ranked = with_totals_below(counts.where("value IS NOT NULL"), "column_name", "value", ["neg"])
    wins = ranked.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum(metrics.doubled_wins("pos", F.col("neg_below"), "neg")).alias("wins"),
    )
    # A column without any value still has a row.
    names = counts.select("column_name").distinct()
    return names.join(wins, "column_name", "left").select(
        "column_name",
        F.coalesce("rows", F.lit(0)).alias("filled_rows"),
        F.coalesce("pos", F.lit(0)).alias("filled_defaults"),
        metrics.auc_value(F.col("wins"), F.col("pos"), F.col("neg")).alias("roc_auc"),
    )


def feature_drift(old: DataFrame, new: DataFrame, tolerance: float = 0.125) -> DataFrame:
    """Per feature column of two snapshots: filled rows and exact quantiles in each, and whether it ``moved``.

    A column has moved if a quantile changed by more than ``tolerance`` times
    the distance between the old 1% and 99% quantiles, or if only one snapshot
    has values.
    """
    columns = feature_columns(new)
    sides = [long_form(side, columns).withColumn("side", F.lit(name)) for name, side in (("old", old), ("new", new))]
    cells = sides[0].unionByName(sides[1]).withColumn("of", F.concat_ws(" ", "side", "column_name"))
    found = staged(quantiles(cells, "of", "value", PERCENTS), "snapshot-quantiles")
    names = new.sparkSession.createDataFrame([(name,) for name in columns], "column_name string")
    for side in ("old", "new"):
        part = found.select(
            F.col("of"), F.col("count").alias(f"{side}_count"), F.col("quantiles").alias(f"{side}_quantiles")
        )
        names = names.join(part, F.concat(F.lit(f"{side} "), "column_name") == F.col("of"), "left").drop("of")
    before, after = F.col("old_quantiles"), F.col("new_quantiles")
    allowed = (before[len(PERCENTS) - 1] - before[0]) * tolerance
    apart = F.exists(F.zip_with(after, before, lambda a, b: F.abs(a - b)), lambda distance: distance > allowed)
    return names.select(
        "column_name",
        F.coalesce("old_count", F.lit(0)).alias("old_count"),
        F.coalesce("new_count", F.lit(0)).alias("new_count"),
        "old_quantiles",
        "new_quantiles",
        F.when(before.isNull() | after.isNull(), before.isNull() != after.isNull()).otherwise(apart).alias("moved"),
    )


def run_single_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of every feature column by itself."""
    return single_feature_auc(run_feature_table(spark, folder))
