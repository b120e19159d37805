"""Evaluation of any table of labels and scores: classes, accuracy, confusion matrix, ROC AUC.

Every metric starts from one aggregate: rows grouped by distinct score with
their positive and negative counts (combined map-side, so many rows sharing a
score cost nothing extra).  The confusion matrix and accuracy are sums over
that aggregate.

The exact ROC AUC is the Mann-Whitney statistic with half credit for ties:

    AUC = sum over scores s of pos(s) * (neg(< s) + neg(s) / 2) / (P * N)

``neg(< s)`` is a running sum in score order.  A window over all distinct
scores would put them in a single task, so the scores are cut into buckets
at approximate quantiles (only the cut points reach the driver, at most
``buckets`` numbers); each bucket is ranked in its own task, and the negatives
of all lower buckets come from a table with one row per bucket.  The
numerator is summed as an exact integer (doubled to keep the half credit
whole), so the result does not depend on partitioning.  Infinite scores rank at
the ends, and NaN above everything, as Spark sorts it.

The binned AUC replaces each score by its quantile bin (at most ``bins``
distinct thresholds) and then computes the same statistic over at most
``bins`` rows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.session import checkpoint_root

POSITIVE = 1
NEGATIVE = 0


def predicted_class(score: str | Column, threshold: float = 0.5) -> Column:
    """1 when the score is greater than the threshold, else 0 (a tie goes to 0)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > threshold, 1).otherwise(0)


def per_score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score (NULL included): rows, positives and negatives."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == POSITIVE).alias("pos"),
        F.count_if(F.col(label) == NEGATIVE).alias("neg"),
    )


def _confusion_from_counts(counts: DataFrame, threshold: float) -> DataFrame:
    high = F.coalesce(F.col("score") > threshold, F.lit(False))
    zero = F.lit(0).cast("bigint")
    return counts.agg(
        F.coalesce(F.sum("rows"), zero).alias("__rows"),
        F.coalesce(F.sum(F.when(~high, F.col("neg"))), zero).alias("tn"),
        F.coalesce(F.sum(F.when(high, F.col("neg"))), zero).alias("fp"),
        F.coalesce(F.sum(F.when(~high, F.col("pos"))), zero).alias("fn"),
        F.coalesce(F.sum(F.when(high, F.col("pos"))), zero).alias("tp"),
    ).withColumn(
        "accuracy",
        F.when(F.col("__rows") > 0, (F.col("tn") + F.col("tp")) / F.col("__rows")),
    )


def confusion_matrix(
    scored: DataFrame, label: str = "label", score: str = "score", threshold: float = 0.5
) -> DataFrame:
    """One row: tn, fp, fn, tp of the predicted class against the label; empty cells are 0."""
    return _confusion_from_counts(per_score_counts(scored, label, score), threshold).select(
        "tn", "fp", "fn", "tp"
    )


def accuracy(
    scored: DataFrame, label: str = "label", score: str = "score", threshold: float = 0.5
) -> DataFrame:
    """One row: the share of rows whose predicted class equals the label (NULL without rows)."""
    return _confusion_from_counts(per_score_counts(scored, label, score), threshold).select(
        "accuracy"
    )


def _cut_points(values: DataFrame, column: str, pieces: int, accuracy: int) -> list[float]:
    """Up to ``pieces - 1`` increasing approximate quantiles of ``column`` (driver gets only these)."""
    if pieces <= 1:
        return []
    probs = [i / pieces for i in range(1, pieces)]
    finite = values.where(F.abs(column) < float("inf"))
    row = finite.agg(F.percentile_approx(column, probs, accuracy).alias("cuts")).first()
    cuts = row["cuts"] if row is not None else None
    return sorted({float(c) for c in cuts}) if cuts else []


def _bucketize(df: DataFrame, column: str, cuts: list[float], output: str) -> DataFrame:
    """Bucket index of ``column`` between consecutive cut points (one bucket without cuts); NaN comes last."""
    if not cuts:
        return df.withColumn(output, F.lit(0.0))
    splits = [float("-inf")] + cuts + [float("inf")]
    return Bucketizer(splits=splits, inputCol=column, outputCol=output, handleInvalid="keep").transform(df)


def _auc_from_ordered_groups(groups: DataFrame, order: str, partition: str | None) -> DataFrame:
    """Doubled Mann-Whitney numerator per group, given the negatives of lower partitions."""
    if partition is None:
        window = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    else:
        window = Window.partitionBy(partition).orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
    below = F.coalesce(F.sum("neg").over(window), F.lit(0).cast("bigint"))
    return groups.withColumn("__neg_below", below)


def doubled_wins(pos: str, below: Column, neg: str) -> Column:
    """Twice the pairs that positives of one score win, ties half; exact up to 10**18 rows."""
    return F.col(pos).cast("decimal(18,0)") * (F.lit(2) * below + F.col(neg)).cast("decimal(19,0)")


def auc_value(numerator: Column, pos: Column, neg: Column) -> Column:
    """ROC AUC from the sum of ``doubled_wins`` and the size of both classes; NULL if one is absent."""
    return F.when(
        (pos > 0) & (neg > 0),
        numerator.cast("double") / (F.lit(2.0) * pos.cast("double") * neg.cast("double")),
    )


def _ranked_counts(counts: DataFrame, buckets: int, accuracy: int) -> DataFrame:
    """Per-score counts with the negatives below each score: ``__neg_lower`` + ``__neg_below``.

    Rows with a NULL score keep zero for both (they take no part in the AUC).
    """
    valid = counts.where(F.col("score").isNotNull()).withColumn("score", F.col("score").cast("double"))
    cuts = _cut_points(valid, "score", buckets, accuracy)
    within = _auc_from_ordered_groups(_bucketize(valid, "score", cuts, "__bucket"), "score", "__bucket")
    bucket_totals = within.groupBy("__bucket").agg(F.sum("neg").alias("__bucket_neg"))
    lower = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``buckets`` rows: one ordered window over them is a bounded, single-task step.
    offsets = bucket_totals.select(
        "__bucket",
        F.coalesce(F.sum("__bucket_neg").over(lower), F.lit(0).cast("bigint")).alias("__neg_lower"),
    )
    columns = ["score", "rows", "pos", "neg", "__neg_lower", "__neg_below"]
    ranked = within.join(F.broadcast(offsets), "__bucket").select(*columns)
    unscored = counts.where(F.col("score").isNull()).select(
        F.col("score").cast("double").alias("score"),
        "rows",
        "pos",
        "neg",
        F.lit(0).cast("bigint").alias("__neg_lower"),
        F.lit(0).cast("bigint").alias("__neg_below"),
    )
    return ranked.unionByName(unscored)


def _summary(counts: DataFrame, threshold: float, buckets: int, accuracy: int = 10000) -> DataFrame:
    """One row with accuracy, roc_auc, tn, fp, fn, tp: a single aggregate over the ranked counts."""
    ranked = _ranked_counts(counts, buckets, accuracy)
    scored = F.col("score").isNotNull()
    high = F.coalesce(F.col("score") > threshold, F.lit(False))
    zero = F.lit(0).cast("bigint")
    term = doubled_wins("pos", F.col("__neg_lower") + F.col("__neg_below"), "neg")
    totals = ranked.agg(
        F.sum(F.when(scored, term)).alias("__num"),
        F.sum(F.when(scored, F.col("pos"))).alias("__pos"),
        F.sum(F.when(scored, F.col("neg"))).alias("__neg"),
        F.coalesce(F.sum("rows"), zero).alias("__rows"),
        F.coalesce(F.sum(F.when(~high, F.col("neg"))), zero).alias("tn"),
        F.coalesce(F.sum(F.when(high, F.col("neg"))), zero).alias("fp"),
        F.coalesce(F.sum(F.when(~high, F.col("pos"))), zero).alias("fn"),
        F.coalesce(F.sum(F.when(high, F.col("pos"))), zero).alias("tp"),
    )
    return totals.select(
        F.when(F.col("__rows") > 0, (F.col("tn") + F.col("tp")) / F.col("__rows")).alias("accuracy"),
        auc_value(F.col("__num"), F.col("__pos"), F.col("__neg")).alias("roc_auc"),
        "tn",
        "fp",
        "fn",
        "tp",
    )


def exact_roc_auc_from_counts(counts: DataFrame, buckets: int = 1024, accuracy: int = 10000) -> DataFrame:
    """One row ``roc_auc`` from per-score counts (see the module notes); NULL if a class is absent."""
    return _summary(counts, 0.5, buckets, accuracy).select("roc_auc")


def exact_roc_auc(scored: DataFrame, label: str = "label", score: str = "score", buckets: int = 1024) -> DataFrame:
    """One row: exact ROC AUC of ``score`` against ``label`` with half credit for ties."""
    return exact_roc_auc_from_counts(per_score_counts(scored, label, score), buckets)


def binned_roc_auc(
    scored: DataFrame, label: str = "label", score: str = "score", bins: int = 1000, accuracy: int = 100000
) -> DataFrame:
    """One row ``roc_auc_approx``: ROC AUC over at most ``bins`` quantile bins of the score."""
    rows = scored.where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("score"), F.col(label).alias("label")
    )
    cuts = _cut_points(rows, "score", bins, accuracy)
    binned = _bucketize(rows, "score", cuts, "__bin")
    per_bin = binned.groupBy("__bin").agg(
        F.count_if(F.col("label") == POSITIVE).alias("pos"),
        F.count_if(F.col("label") == NEGATIVE).alias("neg"),
    )
    # At most ``bins`` rows: one ordered window over them is a bounded, single-task step.
    ordered = _auc_from_ordered_groups(per_bin, "__bin", None)
    term = doubled_wins("pos", F.col("__neg_below"), "neg")
    totals = ordered.agg(
        F.sum(term).alias("__num"),
        F.sum("pos").alias("__pos"),
        F.sum("neg").alias("__neg"),
    )
    return totals.select(auc_value(F.col("__num"), F.col("__pos"), F.col("__neg")).alias("roc_auc_approx"))


def score_metrics(
    scored: DataFrame,
    label: str = "label",
    score: str = "score",
    threshold: float = 0.5,
    buckets: int = 1024,
) -> DataFrame:
    """One row: accuracy, roc_auc, tn, fp, fn, tp, all from one per-score aggregate of the rows.

    The per-score aggregate is checkpointed to the shared checkpoint folder: it
    is read twice (cut points, then ranks and cells in one final aggregate), and
    the scoring lineage behind it is neither recomputed nor kept.
    """
    checkpoint_root(scored.sparkSession)
    counts = per_score_counts(scored, label, score).checkpoint(eager=True)
    return _summary(counts, threshold, buckets)
