"""Report jobs over the credit tables: data quality, key skew, profiles and default rates.

Each takes (spark, folder) and returns one lazy DataFrame.  Per-table results
are computed by the generic checks in ``credence.operators`` and stacked with
``unionByName``, so one action runs every table's check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators import profile, quality
from credence.plans import credit
from credence.plans.jobs import ALL_TABLES, CLIENT_HISTORY, run_feature_table
from credence.sources.catalog import load_catalog, load_table


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _named(df: DataFrame, table: str, *columns: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), *columns)


# Which rows of each history table are dated after the application: a
# positive day or month offset.  A NULL offset is not late.
def late_tests() -> dict[str, Column]:
    return {
        "bureau": F.col("DAYS_CREDIT_UPDATE") > 0,
        "previous_application": F.col("DAYS_DECISION") > 0,
        "installments_payments": (F.col("DAYS_ENTRY_PAYMENT") > 0) | (F.col("DAYS_INSTALMENT") > 0),
        "pos_cash_balance": F.col("MONTHS_BALANCE") > 0,
        "credit_card_balance": F.col("MONTHS_BALANCE") > 0,
        "bureau_balance": F.col("MONTHS_BALANCE") > 0,
    }


HISTORY_TABLES = CLIENT_HISTORY + ("bureau_balance",)

# The status columns the rollups match exactly, and the values they count.
COUNTED_STATUSES = [
    ("bureau", "CREDIT_ACTIVE", ("Active", "Closed", "Bad debt")),
    ("bureau_balance", "STATUS", ("1", "2", "3", "4", "5")),
    ("previous_application", "NAME_CONTRACT_STATUS", ("Approved", "Refused", "Canceled")),
    ("pos_cash_balance", "NAME_CONTRACT_STATUS", ("Active", "Completed")),
    ("credit_card_balance", "NAME_CONTRACT_STATUS", ("Active",)),
]


def run_orphan_history_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per history table: rows the client join drops for a NULL or unknown parent key."""
    t = load_catalog(spark, folder)
    parts = [
        _named(
            quality.orphan_counts(t[name], "SK_ID_CURR", t["application"]),
            name,
            "total_rows",
            "null_key_rows",
            "unknown_key_rows",
        )
        for name in CLIENT_HISTORY
    ]
    parts.append(
        _named(
            quality.orphan_counts(t["bureau_balance"], "SK_ID_BUREAU", t["bureau"]),
            "bureau_balance",
            "total_rows",
            "null_key_rows",
            "unknown_key_rows",
        )
    )
    return _stack(parts)


def run_duplicate_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: all rows, distinct rows and rows that exactly repeat another."""
    t = load_catalog(spark, folder)
    return _stack(
        [
            _named(quality.repeat_counts(t[name]), name, "total_rows", "distinct_rows", "repeated_rows")
            for name in ALL_TABLES
        ]
    )


def run_late_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per history table: all rows and rows dated after the application."""
    t = load_catalog(spark, folder, HISTORY_TABLES)
    return _stack(
        [
            _named(quality.count_matching(t[name], test), name, "total_rows", "late_rows")
            for name, test in late_tests().items()
        ]
    )


def run_status_variant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored status spellings with their row counts and whether a rollup counts them."""
    t = load_catalog(spark, folder, [name for name, _, _ in COUNTED_STATUSES])
    return _stack(
        [
            quality.value_spellings(t[name], column, counted).select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                "row_count",
                "matched",
            )
            for name, column, counted in COUNTED_STATUSES
        ]
    )


def run_heaviest_history_clients(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per client-keyed history table: the ``k`` clients with most rows and their share."""
    t = load_catalog(spark, folder, CLIENT_HISTORY)
    return _stack(
        [
            _named(
                quality.heaviest_keys(t[name], "SK_ID_CURR", k),
                name,
                "rank",
                "SK_ID_CURR",
                "row_count",
                "share",
            )
            for name in CLIENT_HISTORY
        ]
    )


def run_clients_without_history(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants with no row in any client-keyed history table."""
    t = load_catalog(spark, folder, ("application",) + CLIENT_HISTORY)
    seen = _stack(
        [quality.distinct_keys_without_nulls(t[name], "SK_ID_CURR") for name in CLIENT_HISTORY]
    )
    return t["application"].select("SK_ID_CURR", "TARGET").join(seen, "SK_ID_CURR", "left_anti")


def run_approx_distinct_history_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Per history table: estimated distinct clients (credits for bureau_balance)."""
    t = load_catalog(spark, folder, HISTORY_TABLES)
    parts = [
        _named(profile.approx_distinct(t[name], "SK_ID_CURR"), name, "distinct_keys")
        for name in CLIENT_HISTORY
    ]
    parts.append(
        _named(profile.approx_distinct(t["bureau_balance"], "SK_ID_BUREAU"), "bureau_balance", "distinct_keys")
    )
    return _stack(parts)


def run_delinquency_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month offset: credit-months, late and severely late months, late share."""
    months = load_table(spark, folder, "bureau_balance").where(F.col("MONTHS_BALANCE").isNotNull())
    return (
        months.groupBy("MONTHS_BALANCE")
        .agg(
            F.count(F.lit(1)).alias("credit_months"),
            F.count_if(credit.is_late_status("STATUS")).alias("late_months"),
            F.count_if(credit.is_severe_status("STATUS")).alias("severe_months"),
        )
        .withColumn("late_share", F.col("late_months") / F.col("credit_months"))
    )


def _default_rates(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("clients"), F.count_if(F.col("TARGET") == 1).alias("defaults"))
        .withColumn("default_rate", F.col("defaults") / F.col("clients"))
    )


def run_target_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per stored value (NULL included) of each encoded category column."""
    application = load_table(spark, folder, "application")
    cells = application.select(
        "TARGET",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                    for c in credit.CATEGORICAL_COLUMNS
                ]
            )
        ).alias("cell"),
    ).select("cell.column_name", "cell.value", "TARGET")
    return _default_rates(cells, "column_name", "value")


def run_default_rate_by_delinquency_band(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate of applicants by the worst bureau lateness band they reached (NULL: none)."""
    t = load_catalog(spark, folder, ("application", "bureau", "bureau_balance"))
    bands = credit.bureau_rollup(t["bureau"], t["bureau_balance"]).select(
        "SK_ID_CURR", F.col("bureau_bb_max_dpd").alias("band")
    )
    applicants = t["application"].select("SK_ID_CURR", "TARGET").join(bands, "SK_ID_CURR", "left")
    return _default_rates(applicants, "band")


def run_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature-table column: filled and missing counts, minimum, maximum and mean."""
    return profile.column_profile(run_feature_table(spark, folder))


def run_approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of the 85 feature columns."""
    features = run_feature_table(spark, folder)
    columns = [c for c in features.columns if c not in (credit.CLIENT_KEY, credit.LABEL)]
    return profile.approx_quantiles(features, columns)


def utilization_band(utilization: Column) -> Column:
    """A readable band of a client's highest card utilization (balance over limit)."""
    return (
        F.when(utilization.isNull(), F.lit("no usable card limit"))
        .when(utilization < 0.3, F.lit("under 30%"))
        .when(utilization < 0.7, F.lit("30% to 70%"))
        .when(utilization <= 1.0, F.lit("70% to 100%"))
        .otherwise(F.lit("over the limit"))
    )


def run_default_rate_by_utilization_band(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate of applicants by the highest card utilization they reached in any card-month."""
    t = load_catalog(spark, folder, ("application", "credit_card_balance"))
    cards = credit.credit_card_rollup(t["credit_card_balance"]).select("SK_ID_CURR", "cc_max_utilization")
    applicants = t["application"].select("SK_ID_CURR", "TARGET").join(cards, "SK_ID_CURR", "left")
    banded = applicants.withColumn("utilization_band", utilization_band(F.col("cc_max_utilization")))
    return _default_rates(banded, "utilization_band")


def run_instalment_lateness_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per 30-day period of the due date: payment records, unpaid, late, and the mean delay."""
    payments = credit.with_payment_behaviour(load_table(spark, folder, "installments_payments"))
    month = F.floor(F.col("DAYS_INSTALMENT") / 30).cast("int")
    return (
        payments.where(F.col("DAYS_INSTALMENT").isNotNull())
        .groupBy(month.alias("instalment_month"))
        .agg(
            F.count(F.lit(1)).alias("payment_records"),
            F.count_if(F.col("DAYS_ENTRY_PAYMENT").isNull()).alias("unpaid_records"),
            F.count_if(F.col("payment_delay_days") > 0).alias("late_records"),
            F.avg("payment_delay_days").alias("mean_delay_days"),
        )
    )
