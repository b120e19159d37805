"""Jobs over a folder of stored tables: each takes (spark, folder) and returns a DataFrame.

Every job reads the tables it needs with a validated load (a schema check, no
Spark job) and returns a lazy DataFrame; nothing is collected.  They are the
entry points a scheduler or notebook calls; the functions they compose live in
``credence.plans.credit`` and the generic operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credence.plans import credit
from credence.sources.catalog import catalog_summary, load_catalog, load_table

CLIENT_HISTORY = (
    "bureau",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)
ALL_TABLES = (
    "application",
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)


def _tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return load_catalog(spark, folder, names or ALL_TABLES)


# ------------------------------------------------------------------ loading


def run_validated_load(spark: SparkSession, folder: str) -> DataFrame:
    """The application table checked against its contract and projected to it."""
    return load_table(spark, folder, "application")


def run_catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validated loads of all seven tables, summarised as name, rows and contract columns."""
    return catalog_summary(load_catalog(spark, folder))


# ------------------------------------------------------------------ row level


def run_delinquency_band(spark: SparkSession, folder: str) -> DataFrame:
    return credit.with_delinquency_band(load_table(spark, folder, "bureau_balance"))


def run_payment_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    return credit.with_payment_behaviour(load_table(spark, folder, "installments_payments")).select(
        "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "payment_delay_days", "payment_shortfall"
    )


def run_card_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return credit.with_card_utilization(load_table(spark, folder, "credit_card_balance")).select(
        "SK_ID_PREV",
        "SK_ID_CURR",
        "MONTHS_BALANCE",
        "AMT_BALANCE",
        "AMT_CREDIT_LIMIT_ACTUAL",
        "credit_utilization",
    )


# ------------------------------------------------------------------ rollups


def run_bureau_balance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return credit.bureau_balance_rollup(load_table(spark, folder, "bureau_balance"))


def run_bureau_history_join(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder, "bureau", "bureau_balance")
    return credit.bureau_history_join(t["bureau"], t["bureau_balance"])


def run_bureau_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder, "bureau", "bureau_balance")
    return credit.bureau_rollup(t["bureau"], t["bureau_balance"])


def run_previous_application_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return credit.previous_application_rollup(load_table(spark, folder, "previous_application"))


def run_installment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return credit.installment_rollup(load_table(spark, folder, "installments_payments"))


def run_pos_cash_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return credit.pos_cash_rollup(load_table(spark, folder, "pos_cash_balance"))


def run_credit_card_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return credit.credit_card_rollup(load_table(spark, folder, "credit_card_balance"))


def run_bureau_exposure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: bureau credit owed, credit count, late months, worst band, debt ratio."""
    t = _tables(spark, folder, "application", "bureau", "bureau_balance")
    bureau = credit.bureau_rollup(t["bureau"], t["bureau_balance"])
    joined = t["application"].select(credit.CLIENT_KEY).join(bureau, credit.CLIENT_KEY, "left")
    return joined.select(
        credit.CLIENT_KEY,
        "bureau_sum_credit",
        "bureau_sum_debt",
        "bureau_total_count",
        "bureau_bb_dpd_count",
        "bureau_bb_max_dpd",
        credit.guarded_ratio("bureau_sum_debt", "bureau_sum_credit").alias(
            "bureau_debt_to_credit_ratio"
        ),
    )


def run_client_feature_join(spark: SparkSession, folder: str) -> DataFrame:
    return credit.client_feature_join(_tables(spark, folder))


# ------------------------------------------------------------------ features


def run_encoder_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return credit.fit_category_vocabulary(load_table(spark, folder, "application"))


def run_categorical_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """The ten category columns as indices from vocabularies fitted on the same rows."""
    application = load_table(spark, folder, "application")
    vocabulary = credit.fit_category_vocabulary(application)
    encoded = credit.encode_categories(application, vocabulary)
    return encoded.select(
        credit.CLIENT_KEY, *[credit.index_column_name(c) for c in credit.CATEGORICAL_COLUMNS]
    )


def run_time_features(spark: SparkSession, folder: str) -> DataFrame:
    application = load_table(spark, folder, "application")
    return credit.time_features(application).select(
        credit.CLIENT_KEY, "age_years", "employment_years", "is_unemployed"
    )


def run_ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    joined = credit.client_feature_join(_tables(spark, folder))
    return credit.ratio_features(joined).select(
        credit.CLIENT_KEY,
        "credit_to_income_ratio",
        "annuity_to_income_ratio",
        "credit_to_goods_ratio",
        "prev_app_refusal_rate",
        "bureau_debt_to_credit_ratio",
    )


def run_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    return credit.feature_table(tables)

