"""The credit feature pipeline, declared on top of the generic operators.

Six history rollups (50 measures), the client assembly, and the feature
transforms that produce the 87-column numeric feature table:

    bureau_balance --rollup--> per credit --left join--> bureau --rollup--> per client --+
    previous_application, installments_payments, pos_cash_balance,                       |
    credit_card_balance -----------------------------rollup--> per client ---------------+--> attach
                                                                                              |
    application ------------------------------------------------------------------------------+
        --> encode categories --> time features --> ratio features --> feature table

Rollups aggregate before joining, so a client's histories never multiply each
other.  Status measures match stored values exactly: case and blanks count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.functions.credit import (
    credit_utilization,
    delinquency_band,
    guarded_ratio,
    is_late_status,
    is_not_employed,
    is_severe_status,
    payment_delay_days,
    payment_shortfall,
    safe_ratio,
    strict_ratio,
    years_from_days,
)
from credence.functions.exact import exact_mean, exact_sum
from credence.operators.encoding import encode, fit_vocabulary, index_column_name
from credence.session import staged
from credence.operators.rollup import attach, rollup

CLIENT_KEY = "SK_ID_CURR"
CREDIT_KEY = "SK_ID_BUREAU"
LABEL = "TARGET"

# The application columns encoded as category indices, in output order.
CATEGORICAL_COLUMNS = [
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
    "NAME_CONTRACT_TYPE",
    "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE",
    "OCCUPATION_TYPE",
    "ORGANIZATION_TYPE",
]


def _count_equal(column: str, value: str) -> Column:
    return F.count_if(F.col(column) == value)


def bureau_balance_measures() -> dict[str, Column]:
    """Per bureau credit: monthly records, late and severely late months, worst band."""
    return {
        "bb_months_count": F.count("MONTHS_BALANCE"),
        "bb_dpd_count": F.count_if(is_late_status("STATUS")),
        "bb_severe_dpd_count": F.count_if(is_severe_status("STATUS")),
        "bb_max_dpd_status": F.max(delinquency_band("STATUS")),
    }


def bureau_row_measures() -> dict[str, Column]:
    """Per client, over bureau credit rows: exposure, overdue amounts and status counts."""
    return {
        "bureau_sum_credit": exact_sum("AMT_CREDIT_SUM"),
        "bureau_sum_debt": exact_sum("AMT_CREDIT_SUM_DEBT"),
        "bureau_max_overdue_amt": F.max("AMT_CREDIT_MAX_OVERDUE"),
        "bureau_mean_overdue_amt": exact_mean("AMT_CREDIT_MAX_OVERDUE"),
        "bureau_max_overdue_days": F.max("CREDIT_DAY_OVERDUE"),
        "bureau_sum_prolongations": F.sum("CNT_CREDIT_PROLONG"),
        "bureau_total_count": F.count("SK_ID_BUREAU"),
        "bureau_active_count": _count_equal("CREDIT_ACTIVE", "Active"),
        "bureau_bad_debt_count": _count_equal("CREDIT_ACTIVE", "Bad debt"),
        "bureau_closed_count": _count_equal("CREDIT_ACTIVE", "Closed"),
    }


def bureau_month_measures() -> dict[str, Column]:
    """Per client, over its credits' monthly rollups (one per bureau row)."""
    return {
        "bureau_bb_total_months": F.sum("bb_months_count"),
        "bureau_bb_dpd_count": F.sum("bb_dpd_count"),
        "bureau_bb_severe_dpd_count": F.sum("bb_severe_dpd_count"),
        "bureau_bb_max_dpd": F.max("bb_max_dpd_status"),
    }


def bureau_measures() -> dict[str, Column]:
    """Per client, over bureau credits carrying their monthly rollup."""
    return {**bureau_row_measures(), **bureau_month_measures()}


def previous_application_measures() -> dict[str, Column]:
    return {
        "prev_app_total_count": F.count("SK_ID_PREV"),
        "prev_app_approved_count": _count_equal("NAME_CONTRACT_STATUS", "Approved"),
        "prev_app_refused_count": _count_equal("NAME_CONTRACT_STATUS", "Refused"),
        "prev_app_canceled_count": _count_equal("NAME_CONTRACT_STATUS", "Canceled"),
        "prev_app_mean_application_amt": exact_mean("AMT_APPLICATION"),
        "prev_app_mean_credit_amt": exact_mean("AMT_CREDIT"),
        "prev_app_mean_installments": F.avg("CNT_PAYMENT"),
        "prev_app_last_decision_days": F.max("DAYS_DECISION"),
    }


def installment_measures() -> dict[str, Column]:
    """Over payment records carrying payment_delay_days and payment_shortfall."""
    return {
        "inst_mean_delay_days": F.avg("payment_delay_days"),
        "inst_max_delay_days": F.max("payment_delay_days"),
        "inst_mean_shortfall": exact_mean("payment_shortfall"),
        "inst_mean_instalment_amt": exact_mean("AMT_INSTALMENT"),
        "inst_total_count": F.count("SK_ID_PREV"),
    }


def pos_cash_measures() -> dict[str, Column]:
    return {
        "pos_mean_instalment": F.avg("CNT_INSTALMENT"),
        "pos_sum_future_instalments": F.sum("CNT_INSTALMENT_FUTURE"),
        "pos_active_count": _count_equal("NAME_CONTRACT_STATUS", "Active"),
        "pos_completed_count": _count_equal("NAME_CONTRACT_STATUS", "Completed"),
        "pos_mean_dpd": F.avg("SK_DPD"),
        "pos_max_dpd": F.max("SK_DPD"),
        "pos_mean_dpd_def": F.avg("SK_DPD_DEF"),
        "pos_total_count": F.count("SK_ID_PREV"),
    }


def credit_card_measures() -> dict[str, Column]:
    """Over card-months carrying credit_utilization."""
    return {
        "cc_mean_dpd": F.avg("SK_DPD"),
        "cc_max_dpd": F.max("SK_DPD"),
        "cc_mean_dpd_def": F.avg("SK_DPD_DEF"),
        "cc_mean_utilization": exact_mean("credit_utilization"),
        "cc_max_utilization": F.max("credit_utilization"),
        "cc_mean_payment": exact_mean("AMT_PAYMENT_CURRENT"),
        "cc_mean_min_payment": exact_mean("AMT_INST_MIN_REGULARITY"),
        "cc_mean_drawings_amt": exact_mean("AMT_DRAWINGS_CURRENT"),
        "cc_mean_drawings_count": F.avg("CNT_DRAWINGS_CURRENT"),
        "cc_active_count": _count_equal("NAME_CONTRACT_STATUS", "Active"),
        "cc_total_months": F.count("SK_ID_PREV"),
    }


# ---------------------------------------------------------------- row level


def with_delinquency_band(bureau_balance: DataFrame) -> DataFrame:
    """Every bureau month with dpd_band: its lateness band 1-5, or NULL when not late."""
    return bureau_balance.select(
        "SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS", delinquency_band("STATUS").alias("dpd_band")
    )


def with_payment_behaviour(installments: DataFrame) -> DataFrame:
    """Payment records with payment_delay_days and payment_shortfall appended."""
    return installments.withColumns(
        {
            "payment_delay_days": payment_delay_days(),
            "payment_shortfall": payment_shortfall(),
        }
    )


def with_card_utilization(card_months: DataFrame) -> DataFrame:
    """Card-months with credit_utilization appended."""
    return card_months.withColumn("credit_utilization", credit_utilization())


# ---------------------------------------------------------------- rollups


def bureau_balance_rollup(bureau_balance: DataFrame) -> DataFrame:
    return rollup(bureau_balance, CREDIT_KEY, bureau_balance_measures())


def bureau_history_join(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Every bureau row with its credit's monthly rollup; credits without months get NULLs."""
    return attach(bureau, [bureau_balance_rollup(bureau_balance)], CREDIT_KEY)


def bureau_rollup(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Two-level rollup: months to credits, then credits to clients."""
    return rollup(bureau_history_join(bureau, bureau_balance), CLIENT_KEY, bureau_measures())


def previous_application_rollup(previous_application: DataFrame) -> DataFrame:
    return rollup(previous_application, CLIENT_KEY, previous_application_measures())


def installment_rollup(installments: DataFrame) -> DataFrame:
    return rollup(with_payment_behaviour(installments), CLIENT_KEY, installment_measures())


def pos_cash_rollup(pos_cash: DataFrame) -> DataFrame:
    return rollup(pos_cash, CLIENT_KEY, pos_cash_measures())


def credit_card_rollup(card_months: DataFrame) -> DataFrame:
    return rollup(with_card_utilization(card_months), CLIENT_KEY, credit_card_measures())


def client_rollups(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """The five per-client rollups, in feature-table order."""
    return [
        bureau_rollup(tables["bureau"], tables["bureau_balance"]),
        previous_application_rollup(tables["previous_application"]),
        installment_rollup(tables["installments_payments"]),
        pos_cash_rollup(tables["pos_cash_balance"]),
        credit_card_rollup(tables["credit_card_balance"]),
    ]


def client_feature_join(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per application: its columns, then all 46 rollup columns of the client."""
    return attach(tables["application"], client_rollups(tables), CLIENT_KEY)


# ---------------------------------------------------------------- features


def time_features(df: DataFrame, drop_inputs: bool = True) -> DataFrame:
    """Append age_years, employment_years and is_unemployed; drop the day offsets."""
    out = df.withColumns(
        {
            "age_years": years_from_days("DAYS_BIRTH"),
            "employment_years": years_from_days("DAYS_EMPLOYED"),
            "is_unemployed": is_not_employed("DAYS_EMPLOYED"),
        }
    )
    return out.drop("DAYS_BIRTH", "DAYS_EMPLOYED") if drop_inputs else out


def ratio_features(df: DataFrame, strict: bool = False) -> DataFrame:
    """Append the five ratios; needs the client join's rollup columns.

    The three application ratios are NULL on a zero denominator, unless
    ``strict`` asks for Spark's division error instead.
    """
    ratio = strict_ratio if strict else safe_ratio
    return df.withColumns(
        {
            "credit_to_income_ratio": ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
            "annuity_to_income_ratio": ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
            "credit_to_goods_ratio": ratio("AMT_CREDIT", "AMT_GOODS_PRICE"),
            "prev_app_refusal_rate": guarded_ratio("prev_app_refused_count", "prev_app_total_count"),
            "bureau_debt_to_credit_ratio": guarded_ratio("bureau_sum_debt", "bureau_sum_credit"),
        }
    )


def fit_category_vocabulary(application: DataFrame) -> DataFrame:
    """Vocabularies of the ten encoded application columns."""
    return staged(fit_vocabulary(application, CATEGORICAL_COLUMNS), "vocabulary")


def encode_categories(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace the ten category columns by their ``*_index`` columns."""
    return encode(df, vocabulary, CATEGORICAL_COLUMNS, CLIENT_KEY)


def features_from_rollups(
    application: DataFrame, rollups: list[DataFrame], vocabulary: DataFrame, strict: bool = False
) -> DataFrame:
    """Feature rows of ``application`` rows given the five client rollups (in order)."""
    joined = attach(application, rollups, CLIENT_KEY)
    return ratio_features(time_features(encode_categories(joined, vocabulary)), strict=strict)


def feature_table(
    tables: dict[str, DataFrame], vocabulary: DataFrame | None = None, strict: bool = False
) -> DataFrame:
    """The 87-column numeric feature table, one row per application.

    ``vocabulary`` defaults to one fitted on these applications; pass a stored
    one to keep indices stable across snapshots.
    """
    if vocabulary is None:
        vocabulary = fit_category_vocabulary(tables["application"])
    return features_from_rollups(tables["application"], client_rollups(tables), vocabulary, strict)
