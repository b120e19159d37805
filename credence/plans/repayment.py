"""How clients repay over time: first lateness, moves between lateness bands, open instalments, recent behaviour."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credence.plans import credit
from credence.sources.catalog import load_catalog, load_table

#: Days past due beyond which a loan counts as late for the first time.
LATE_DAYS = 30


def first_delinquency_curve(loan_months: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per loan type and month on book, the share of loans that have ever been over 30 days late.

    Many loans are observed only in part, so the share is estimated month by
    month from the loans still under observation and not yet late: ``at_risk``
    of them, of which ``first_late`` are late for the first time.  Loans that
    ``contracts`` does not list form a group without a type.
    """
    month = F.col("MONTHS_BALANCE")
    loans = loan_months.where(month.isNotNull()).groupBy("SK_ID_PREV").agg(
        F.min(month).alias("first"),
        F.max(month).alias("last"),
        F.min(F.when(F.col("SK_DPD") > LATE_DAYS, month)).alias("late"),
    )
    left = loans.join(contracts.select("SK_ID_PREV", "NAME_CONTRACT_TYPE"), "SK_ID_PREV", "left").groupBy(
        "NAME_CONTRACT_TYPE", (F.coalesce("late", "last") - F.col("first")).alias("month_on_book")
    )
    left = left.agg(F.count(F.lit(1)).alias("leaving"), F.count("late").alias("first_late"))
    # Months in which no loan leaves have a row too. From here on there is a row per type and month.
    months = left.groupBy("NAME_CONTRACT_TYPE").agg(F.max("month_on_book").alias("longest"))
    none = F.lit(0).cast("bigint")
    months = months.select(
        "NAME_CONTRACT_TYPE", F.explode(F.sequence(F.lit(0), "longest")).alias("month_on_book"), none.alias("leaving"), none.alias("first_late")
    )
    curve = left.unionByName(months).groupBy("NAME_CONTRACT_TYPE", "month_on_book")
    curve = curve.agg(F.sum("leaving").alias("leaving"), F.sum("first_late").alias("first_late"))
    in_order = Window.partitionBy("NAME_CONTRACT_TYPE").orderBy("month_on_book")
    from_here = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return curve.withColumn("at_risk", F.sum("leaving").over(from_here)).select(
        "NAME_CONTRACT_TYPE",
        "month_on_book",
        "at_risk",
        "first_late",
        (1 - F.product(1 - F.col("first_late") / F.col("at_risk")).over(so_far)).alias("late_share"),
    )


def delinquency_roll_rates(bureau_months: DataFrame) -> DataFrame:
    """How often a credit moves from one lateness band to another from a month to the next.

    A credit's band in a month is the worst one reported, 0 if none is late.
    Only neighbouring months make a move; a gap in the reports makes none.
    """
    bands = (
        credit.with_delinquency_band(bureau_months.where(F.col("MONTHS_BALANCE").isNotNull()))
        .groupBy("SK_ID_BUREAU", "MONTHS_BALANCE")
        .agg(F.coalesce(F.max("dpd_band"), F.lit(0)).alias("from_band"))
    )
    in_order = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    following = bands.withColumn("next", F.lead(F.struct("MONTHS_BALANCE", "from_band")).over(in_order))
    moves = (
        following.where(F.col("next.MONTHS_BALANCE") == F.col("MONTHS_BALANCE") + 1)
        .groupBy("from_band", F.col("next.from_band").alias("to_band"))
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_band")))


def _cents(amount: Column) -> Column:
    return F.round(amount * 100).cast("bigint")


def repayment_reconciliation(payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract, what was due, what was paid, and what is still open, in exact cents.

    A record that repeats another one counts once.  Records of one instalment
    number are part payments of one instalment.  What is overpaid on one
    instalment does not cover another.
    """
    none = F.lit(0).cast("bigint")
    instalments = (
        payments.distinct()
        .groupBy("SK_ID_PREV", "NUM_INSTALMENT_NUMBER")
        .agg(
            F.coalesce(F.max(_cents(F.col("AMT_INSTALMENT"))), none).alias("due"),
            F.coalesce(F.sum(_cents(F.col("AMT_PAYMENT"))), none).alias("paid"),
            (F.max("DAYS_ENTRY_PAYMENT") > F.min("DAYS_INSTALMENT")).alias("late"),
        )
        .withColumn("open", F.greatest(F.col("due") - F.col("paid"), none))
    )
    by_contract = instalments.groupBy("SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("instalment_count"),
        F.count_if(F.col("open") > 0).alias("open_count"),
        F.count_if("late").alias("late_count"),
        *[(F.sum(name) / 100).alias(f"amount_{name}") for name in ("due", "paid", "open")],
    )
    clients = contracts.select("SK_ID_PREV", credit.CLIENT_KEY)
    figures = [name for name in by_contract.columns if name != "SK_ID_PREV"]
    return by_contract.join(clients, "SK_ID_PREV", "left").select("SK_ID_PREV", credit.CLIENT_KEY, *figures)


def recent_behaviour(tables: dict[str, DataFrame], windows: Sequence[int] = (3, 6, 12)) -> DataFrame:
    """Per applicant and window of so many months before the application: payments, lateness and card use.

    Each history table is read once for all windows, and only as far back as the longest.
    """

    def within(offset: str, unit: int, window: int) -> Column:
        return (F.col(offset) >= -unit * window) & (F.col(offset) < 0)

    def rolled(df: DataFrame, key: str, offset: str, unit: int, measures: dict) -> DataFrame:
        """One row per key with every measure over every window; a measure takes the condition of its window."""
        found = [make(within(offset, unit, w)).alias(f"{name}_{w}") for name, make in measures.items() for w in windows]
        return df.where(within(offset, unit, max(windows))).groupBy(key).agg(*found)

    key = credit.CLIENT_KEY
    payments = rolled(
        credit.with_payment_behaviour(tables["installments_payments"]),
        key,
        "DAYS_INSTALMENT",
        30,
        {
            "payment_count": F.count_if,
            "late_payment_count": lambda inside: F.count_if(inside & (F.col("payment_delay_days") > 0)),
            "mean_payment_delay_days": lambda inside: F.avg(F.when(inside, F.col("payment_delay_days"))),
        },
    )
    loans = {"loan_max_dpd": lambda inside: F.max(F.when(inside, F.col("SK_DPD")))}
    loans = rolled(tables["pos_cash_balance"], key, "MONTHS_BALANCE", 1, loans)
    cards = {"card_mean_utilization": lambda inside: F.avg(F.when(inside, F.col("credit_utilization")))}
    cards = rolled(credit.with_card_utilization(tables["credit_card_balance"]), key, "MONTHS_BALANCE", 1, cards)
    late = {"bureau_late_months": lambda inside: F.count_if(inside & F.col("dpd_band").isNotNull())}
    late = rolled(credit.with_delinquency_band(tables["bureau_balance"]), credit.CREDIT_KEY, "MONTHS_BALANCE", 1, late)
    of_client = tables["bureau"].select(key, credit.CREDIT_KEY).join(late, credit.CREDIT_KEY).groupBy(key)
    credits = of_client.agg(*[F.sum(f"bureau_late_months_{w}").alias(f"bureau_late_months_{w}") for w in windows])
    sides = [payments, loans, cards, credits]
    wide = reduce(lambda left, right: left.join(right, key, "left"), sides, tables["application"].select(key))

    counted = {"payment_count", "late_payment_count", "bureau_late_months"}
    names = (
        "payment_count",
        "late_payment_count",
        "mean_payment_delay_days",
        "loan_max_dpd",
        "card_mean_utilization",
        "bureau_late_months",
    )

    def figure(name: str, window: int) -> Column:
        value = F.col(f"{name}_{window}")
        return (F.coalesce(value, F.lit(0)) if name in counted else value).alias(name)

    rows = F.array(*[F.struct(F.lit(w).alias("window_months"), *[figure(name, w) for name in names]) for w in windows])
    return wide.select(key, F.inline(rows))


# ------------------------------------------------------------------ jobs


def run_first_delinquency_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of earlier loans ever over 30 days late, by loan type and month on book."""
    t = load_catalog(spark, folder, ("pos_cash_balance", "previous_application"))
    return first_delinquency_curve(t["pos_cash_balance"], t["previous_application"])


def run_delinquency_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of bureau credits between lateness bands from one month to the next."""
    return delinquency_roll_rates(load_table(spark, folder, "bureau_balance"))


def run_repayment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Due, paid and open amounts of every earlier contract."""
    t = load_catalog(spark, folder, ("installments_payments", "previous_application"))
    return repayment_reconciliation(t["installments_payments"], t["previous_application"])


def run_recent_behaviour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour of every applicant in the last 3, 6 and 12 months before the application."""
    names = ("application", "bureau", "bureau_balance", "installments_payments", "pos_cash_balance", "credit_card_balance")
    return recent_behaviour(load_catalog(spark, folder, names))
