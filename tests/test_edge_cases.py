"""Hand-sized cases for the rollups, expressions, encoding and metrics.

All rows here are made up for the tests: a handful of credits, payments and
cards per case, chosen so each expected value can be worked out by hand.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from credence.operators import encoding, metrics
from credence.plans import credit


def _rows(df, order=None):
    if order:
        df = df.orderBy(order)
    return [r.asDict() for r in df.collect()]


def test_bureau_months_rollup_counts_every_status(spark):
    # one credit; statuses C, X, 0, 1, 3, 5, NULL; the month is NULL on the '5' row
    rows = [(1, -1, "C"), (1, -2, "X"), (1, -3, "0"), (1, -4, "1"), (1, -5, "3"), (1, None, "5"), (1, -7, None)]
    df = spark.createDataFrame(rows, "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string")
    r = _rows(credit.bureau_balance_rollup(df))[0]
    assert (r["bb_months_count"], r["bb_dpd_count"], r["bb_severe_dpd_count"], r["bb_max_dpd_status"]) == (6, 3, 2, 5)


def test_bureau_months_without_lateness_give_null_band(spark):
    rows = [(1, -1, "C"), (1, -2, "X"), (1, -3, "0"), (1, -4, " 1"), (1, -5, "c")]
    df = spark.createDataFrame(rows, "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string")
    r = _rows(credit.bureau_balance_rollup(df))[0]
    assert (r["bb_months_count"], r["bb_dpd_count"], r["bb_severe_dpd_count"], r["bb_max_dpd_status"]) == (5, 0, 0, None)
    bands = _rows(credit.with_delinquency_band(df), "MONTHS_BALANCE")
    assert all(b["dpd_band"] is None for b in bands)


def _bureau(spark, rows):
    cols = [f"{n} {t}" for n, t in credit_contract("bureau")]
    return spark.createDataFrame(rows, ", ".join(cols))


def credit_contract(name):
    from credence.sources.contracts import CONTRACTS

    return CONTRACTS[name].columns


def _bureau_row(client, credit_key, status, credit_sum=None, debt=None):
    row = [None] * 17
    row[0], row[1], row[2] = client, credit_key, status
    row[13], row[14] = credit_sum, debt
    return tuple(row)


def test_sold_credit_without_months(spark):
    bureau = _bureau(spark, [_bureau_row(7, 70, "Sold", 100.0, 20.0)])
    months = spark.createDataFrame([], "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string")
    r = _rows(credit.bureau_rollup(bureau, months))[0]
    assert r["bureau_total_count"] == 1
    assert (r["bureau_active_count"], r["bureau_bad_debt_count"], r["bureau_closed_count"]) == (0, 0, 0)
    assert all(r[c] is None for c in ("bureau_bb_total_months", "bureau_bb_dpd_count",
                                      "bureau_bb_severe_dpd_count", "bureau_bb_max_dpd"))


def test_status_spellings_match_exactly(spark):
    bureau = _bureau(spark, [_bureau_row(7, 1, "Active"), _bureau_row(7, 2, "active"),
                             _bureau_row(7, 3, "Closed "), _bureau_row(7, 4, "Closed")])
    months = spark.createDataFrame([], "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string")
    r = _rows(credit.bureau_rollup(bureau, months))[0]
    assert (r["bureau_total_count"], r["bureau_active_count"], r["bureau_closed_count"]) == (4, 1, 1)


def test_previous_applications_and_refusal_rate(spark):
    rows = [(1, 9, "Approved", -900), (2, 9, "Refused", -30), (3, 9, "Canceled", -400), (4, 9, "Unused offer", -100)]
    df = spark.createDataFrame(rows, "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_STATUS string, DAYS_DECISION int")
    df = df.withColumns({c: F.lit(None).cast("double") for c in ("AMT_APPLICATION", "AMT_CREDIT", "CNT_PAYMENT")})
    r = _rows(credit.previous_application_rollup(df))[0]
    assert r["prev_app_total_count"] == 4
    assert (r["prev_app_approved_count"], r["prev_app_refused_count"], r["prev_app_canceled_count"]) == (1, 1, 1)
    assert r["prev_app_last_decision_days"] == -30
    rate = _rows(credit.ratio_features(spark.createDataFrame(
        [(4, 1, None, None)], "prev_app_total_count bigint, prev_app_refused_count bigint, bureau_sum_debt double, bureau_sum_credit double"
    ).withColumns({c: F.lit(1.0) for c in ("AMT_CREDIT", "AMT_INCOME_TOTAL", "AMT_ANNUITY", "AMT_GOODS_PRICE")})))[0]
    assert rate["prev_app_refusal_rate"] == 0.25


def test_instalment_delay_and_shortfall(spark):
    # (due day, paid day, due, paid)
    rows = [(1, 5, -60.0, -55.0, 100.0, 80.0), (1, 5, -30.0, -33.0, 100.0, 110.0), (1, 5, -1.0, None, 400.0, None)]
    df = spark.createDataFrame(
        rows, "SK_ID_PREV bigint, SK_ID_CURR bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
    )
    r = _rows(credit.installment_rollup(df))[0]
    assert (r["inst_mean_delay_days"], r["inst_max_delay_days"], r["inst_mean_shortfall"]) == (1.0, 5.0, 5.0)
    assert (r["inst_mean_instalment_amt"], r["inst_total_count"]) == (200.0, 3)


def test_pos_cash_future_instalments_over_all_months(spark):
    rows = [(1, 3, 12.0, 2.0, "Active", 0, 0), (1, 3, 12.0, 1.0, "Active", 0, 0), (1, 3, 12.0, 0.0, "Completed", 0, 0)]
    df = spark.createDataFrame(
        rows, "SK_ID_PREV bigint, SK_ID_CURR bigint, CNT_INSTALMENT double, CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int"
    )
    r = _rows(credit.pos_cash_rollup(df))[0]
    assert (r["pos_sum_future_instalments"], r["pos_active_count"], r["pos_completed_count"], r["pos_total_count"]) == (3.0, 2, 1, 3)


def test_card_utilization_mean_of_ratios(spark):
    rows = [(1, 4, 50.0, 100), (1, 4, 300.0, 200), (1, 4, 10.0, 0), (1, 4, 10.0, None)]
    df = spark.createDataFrame(rows, "SK_ID_PREV bigint, SK_ID_CURR bigint, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL int")
    df = df.withColumns({c: F.lit(None).cast("double") for c in (
        "AMT_PAYMENT_CURRENT", "AMT_INST_MIN_REGULARITY", "AMT_DRAWINGS_CURRENT")}).withColumns(
        {c: F.lit(None).cast("int") for c in ("CNT_DRAWINGS_CURRENT", "SK_DPD", "SK_DPD_DEF")}).withColumn(
        "NAME_CONTRACT_STATUS", F.lit("Active"))
    r = _rows(credit.credit_card_rollup(df))[0]
    assert (r["cc_mean_utilization"], r["cc_max_utilization"], r["cc_total_months"]) == (1.0, 1.5, 4)


def test_time_features_keep_the_marker(spark):
    df = spark.createDataFrame([(1, -7300, -730), (2, -7300, 365243), (3, -7300, None)],
                               "SK_ID_CURR bigint, DAYS_BIRTH int, DAYS_EMPLOYED int")
    rows = _rows(credit.time_features(df), "SK_ID_CURR")
    assert [r["age_years"] for r in rows] == [20.0, 20.0, 20.0]
    assert rows[0]["employment_years"] == 2.0
    assert math.isclose(rows[1]["employment_years"], 1000.6657534246575)
    assert rows[2]["employment_years"] is None
    assert [r["is_unemployed"] for r in rows] == [0, 1, 0]
    assert "DAYS_BIRTH" not in credit.time_features(df).columns


def _ratio_input(spark, rows):
    return spark.createDataFrame(
        rows,
        "AMT_CREDIT double, AMT_INCOME_TOTAL double, AMT_ANNUITY double, AMT_GOODS_PRICE double, "
        "prev_app_total_count bigint, prev_app_refused_count bigint, bureau_sum_debt double, bureau_sum_credit double",
    )


def test_zero_income_gives_null_or_fails_when_strict(spark):
    df = _ratio_input(spark, [(100.0, 50.0, 1.0, 1.0, None, None, None, None),
                              (100.0, None, 1.0, 1.0, None, None, None, None),
                              (100.0, 0.0, 1.0, 1.0, None, None, None, None)])
    assert [r["credit_to_income_ratio"] for r in credit.ratio_features(df).collect()] == [2.0, None, None]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        credit.ratio_features(df, strict=True).collect()


def test_debt_ratio_needs_positive_credit(spark):
    df = _ratio_input(spark, [(1.0, 1.0, 1.0, 1.0, None, None, 50.0, c) for c in (200.0, 0.0, -5.0, None)])
    assert [r["bureau_debt_to_credit_ratio"] for r in credit.ratio_features(df).collect()] == [0.25, None, None, None]


def test_vocabulary_order_ties_and_unseen_values(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), (None,), (None,)], "x string")
    vocab = encoding.fit_vocabulary(df, ["x"])
    assert {r["value"]: r["value_index"] for r in vocab.collect()} == {"c": 0, "a": 1, "b": 2}
    target = spark.createDataFrame([("c",), ("a",), ("b",), (None,), ("z",)], "x string")
    encoded = encoding.encode(target, vocab, ["x"], key="x", drop_inputs=False)
    assert {r["x"]: r["x_index"] for r in encoded.collect()} == {"c": 0.0, "a": 1.0, "b": 2.0, None: 3.0, "z": 3.0}


def test_binary_order_breaks_ties(spark):
    df = spark.createDataFrame([("é",), ("e",), ("E",), ("y",), ("Y",)], "x string")
    vocab = {r["value"]: r["value_index"] for r in encoding.fit_vocabulary(df, ["x"]).collect()}
    assert vocab == {"E": 0, "Y": 1, "e": 2, "y": 3, "é": 4}


def test_metrics_on_five_rows(spark):
    scored = spark.createDataFrame(
        [(0, 0.1), (0, 0.6), (1, 0.6), (1, 0.9), (1, 0.5)], "label int, score double"
    )
    preds = [r["p"] for r in scored.select(metrics.predicted_class("score").alias("p")).collect()]
    assert preds == [0, 1, 1, 1, 0]
    row = metrics.score_metrics(scored).first()
    assert row["accuracy"] == 0.6 and row["roc_auc"] == 0.75
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (1, 1, 1, 2)


def test_auc_is_null_with_one_class_and_invariant_under_monotone_maps(spark):
    one_class = spark.createDataFrame([(1, 0.2), (1, 0.7)], "label int, score double")
    assert metrics.exact_roc_auc(one_class).first()["roc_auc"] is None
    assert metrics.binned_roc_auc(one_class).first()["roc_auc_approx"] is None
    rows = [(i % 3 == 0 and 1 or 0, ((i * 37) % 101) / 101.0) for i in range(400)]
    scored = spark.createDataFrame(rows, "label int, score double")
    auc = metrics.exact_roc_auc(scored, buckets=7).first()["roc_auc"]
    cubed = scored.withColumn("score", F.pow("score", 3) * 10 - 4)
    assert math.isclose(metrics.exact_roc_auc(cubed, buckets=3).first()["roc_auc"], auc)
    negated = scored.withColumn("score", -F.col("score"))
    assert math.isclose(metrics.exact_roc_auc(negated).first()["roc_auc"], 1 - auc)
    # brute force over all pairs of this small table
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(auc, brute)
    assert abs(metrics.binned_roc_auc(scored).first()["roc_auc_approx"] - brute) <= 0.01


def test_auc_of_log_odds_equals_auc_of_probabilities(spark):
    """The log-odds of 0 and 1 are infinite; they rank like the probabilities they stand for."""
    rows = [(0, 0.0), (1, 0.0), (0, 0.2), (1, 0.4), (0, 0.4), (1, 1.0), (1, 1.0), (0, 1.0)]
    odds = [(label, -math.inf if p == 0 else math.inf if p == 1 else math.log(p / (1 - p))) for label, p in rows]
    expected = metrics.exact_roc_auc(spark.createDataFrame(rows, "label int, score double")).first()["roc_auc"]
    scored = spark.createDataFrame(odds, "label int, score double")
    assert metrics.exact_roc_auc(scored).first()["roc_auc"] == expected
    binned = metrics.binned_roc_auc(scored).first()["roc_auc_approx"]
    assert abs(binned - expected) < 0.05  # an infinite score shares the bin of its nearest finite ones
    unknown = spark.createDataFrame([(0, 0.5), (0, math.inf), (1, math.nan)], "label int, score double")
    assert metrics.exact_roc_auc(unknown).first()["roc_auc"] == 1.0  # NaN ranks highest


def test_auc_of_billions_of_tied_scores(spark):
    many = 20_000_000_000
    counts = spark.createDataFrame([(0.5, 2 * many, many, many)], "score double, rows bigint, pos bigint, neg bigint")
    assert metrics.exact_roc_auc_from_counts(counts).first()["roc_auc"] == 0.5
