"""Split, refresh, diff, checks and the plans Spark runs for the feature build."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from credence.functions.exact import exact_mean, exact_sum
from credence.operators import quality
from credence.operators.diff import diff_by_key
from credence.plans import credit
from credence.plans.refresh import refresh_features
from credence.sources.catalog import load_catalog
from tests.conftest import assert_same_rows, table_folder


def _late(name):
    tests = {
        "bureau": F.col("DAYS_CREDIT_UPDATE") > -30,
        "previous_application": F.col("DAYS_DECISION") > -60,
        "installments_payments": F.col("DAYS_INSTALMENT") > -60,
        "pos_cash_balance": F.col("MONTHS_BALANCE") > -2,
        "credit_card_balance": F.col("MONTHS_BALANCE") > -2,
        "bureau_balance": F.col("MONTHS_BALANCE") > -2,
    }
    return F.coalesce(tests[name], F.lit(False))


def test_refresh_equals_full_rebuild(spark):
    tables = load_catalog(spark, table_folder("sf0.001"))
    stored = dict(tables)
    arrived = {}
    for name in ("bureau", "previous_application", "installments_payments", "pos_cash_balance",
                 "credit_card_balance", "bureau_balance"):
        stored[name] = tables[name].where(~_late(name))
        arrived[name] = tables[name].where(_late(name))
    vocabulary = credit.fit_category_vocabulary(tables["application"]).cache()
    old = credit.feature_table(stored, vocabulary)
    refreshed = refresh_features(old, vocabulary, stored, arrived)
    full = credit.feature_table(tables, vocabulary)
    assert diff_by_key(refreshed, full, "SK_ID_CURR").count() == 0
    assert diff_by_key(old, full, "SK_ID_CURR").count() > 0


def test_refresh_adds_new_applications(spark):
    tables = load_catalog(spark, table_folder("sf0.001"))
    new = F.col("SK_ID_CURR") % 5 == 0
    nameless = tables["application"].limit(1).withColumn("SK_ID_CURR", F.lit(None).cast("bigint"))
    arrived = {"application": tables["application"].where(new).unionByName(nameless)}
    stored = tables | {"application": tables["application"].where(~new)}
    vocabulary = credit.fit_category_vocabulary(tables["application"])
    old = credit.feature_table(stored, vocabulary)
    refreshed = refresh_features(old, vocabulary, stored, arrived)
    full = credit.feature_table(tables | {"application": tables["application"].unionByName(nameless)}, vocabulary)
    assert old.count() < full.count()
    assert_same_rows([tuple(r) for r in refreshed.collect()], [tuple(r) for r in full.collect()], full.columns)


def test_diff_reports_added_removed_and_changed_columns(spark):
    old = spark.createDataFrame([(1, 1.0, "a"), (2, None, "b"), (3, 3.0, None)], "k bigint, x double, y string")
    new = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b"), (4, 4.0, "d"), (3, 3.0, None)], "k bigint, x double, y string")
    got = {r["k"]: (r["change"], r["changed_columns"]) for r in diff_by_key(old, new, "k").collect()}
    assert got == {2: ("changed", ["x"]), 4: ("added", [])}
    got = {r["k"]: r["change"] for r in diff_by_key(new, old, "k").collect()}
    assert got == {2: "changed", 4: "removed"}
    a = spark.createDataFrame([(1, 2e10), (2, 1.0), (3, float("nan"))], "k bigint, x double")
    b = spark.createDataFrame([(1, 2e10 + 0.0001), (2, 1.0), (3, float("nan"))], "k bigint, x double")
    assert {r["k"] for r in diff_by_key(a, b, "k").collect()} == {1}


def test_two_builds_of_the_same_tables_are_equal(spark):
    """Rows in another order and in other partitions give the same features to the last bit."""
    tables = load_catalog(spark, table_folder("sf0.01"))
    vocabulary = credit.fit_category_vocabulary(tables["application"])
    shuffled = {name: table.orderBy(F.rand(3)).repartition(7) for name, table in tables.items()}
    builds = credit.feature_table(tables, vocabulary), credit.feature_table(shuffled, vocabulary)
    assert diff_by_key(*builds, "SK_ID_CURR").collect() == []


def test_exact_sums(spark):
    values = [0.1, -0.1, 1e12 + 0.01, -5.55, 0.0, 1 / 3, -1e-7, None]
    rows = spark.createDataFrame([(value,) for value in values], "x double")
    total, mean = rows.agg(exact_sum("x"), exact_mean("x")).first()
    assert math.isclose(total, math.fsum(values[:-1]), rel_tol=1e-15) and math.isclose(mean, total / 7)
    assert rows.where("x IS NULL").agg(exact_sum("x"), exact_mean("x")).first() == (None, None)


def test_quality_checks_on_odd_rows(spark):
    # made-up history rows: a NULL key, an unknown key and an exact repeat
    parent = spark.createDataFrame([(1,), (2,)], "k bigint")
    child = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (9, "c"), (2, None)], "k bigint, v string")
    r = quality.orphan_counts(child, "k", parent).first()
    assert (r["total_rows"], r["null_key_rows"], r["unknown_key_rows"]) == (5, 1, 1)
    r = quality.repeat_counts(child).first()
    assert (r["total_rows"], r["distinct_rows"], r["repeated_rows"]) == (5, 4, 1)
    top = quality.heaviest_keys(child, "k", 2).collect()
    assert [(t["rank"], t["k"], t["row_count"], t["share"]) for t in top] == [(1, 1, 2, 0.4), (2, 2, 1, 0.2)]


def test_feature_build_plan_has_no_python_or_cartesian_steps(spark):
    features = credit.feature_table(load_catalog(spark, table_folder("sf0.001")))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
    # one shuffle per aggregation: the credit months, the bureau clients and four more tables
    assert plan.count("Exchange hashpartitioning") <= 8
    scan = [line for line in plan.splitlines() if "installments_payments" in line and "FileScan" in line][0]
    assert "NUM_INSTALMENT_VERSION" not in scan and "NUM_INSTALMENT_NUMBER" not in scan


def test_metric_and_skew_plans_have_no_cross_joins(spark):
    from credence.operators import metrics

    scored = spark.range(0, 500).select(
        (F.col("id") % 2).cast("int").alias("label"), ((F.col("id") * 7) % 13 / 13.0).alias("score")
    )
    plans = [
        metrics.score_metrics(scored),
        metrics.binned_roc_auc(scored),
        quality.heaviest_keys(spark.range(0, 100).select((F.col("id") % 7).alias("k")), "k", 3),
    ]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
