"""Exact ranks over many groups, feature drift and classifiers of the caller's choice."""

from __future__ import annotations

import math
import random

import pytest

from credence.operators.ranking import quantiles, with_totals_below
from credence.plans import jobs, monitoring
from tests.conftest import table_folder


def test_totals_and_quantiles_of_uneven_groups(spark):
    """Made-up groups: one holds most rows, one a single value, one only NULLs."""
    draw = random.Random(4)
    rows = [("large", draw.choice([-1e9, 0.5, 7.0]) if i % 3 else draw.random()) for i in range(4000)]
    rows += [("small", float(i)) for i in range(7)] + [("one", 2.0)] * 50 + [("none", None)] * 5 + [("small", None)]
    table = spark.createDataFrame(rows, "name string, value double").repartition(6)
    held: dict[str, list[float]] = {}
    for name, value in rows:
        if value is not None:
            held.setdefault(name, []).append(value)
    counts = table.dropna().groupBy("name", "value").count().withColumnRenamed("count", "n")
    ranked = with_totals_below(counts, "name", "value", ["n"]).collect()
    assert len(ranked) == sum(len(set(values)) for values in held.values())
    for row in ranked:
        assert row.n_below == sum(value < row.value for value in held[row.name])
    percents = (1, 25, 50, 75, 99, 100)
    found = {row.name: (row["count"], row.quantiles) for row in quantiles(table, "name", "value", percents).collect()}
    assert found == {
        name: (len(values), [sorted(values)[-(-len(values) * p // 100) - 1] for p in percents])
        for name, values in held.items()
    }


def test_drift_flags_moved_and_vanished_columns(spark):
    """Made-up snapshots: b moves by a fifth of its range, c by a twentieth, d is filled in one of them only."""
    schema = "SK_ID_CURR bigint, TARGET int, a double, b double, c int, d double, e double"
    old = spark.createDataFrame([(i, 0, 1.0, float(i), i, None, None) for i in range(101)], schema)
    new = spark.createDataFrame([(i, 0, 1.0, i + 20.0, i + 5, 3.0, None) for i in range(101)], schema)
    found = {row.column_name: row for row in monitoring.feature_drift(old, new).collect()}
    assert {name: row.moved for name, row in found.items()} == {"a": False, "b": True, "c": False, "d": True, "e": False}
    assert found["b"].new_quantiles == [21.0, 45.0, 70.0, 95.0, 119.0]
    assert (found["d"].old_count, found["d"].new_count, found["d"].old_quantiles) == (0, 101, None)
    assert not any(row.moved for row in monitoring.feature_drift(new, new).collect())


@pytest.mark.parametrize(
    ("job", "columns"),
    [(jobs.run_categorical_encoding, {"SK_ID_CURR", *jobs.credit.CATEGORICAL_COLUMNS})],
)
def test_jobs_on_applications_read_what_they_need(spark, job, columns):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)  # so that the plan names every column
    plan = job(spark, table_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "vocabulary" not in line]
    assert len(scans) == 1 and "application" in scans[0]
    read = scans[0].split("ReadSchema: struct<")[1].rstrip(">").split(",")
    assert {field.split(":")[0] for field in read} <= columns
