"""Laws that hold for any input, checked on generated tables.

The generated rows are made up for the tests: a few clients and credits with
statuses drawn from the real codes plus odd spellings, NULLs and repeats.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from credence.operators import metrics
from credence.plans import credit
from credence.sources.contracts import BUREAU

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

statuses = st.sampled_from(["0", "1", "2", "3", "4", "5", "C", "X", "c", " 1", "5 ", None])
months = st.one_of(st.none(), st.integers(-24, 2))
credit_keys = st.integers(1, 6)
month_rows = st.lists(st.tuples(credit_keys, months, statuses), min_size=1, max_size=40)


@SETTINGS
@given(month_rows)
def test_month_rollup_laws(spark, rows):
    df = spark.createDataFrame(rows, "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string")
    out = credit.bureau_balance_rollup(df).collect()
    assert len(out) == len({r[0] for r in rows})  # one row per credit
    per_credit = {}
    for key, _, _ in rows:
        per_credit[key] = per_credit.get(key, 0) + 1
    for r in out:
        assert 0 <= r["bb_severe_dpd_count"] <= r["bb_dpd_count"] <= per_credit[r["SK_ID_BUREAU"]]
        assert (r["bb_max_dpd_status"] is None) == (r["bb_dpd_count"] == 0)
        if r["bb_max_dpd_status"] is not None:
            assert 1 <= r["bb_max_dpd_status"] <= 5


actives = st.sampled_from(["Active", "Closed", "Sold", "Bad debt", "active", "Closed ", None])
bureau_rows = st.lists(
    st.tuples(st.integers(1, 5), st.integers(1, 8), actives, st.one_of(st.none(), st.floats(-10, 1e6))),
    min_size=1,
    max_size=30,
)


def _bureau_frame(spark, rows):
    full = []
    for client, credit_key, active, amount in rows:
        row = [None] * len(BUREAU)
        row[0], row[1], row[2], row[13] = client, credit_key, active, amount
        full.append(tuple(row))
    return spark.createDataFrame(full, ", ".join(f"{n} {t}" for n, t in BUREAU.columns))


@SETTINGS
@given(bureau_rows, month_rows)
def test_bureau_rollup_laws(spark, rows, months_rows):
    bureau = _bureau_frame(spark, rows)
    months = spark.createDataFrame(months_rows, "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string")
    out = credit.bureau_rollup(bureau, months).collect()
    assert len(out) == len({r[0] for r in rows})
    for r in out:
        counted = r["bureau_active_count"] + r["bureau_bad_debt_count"] + r["bureau_closed_count"]
        assert counted <= r["bureau_total_count"]
        if r["bureau_bb_dpd_count"] is not None:
            assert r["bureau_bb_severe_dpd_count"] <= r["bureau_bb_dpd_count"]


@SETTINGS
@given(st.lists(st.integers(1, 30), min_size=1, max_size=20, unique=True), bureau_rows)
def test_client_join_keeps_every_application_once(spark, clients, rows):
    application = spark.createDataFrame([(c,) for c in clients], "SK_ID_CURR bigint")
    bureau = _bureau_frame(spark, rows)
    months = spark.createDataFrame([], "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string")
    joined = application.join(credit.bureau_rollup(bureau, months), "SK_ID_CURR", "left")
    assert sorted(r["SK_ID_CURR"] for r in joined.collect()) == sorted(clients)
    without = {c for c in clients if c not in {r[0] for r in rows}}
    for r in joined.collect():
        if r["SK_ID_CURR"] in without:
            assert r["bureau_total_count"] is None and r["bureau_active_count"] is None


scores = st.lists(
    st.tuples(st.integers(0, 1), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0])),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(scores, st.integers(1, 9))
def test_exact_auc_equals_brute_force(spark, rows, buckets):
    scored = spark.createDataFrame(rows, "label int, score double")
    got = metrics.exact_roc_auc(scored, buckets=buckets).first()["roc_auc"]
    pos = [s for label, s in rows if label == 1]
    neg = [s for label, s in rows if label == 0]
    if not pos or not neg:
        assert got is None
        return
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(got, brute, rel_tol=1e-12)
    cells = metrics.confusion_matrix(scored).first()
    assert cells["tn"] + cells["fp"] + cells["fn"] + cells["tp"] == len(rows)
