"""Shared fixtures: one local Spark session, the stored test tables and an SQL engine over them."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

TABLES = (
    "application",
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from credence.session import SCALE_CONF

    work = tempfile.mkdtemp(prefix="credence-tests-")
    state_store = "spark.sql.streaming.stateStore.providerClass"
    session = (
        SparkSession.builder.master("local[4]")
        .appName("credence-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .config(state_store, SCALE_CONF[state_store])
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, list):
        return tuple(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(actual, expected, rel: float) -> bool:
    """Equal, floats to a relative tolerance, also inside arrays."""
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(_close(a, e, rel) for a, e in zip(actual, expected, strict=True))
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, float(expected), rel_tol=rel, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual_rows, expected_rows, columns, rel=1e-9):
    """Compare two row multisets, order-free, floats to a relative tolerance."""
    assert len(actual_rows) == len(expected_rows), (len(actual_rows), len(expected_rows))
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    for ra, re_ in zip(a, e):
        for name, va, ve in zip(columns, ra, re_):
            assert _close(va, ve, rel), (name, ra, re_)


def compare_with_sql(df, sql: str, folder: str, rel: float = 1e-9):
    """Run ``sql`` over the stored tables and compare with the DataFrame, column names included."""
    con = duck(folder)
    result = con.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = result.fetchall()
    assert df.columns == expected_cols
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, expected_cols, rel)
