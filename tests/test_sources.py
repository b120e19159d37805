"""Contracts, validated loads, the catalog, CSV extracts and dated snapshots."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from credence.operators.diff import diff_by_key
from credence.plans import credit
from credence.sources import csv
from credence.sources.catalog import CatalogLoadError, load_catalog, read_table
from credence.sources.contracts import (
    APPLICATION,
    BUREAU,
    CONTRACTS,
    MissingColumnsError,
    TableContract,
    TypeConflictError,
    conform,
    missing_columns,
    type_conflicts,
)
from tests.conftest import TABLES, table_folder


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_missing_columns_are_reported_together(spark):
    contract = TableContract("t", (("a", "int"), ("b", "string")))
    df = spark.createDataFrame([(1, "x")], "a int, B string")
    with pytest.raises(MissingColumnsError) as err:
        conform(df, contract)
    assert [i.column_name for i in err.value.issues] == ["b"]


def test_type_conflicts_are_reported_together_without_widening(spark):
    contract = TableContract("t", (("x", "double"), ("s", "string"), ("e", "double")))
    df = spark.createDataFrame([(1, 0, "")], "x int, s int, e string")
    with pytest.raises(TypeConflictError) as err:
        conform(df, contract)
    assert [(i.column_name, i.expected_type, i.actual_type) for i in err.value.issues] == [
        ("x", "double", "int"), ("s", "string", "int"), ("e", "double", "string")]


def test_names_are_checked_before_types(spark):
    contract = TableContract("t", (("a", "int"), ("b", "int")))
    df = spark.createDataFrame([("1",)], "a string")
    assert missing_columns(df, contract) and type_conflicts(df, contract)
    with pytest.raises(MissingColumnsError):
        conform(df, contract)


def test_conform_projects_to_contract_order_by_name(spark):
    contract = TableContract("t", (("a", "int"), ("b", "string")))
    df = spark.createDataFrame([("y", 0, 1)], "b string, extra int, a int")
    out = conform(df, contract)
    assert out.columns == ["a", "b"] and out.first().asDict() == {"a": 1, "b": "y"}


def test_stored_tables_meet_their_contracts(spark):
    tables = load_catalog(spark, table_folder("sf0.001"))
    assert list(tables) == list(TABLES)
    for name, df in tables.items():
        assert df.columns == CONTRACTS[name].names


def test_catalog_load_stops_at_first_failing_table(spark):
    folder = scratch()
    source = table_folder("sf0.001")
    for name in TABLES:
        df = read_table(spark, source, name)
        if name == "bureau":
            df = df.drop("CREDIT_ACTIVE")
        if name == "pos_cash_balance":
            df = df.drop("SK_DPD")
        df.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(CatalogLoadError) as err:
        load_catalog(spark, folder)
    assert err.value.table == "bureau"


def test_csv_load_binds_by_header_name(spark):
    folder = scratch()
    bureau = read_table(spark, table_folder("sf0.001"), "bureau")
    reordered = bureau.select(*reversed(bureau.columns), F.lit("x").alias("note"))
    reordered.coalesce(1).write.option("header", True).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/b")
    loaded = csv.load_csv(spark, f"{folder}/b", BUREAU)
    assert loaded.dtypes == [(n, t) for n, t in BUREAU.columns]
    assert loaded.exceptAll(bureau).count() == 0 and bureau.exceptAll(loaded).count() == 0


def test_csv_load_checks_header_before_values(spark):
    folder = scratch()
    bureau = read_table(spark, table_folder("sf0.001"), "bureau").drop("AMT_ANNUITY", "CREDIT_TYPE")
    bureau.coalesce(1).write.option("header", True).csv(f"{folder}/b")
    with pytest.raises(MissingColumnsError) as err:
        csv.load_csv(spark, f"{folder}/b", BUREAU)
    assert sorted(i.column_name for i in err.value.issues) == ["AMT_ANNUITY", "CREDIT_TYPE"]


PAIR = TableContract("pair", (("a", "int"), ("b", "int")))


def _pair_files(**texts: str) -> str:
    """A folder of made-up CSV files."""
    folder = scratch()
    for name, text in texts.items():
        with open(f"{folder}/{name}.csv", "w") as out:
            out.write(text)
    return folder


@pytest.mark.parametrize("line", ["3", "4,5,6"])
def test_csv_lines_that_do_not_fit_the_header_fail(spark, line):
    folder = _pair_files(x=f"a,b\n1,2\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        csv.load_csv(spark, folder, PAIR).collect()
    with pytest.raises(Exception, match="MALFORMED"):  # also where the line's faulty end is not used
        csv.load_csv(spark, folder, TableContract("single", (("a", "int"),))).collect()


def test_csv_files_with_another_header_fail(spark):
    same = _pair_files(x="a,b\n1,2\n", y="a,b\n3,4\n")
    assert sorted(map(tuple, csv.load_csv(spark, same, PAIR).collect())) == [(1, 2), (3, 4)]
    swapped = _pair_files(x="a,b\n1,2\n", y="b,a\n4,3\n")
    with pytest.raises(Exception, match="header"):
        csv.load_csv(spark, swapped, PAIR).collect()


def test_csv_scan_infers_types(spark):
    folder = scratch()
    # a made-up extract: one column of each inferred kind, and one always empty
    with open(f"{folder}/x.csv", "w") as out:
        out.write("small,big,real,text,empty\n1,3000000000,1.5,a,\n2,4,2.0,b,\n")
    report = {r["column_name"]: (r["inferred_type"], r["non_null_count"])
              for r in csv.schema_report(csv.scan_csv(spark, f"{folder}/x.csv")).collect()}
    assert report == {"small": ("int", 2), "big": ("bigint", 2), "real": ("double", 2),
                      "text": ("string", 2), "empty": ("string", 0)}


def test_diff_reports_small_and_special_changes(spark):
    schema = "k int, v double"
    old = spark.createDataFrame([(1, 2e10), (2, float("nan")), (3, float("inf")), (4, float("nan")), (5, 0.5)], schema)
    new = spark.createDataFrame([(1, 2e10 + 0.01), (2, 5.0), (3, 5.0), (4, float("nan")), (5, 0.5)], schema)
    assert {row.k for row in diff_by_key(old, new, "k").collect()} == {1, 2, 3}


def test_application_contract_has_35_columns():
    assert len(APPLICATION) == 35
    assert [len(c) for c in CONTRACTS.values()] == [35, 17, 3, 19, 8, 8, 16]
