"""Table contracts: the columns and types each input extract must carry.

A contract is an ordered list of (column, type) pairs, with Spark's short type
names (``int``, ``bigint``, ``double``, ``string``).  Checking a DataFrame
against one only reads its schema, so it costs no Spark job.  Names match
case-sensitively, extra input columns are allowed, and a wider type is still a
conflict: nothing is cast silently.

``conform`` is the validated load: names first (one error naming every missing
column), then types (one error listing every conflict), then a projection to
the contract's columns in the contract's order, bound by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Spark's short type names used in contracts, and the types they stand for.
SPARK_TYPES: dict[str, DataType] = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}


@dataclass(frozen=True)
class TableContract:
    """The ordered columns and types of one input table."""

    name: str
    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, SPARK_TYPES[kind], True) for name, kind in self.columns]
        )

    def __len__(self) -> int:
        return len(self.columns)


@dataclass(frozen=True)
class ColumnIssue:
    """One contract violation; ``actual_type`` is None for a missing column."""

    column_name: str
    expected_type: str
    actual_type: str | None


class ContractViolation(ValueError):
    """Raised by a validated load; ``issues`` holds the complete report."""

    def __init__(self, table: str, kind: str, issues: list[ColumnIssue]):
        self.table = table
        self.kind = kind
        self.issues = issues
        if kind == "missing":
            detail = ", ".join(f"{i.column_name} ({i.expected_type})" for i in issues)
            message = f"{table}: missing contract columns: {detail}"
        else:
            detail = ", ".join(
                f"{i.column_name} (expected {i.expected_type}, got {i.actual_type})" for i in issues
            )
            message = f"{table}: column types differ from the contract: {detail}"
        super().__init__(message)


class MissingColumnsError(ContractViolation):
    def __init__(self, table: str, issues: list[ColumnIssue]):
        super().__init__(table, "missing", issues)


class TypeConflictError(ContractViolation):
    def __init__(self, table: str, issues: list[ColumnIssue]):
        super().__init__(table, "types", issues)


def _dtypes(source: DataFrame | StructType) -> dict[str, str]:
    schema = source.schema if isinstance(source, DataFrame) else source
    return {field.name: field.dataType.simpleString() for field in schema.fields}


def missing_columns(source: DataFrame | StructType, contract: TableContract) -> list[ColumnIssue]:
    """Every contract column with no input column of exactly the same name."""
    present = _dtypes(source)
    return [
        ColumnIssue(name, kind, None) for name, kind in contract.columns if name not in present
    ]


def type_conflicts(source: DataFrame | StructType, contract: TableContract) -> list[ColumnIssue]:
    """Every contract column present in the input whose type differs."""
    present = _dtypes(source)
    return [
        ColumnIssue(name, kind, present[name])
        for name, kind in contract.columns
        if name in present and present[name] != kind
    ]


def validate(source: DataFrame | StructType, contract: TableContract) -> None:
    """Raise a complete report if names, then types, break the contract."""
    missing = missing_columns(source, contract)
    if missing:
        raise MissingColumnsError(contract.name, missing)
    conflicts = type_conflicts(source, contract)
    if conflicts:
        raise TypeConflictError(contract.name, conflicts)


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Validated load: check names, then types, then keep the contract's columns in order."""
    validate(df, contract)
    return df.select(*contract.names)


REPORT_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("expected_type", StringType(), False),
        StructField("actual_type", StringType(), True),
    ]
)


def issues_frame(spark: SparkSession, issues: list[ColumnIssue]) -> DataFrame:
    """A contract report as a DataFrame (built from schema facts only)."""
    rows = [(i.column_name, i.expected_type, i.actual_type) for i in issues]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def missing_columns_report(df: DataFrame, contract: TableContract) -> DataFrame:
    return issues_frame(df.sparkSession, missing_columns(df, contract))


def type_conflicts_report(df: DataFrame, contract: TableContract) -> DataFrame:
    return issues_frame(df.sparkSession, type_conflicts(df, contract))


# The seven input contracts, in the extracts' own column order.  Keys are
# bigint; other integers are int.
APPLICATION = TableContract(
    "application",
    (
        ("SK_ID_CURR", "bigint"),
        ("TARGET", "int"),
        ("NAME_CONTRACT_TYPE", "string"),
        ("AMT_CREDIT", "double"),
        ("AMT_ANNUITY", "double"),
        ("AMT_GOODS_PRICE", "double"),
        ("AMT_INCOME_TOTAL", "double"),
        ("CODE_GENDER", "string"),
        ("FLAG_OWN_CAR", "string"),
        ("FLAG_OWN_REALTY", "string"),
        ("CNT_CHILDREN", "int"),
        ("CNT_FAM_MEMBERS", "double"),
        ("NAME_FAMILY_STATUS", "string"),
        ("NAME_EDUCATION_TYPE", "string"),
        ("NAME_INCOME_TYPE", "string"),
        ("OCCUPATION_TYPE", "string"),
        ("ORGANIZATION_TYPE", "string"),
        ("NAME_HOUSING_TYPE", "string"),
        ("DAYS_BIRTH", "int"),
        ("DAYS_EMPLOYED", "int"),
        ("DAYS_REGISTRATION", "double"),
        ("DAYS_ID_PUBLISH", "int"),
        ("EXT_SOURCE_1", "double"),
        ("EXT_SOURCE_2", "double"),
        ("EXT_SOURCE_3", "double"),
        ("OBS_30_CNT_SOCIAL_CIRCLE", "double"),
        ("DEF_30_CNT_SOCIAL_CIRCLE", "double"),
        ("OBS_60_CNT_SOCIAL_CIRCLE", "double"),
        ("DEF_60_CNT_SOCIAL_CIRCLE", "double"),
        ("AMT_REQ_CREDIT_BUREAU_HOUR", "double"),
        ("AMT_REQ_CREDIT_BUREAU_DAY", "double"),
        ("AMT_REQ_CREDIT_BUREAU_WEEK", "double"),
        ("AMT_REQ_CREDIT_BUREAU_MON", "double"),
        ("AMT_REQ_CREDIT_BUREAU_QRT", "double"),
        ("AMT_REQ_CREDIT_BUREAU_YEAR", "double"),
    ),
)

BUREAU = TableContract(
    "bureau",
    (
        ("SK_ID_CURR", "bigint"),
        ("SK_ID_BUREAU", "bigint"),
        ("CREDIT_ACTIVE", "string"),
        ("CREDIT_CURRENCY", "string"),
        ("CREDIT_TYPE", "string"),
        ("DAYS_CREDIT", "int"),
        ("DAYS_CREDIT_ENDDATE", "double"),
        ("DAYS_ENDDATE_FACT", "double"),
        ("DAYS_CREDIT_UPDATE", "int"),
        ("CREDIT_DAY_OVERDUE", "int"),
        ("AMT_CREDIT_MAX_OVERDUE", "double"),
        ("AMT_CREDIT_SUM_OVERDUE", "double"),
        ("CNT_CREDIT_PROLONG", "int"),
        ("AMT_CREDIT_SUM", "double"),
        ("AMT_CREDIT_SUM_DEBT", "double"),
        ("AMT_CREDIT_SUM_LIMIT", "double"),
        ("AMT_ANNUITY", "double"),
    ),
)

BUREAU_BALANCE = TableContract(
    "bureau_balance",
    (
        ("SK_ID_BUREAU", "bigint"),
        ("MONTHS_BALANCE", "int"),
        ("STATUS", "string"),
    ),
)

PREVIOUS_APPLICATION = TableContract(
    "previous_application",
    (
        ("SK_ID_PREV", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("NAME_CONTRACT_TYPE", "string"),
        ("NAME_CONTRACT_STATUS", "string"),
        ("CODE_REJECT_REASON", "string"),
        ("AMT_APPLICATION", "double"),
        ("AMT_CREDIT", "double"),
        ("AMT_ANNUITY", "double"),
        ("AMT_DOWN_PAYMENT", "double"),
        ("AMT_GOODS_PRICE", "double"),
        ("DAYS_DECISION", "int"),
        ("DAYS_FIRST_DUE", "double"),
        ("DAYS_LAST_DUE", "double"),
        ("DAYS_TERMINATION", "double"),
        ("CNT_PAYMENT", "double"),
        ("NAME_YIELD_GROUP", "string"),
        ("CHANNEL_TYPE", "string"),
        ("NAME_GOODS_CATEGORY", "string"),
        ("NAME_PORTFOLIO", "string"),
    ),
)

INSTALLMENTS_PAYMENTS = TableContract(
    "installments_payments",
    (
        ("SK_ID_PREV", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("NUM_INSTALMENT_VERSION", "double"),
        ("NUM_INSTALMENT_NUMBER", "int"),
        ("DAYS_INSTALMENT", "double"),
        ("DAYS_ENTRY_PAYMENT", "double"),
        ("AMT_INSTALMENT", "double"),
        ("AMT_PAYMENT", "double"),
    ),
)

POS_CASH_BALANCE = TableContract(
    "pos_cash_balance",
    (
        ("SK_ID_PREV", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("MONTHS_BALANCE", "int"),
        ("CNT_INSTALMENT", "double"),
        ("CNT_INSTALMENT_FUTURE", "double"),
        ("NAME_CONTRACT_STATUS", "string"),
        ("SK_DPD", "int"),
        ("SK_DPD_DEF", "int"),
    ),
)

CREDIT_CARD_BALANCE = TableContract(
    "credit_card_balance",
    (
        ("SK_ID_PREV", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("MONTHS_BALANCE", "int"),
        ("NAME_CONTRACT_STATUS", "string"),
        ("AMT_BALANCE", "double"),
        ("AMT_CREDIT_LIMIT_ACTUAL", "int"),
        ("AMT_RECEIVABLE_PRINCIPAL", "double"),
        ("AMT_TOTAL_RECEIVABLE", "double"),
        ("AMT_DRAWINGS_CURRENT", "double"),
        ("AMT_DRAWINGS_ATM_CURRENT", "double"),
        ("AMT_DRAWINGS_POS_CURRENT", "double"),
        ("CNT_DRAWINGS_CURRENT", "int"),
        ("AMT_PAYMENT_CURRENT", "double"),
        ("AMT_INST_MIN_REGULARITY", "double"),
        ("SK_DPD", "int"),
        ("SK_DPD_DEF", "int"),
    ),
)

# The load order of the catalog: the applications first, then the histories.
CONTRACTS: dict[str, TableContract] = {
    contract.name: contract
    for contract in (
        APPLICATION,
        BUREAU,
        BUREAU_BALANCE,
        PREVIOUS_APPLICATION,
        INSTALLMENTS_PAYMENTS,
        POS_CASH_BALANCE,
        CREDIT_CARD_BALANCE,
    )
}
