"""Headered CSV extracts: an inferred scan with its schema report, and a contract-typed load.

``scan_csv`` lets Spark infer each column's type from its values (one extra
pass over the file).  ``load_csv`` is the production path: it reads every
field as text, checks the header names against the contract before any value
is read, then selects each contract column by its header name and casts it to
the contract type.  Binding by name matters: a schema handed to the CSV reader
is applied by position, so a reordered extract would load silently wrong.
For the same reason every file of a folder must carry the first one's header.
A line with more or fewer fields than the header fails the load, and so does a
value that is not of the contract type (ANSI casts).  Leading and trailing
blanks are data and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType

from credence.sources.contracts import MissingColumnsError, TableContract, missing_columns


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Names from the header, types inferred from the values; empty fields are NULL."""
    return spark.read.csv(
        path,
        header=True,
        inferSchema=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def short_type_name(kind: DataType) -> str:
    """int, bigint, double or string, the way extracts describe columns."""
    if isinstance(kind, IntegerType):
        return "int"
    if isinstance(kind, LongType):
        return "bigint"
    if isinstance(kind, (DoubleType, FloatType, DecimalType)):
        return "double"
    return "string"


def schema_report(df: DataFrame) -> DataFrame:
    """position, column_name, inferred_type and non_null_count of every column (one pass)."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(short_type_name(f.dataType)).alias("inferred_type"),
            F.col(f"n{i}").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def read_header(spark: SparkSession, path: str) -> DataFrame:
    """The extract with every field as text and the header's names (no inference pass).

    Reading it fails if another file's header differs or a line does not fit the
    header; all fields are parsed for that, even when few columns are used.
    """
    reader = spark.read.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    names = reader.csv(path).schema
    return reader.schema(names).options(enforceSchema=False, mode="FAILFAST", columnPruning=False).csv(path)


def load_csv(spark: SparkSession, path: str, contract: TableContract) -> DataFrame:
    """The contract's columns, in contract order and types, bound by header name.

    Raises ``MissingColumnsError`` naming every contract column the header lacks;
    extra columns are dropped.
    """
    text = read_header(spark, path)
    missing = missing_columns(text, contract)
    if missing:
        raise MissingColumnsError(contract.name, missing)
    return text.select(
        *[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in contract.columns]
    )
