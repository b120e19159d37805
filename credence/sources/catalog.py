"""The catalog: the seven credit tables, read from a folder of Parquet tables or CSV extracts.

``read_table`` is a plain lazy scan of ``<folder>/<name>.parquet`` (a file or a
folder of files), so column pruning and filter pushdown reach the Parquet
reader.  ``load_catalog`` is the validated load of all seven, in a fixed order,
stopping at the first table that breaks its contract.

``files`` names a table's file where it is not ``<name>.parquet``.  A name that
ends in ``.csv`` is a headered extract, read by the contract's names and types.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.sources.contracts import CONTRACTS, ContractViolation, conform
from credence.sources.csv import load_csv


class CatalogLoadError(ValueError):
    """A table of the catalog broke its contract; later tables were not read."""

    def __init__(self, table: str, cause: ContractViolation):
        self.table = table
        self.cause = cause
        super().__init__(f"catalog load stopped at table {table}: {cause}")


def table_path(folder: str, name: str, files: Mapping[str, str] | None = None) -> str:
    return f"{folder.rstrip('/')}/{(files or {}).get(name, f'{name}.parquet')}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A lazy scan of one stored table."""
    return spark.read.parquet(table_path(folder, name))


def load_table(
    spark: SparkSession, folder: str, name: str, files: Mapping[str, str] | None = None
) -> DataFrame:
    """One table, validated against its contract and projected to it."""
    path = table_path(folder, name, files)
    if path.lower().endswith(".csv"):
        return load_csv(spark, path, CONTRACTS[name])
    return conform(spark.read.parquet(path), CONTRACTS[name])


def load_catalog(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] | None = None,
    files: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Validated loads of the catalog tables in contract order; the first failure stops it."""
    wanted = list(names) if names is not None else list(CONTRACTS)
    tables: dict[str, DataFrame] = {}
    for name in CONTRACTS:
        if name not in wanted:
            continue
        try:
            tables[name] = load_table(spark, folder, name, files)
        except ContractViolation as err:
            raise CatalogLoadError(name, err) from err
    return tables


def catalog_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded table: its name, row count and contract column count.

    The counts of all tables come from one union, so Spark runs them as one job.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(CONTRACTS[name])).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "row_count", "column_count")
