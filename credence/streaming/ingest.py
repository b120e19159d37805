"""Exactly-once ingestion of CSV extract files as they land.

A file stream over the landing folder tracks which files have arrived (its
offset log is the record of what was processed); only file paths travel
through it, never file contents.  Each micro-batch hands its few paths to the
contract-typed CSV loader, which checks the header against the contract before
reading values, binds columns by name and casts with ANSI casts.  Every
accepted file is written as its own partition ``batch_id=<id>/source=<file>``
of the target table, replacing that partition if a failed batch is replayed,
so a file lands exactly once however often the job restarts.  A file that
breaks the contract (missing columns or malformed values) adds no row and is
recorded, with the reason, in a rejects table.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from credence.sources.contracts import ContractViolation, TableContract
from credence.sources.csv import load_csv

# The binary-file source's fixed schema; only ``path`` is selected, so file
# contents are never read through the stream.
FILE_LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), True),
    ]
)

def _write_partition(df: DataFrame, path: str, batch_id: int, source: str) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .withColumn("source", F.lit(source))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", "source")
        .parquet(path)
    )


def ingest_files(
    spark: SparkSession,
    paths: list[str],
    batch_id: int,
    contract: TableContract,
    target_dir: str,
    rejects_dir: str,
) -> list[tuple[str, str]]:
    """Validate and append each file of one micro-batch; record and return the rejected ones."""
    rejects = []
    for path in sorted(paths):
        source = os.path.basename(path)
        try:
            _write_partition(load_csv(spark, path, contract), target_dir, batch_id, source)
        except ContractViolation as err:
            rejects.append((source, str(err)))
        except (PySparkException, Py4JJavaError) as err:
            # A line or value that does not fit the contract fails only this file.
            reason = _misfit(err)
            if reason is None:
                raise
            rejects.append((source, f"{contract.name}: {reason}"))
    for source, reason in rejects:
        _write_partition(spark.createDataFrame([(reason,)], "reason string"), rejects_dir, batch_id, source)
    return rejects


def _misfit(err: Exception) -> str | None:
    """What is wrong with a file's content, or None for a failure of another kind."""
    text = str(err)
    if "CAST_INVALID_INPUT" in text or "NumberFormatException" in text:
        return "a value does not match its contract type"
    if "MALFORMED_RECORD_IN_PARSING" in text or "MALFORMED_CSV_RECORD" in text:
        return "a line has more or fewer fields than the header"
    return None


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    contract: TableContract,
    target_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int = 1,
    file_glob: str = "*.csv",
) -> StreamingQuery:
    """Start ingesting files landing in ``landing_dir`` into ``target_dir``."""
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema(FILE_LISTING_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .load(landing_dir)
        .select("path")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        # At most ``files_per_batch`` paths: file names, not file contents.
        paths = [row["path"] for row in batch.collect()]
        ingest_files(spark, paths, batch_id, contract, target_dir, rejects_dir)

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_rows(spark: SparkSession, target_dir: str, contract: TableContract) -> DataFrame:
    """The target table's rows, in contract columns and types."""
    return spark.read.parquet(target_dir).select(*contract.names)


def rejected_files(spark: SparkSession, rejects_dir: str) -> DataFrame:
    """One row per rejected file: the batch, the file name and the reason."""
    return spark.read.parquet(rejects_dir).select("batch_id", F.col("source").alias("file"), "reason")
