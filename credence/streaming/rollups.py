"""Streaming rollups: keep per-key history measures current while rows arrive.

Each rollup is the batch rollup's own measure declaration applied to a
streaming DataFrame, so Spark keeps the partial aggregates (counts, sums,
maxima, the sum and count behind each mean) in its fault-tolerant state store
and emits, per micro-batch, the new value of every key that changed
(``update`` mode).

Output is an update log: ``foreachBatch`` writes each micro-batch's changed
rows into the partition ``batch_id=<id>`` of a Parquet table, replacing that
partition if the batch is replayed after a failure, so every batch lands
exactly once.  Offsets and state live in the checkpoint folder; a restarted
query resumes where it stopped, neither losing nor recounting rows.  The
current result is the latest row of every key across the log; ``compact_log``
folds the log into a base table so that reads only scan the base and the
batches after it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from credence.plans import credit
from credence.session import list_files, path_exists
from credence.sources.contracts import (
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD_BALANCE,
    INSTALLMENTS_PAYMENTS,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
    TableContract,
    conform,
)

BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class StreamingRollup:
    """A rollup that can run on a stream: its input contract, key, row step and measures."""

    name: str
    contract: TableContract
    key: str
    measures: Callable[[], dict[str, Column]]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def apply(self, rows: DataFrame) -> DataFrame:
        prepared = self.prepare(conform(rows, self.contract))
        return prepared.groupBy(self.key).agg(
            *[expr.alias(name) for name, expr in self.measures().items()]
        )

    @property
    def columns(self) -> list[str]:
        return [self.key] + list(self.measures())


ROLLUPS: dict[str, StreamingRollup] = {
    r.name: r
    for r in (
        StreamingRollup(
            "bureau_balance_rollup", BUREAU_BALANCE, credit.CREDIT_KEY, credit.bureau_balance_measures
        ),
        StreamingRollup(
            "bureau_client_rollup", BUREAU, credit.CLIENT_KEY, credit.bureau_row_measures
        ),
        StreamingRollup(
            "previous_application_rollup",
            PREVIOUS_APPLICATION,
            credit.CLIENT_KEY,
            credit.previous_application_measures,
        ),
        StreamingRollup(
            "installment_rollup",
            INSTALLMENTS_PAYMENTS,
            credit.CLIENT_KEY,
            credit.installment_measures,
            credit.with_payment_behaviour,
        ),
        StreamingRollup(
            "pos_cash_rollup", POS_CASH_BALANCE, credit.CLIENT_KEY, credit.pos_cash_measures
        ),
        StreamingRollup(
            "credit_card_rollup",
            CREDIT_CARD_BALANCE,
            credit.CLIENT_KEY,
            credit.credit_card_measures,
            credit.with_card_utilization,
        ),
    )
}


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id`` of a Parquet table, replacing a replay."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_stream(spark: SparkSession, source_dir: str, contract: TableContract,
                max_files_per_trigger: int | None = None, file_format: str = "parquet") -> DataFrame:
    """A stream of the rows of files landing in ``source_dir`` (read with the contract schema)."""
    reader = spark.readStream.schema(contract.schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def start_rollup(
    spark: SparkSession,
    rollup: StreamingRollup,
    source_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming rollup; ``available_now`` processes what has landed and stops."""
    updates = rollup.apply(read_stream(spark, source_dir, rollup.contract, max_files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, log_dir, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.queryName(f"{rollup.name}_{abs(hash(log_dir)) % 10**8}").start()


def latest_per_key(log: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The last written row of every key (NULL keys form one key) across an update log."""
    values = [c for c in columns if c != key]
    latest = log.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("__row")
    )
    return latest.select(F.col(key), *[F.col(f"__row.{c}").alias(c) for c in values])


def _latest_base(spark: SparkSession, base_dir: str | None) -> tuple[str, int] | None:
    """The newest complete compacted base under ``base_dir``: (path, last batch it covers)."""
    if not base_dir:
        return None
    done = [
        name for name in list_files(spark, base_dir)
        if name.startswith("upto=") and path_exists(spark, f"{base_dir}/{name}/_SUCCESS")
    ]
    if not done:
        return None
    upto = max(int(name.split("=", 1)[1]) for name in done)
    return f"{base_dir}/upto={upto}", upto


def read_log(spark: SparkSession, log_dir: str, columns: list[str], base_dir: str | None = None) -> DataFrame:
    """The update log as rows with ``batch_id``: the newest compacted base plus later batches only."""
    log = spark.read.parquet(log_dir).select(*columns, BATCH_COLUMN)
    base = _latest_base(spark, base_dir)
    if base is None:
        return log
    path, upto = base
    later = log.where(F.col(BATCH_COLUMN) > upto)  # partition pruning: older batches are not read
    return spark.read.parquet(path).select(*columns, BATCH_COLUMN).unionByName(later)


def compact_log(spark: SparkSession, rollup: StreamingRollup, log_dir: str, base_dir: str) -> int:
    """Write the latest row of every key up to the newest batch into a new base; returns that batch.

    Reads of the current result then scan that base and the batches after it,
    so their cost stops growing with the number of micro-batches.  The new base
    goes to its own folder and is complete only with its commit marker; older
    bases and log partitions are left in place.
    """
    log = read_log(spark, log_dir, rollup.columns, base_dir)
    upto = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return -1
    latest = latest_per_key(log.where(F.col(BATCH_COLUMN) <= upto), rollup.key, rollup.columns)
    latest.withColumn(BATCH_COLUMN, F.lit(int(upto)).cast("bigint")).write.mode("overwrite").parquet(
        f"{base_dir}/upto={int(upto)}"
    )
    return int(upto)


def current_rollup(
    spark: SparkSession, rollup: StreamingRollup, log_dir: str, base_dir: str | None = None
) -> DataFrame:
    """The rollup as of the last committed micro-batch."""
    return latest_per_key(read_log(spark, log_dir, rollup.columns, base_dir), rollup.key, rollup.columns)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
