"""Keep every applicant's joined row of history rollups current while all seven tables stream in.

Four client rollups, the bureau's row measures per client and the per-credit
bureau months rollup run as streaming aggregations
(``credence.streaming.rollups``).  Applications, and the (client, credit) keys
of bureau rows, are appended exactly once to stored tables partitioned by
micro-batch.  The bureau's four month measures depend on both streams (a
credit's months count once per bureau row of the credit), so they are
aggregated when the view is read, from the stored keys and the current credit
rollup: two key columns, not the bureau table.  Each stream keeps its own
checkpoint, so any of them can stop and resume without loss or double
counting.

``current_client_features`` reads the latest state of everything: one row per
stored application with all 46 rollup columns, exactly as the batch client
join over the rows that have arrived.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from credence.plans import credit
from credence.sources.contracts import APPLICATION, BUREAU, CONTRACTS, TableContract
from credence.streaming.rollups import (
    ROLLUPS,
    current_rollup,
    read_stream,
    start_rollup,
    write_batch,
)

# Client-keyed rollups maintained as streaming state, in feature-table order.
CLIENT_STREAM_ROLLUPS = {
    "previous_application": "previous_application_rollup",
    "installments_payments": "installment_rollup",
    "pos_cash_balance": "pos_cash_rollup",
    "credit_card_balance": "credit_card_rollup",
}


@dataclass(frozen=True)
class StreamLayout:
    """Where the landed files, stored tables, update logs and checkpoints of each table live."""

    root: str

    def landing(self, table: str) -> str:
        return f"{self.root}/landing/{table}"

    def store(self, table: str) -> str:
        return f"{self.root}/store/{table}"

    def checkpoint(self, table: str) -> str:
        return f"{self.root}/checkpoints/{table}"

    def bureau_keys(self) -> str:
        return f"{self.root}/store/bureau_keys"

    def bureau_clients(self) -> str:
        return f"{self.root}/store/bureau_clients"


def start_append(
    spark: SparkSession,
    contract: TableContract,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    columns: list[str] | None = None,
) -> StreamingQuery:
    """Append landed rows (or just ``columns``) to a stored table, one replaceable partition per micro-batch."""
    rows = read_stream(spark, landing_dir, contract)
    if columns:
        rows = rows.select(*columns)
    writer = (
        rows.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, store_dir, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_client_feature_streams(
    spark: SparkSession, layout: StreamLayout, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the eight streams (two appends, six rollups); returns their queries."""
    queries = [
        start_append(spark, APPLICATION, layout.landing("application"), layout.store("application"),
                     layout.checkpoint("application"), available_now),
        start_append(spark, BUREAU, layout.landing("bureau"), layout.bureau_keys(),
                     layout.checkpoint("bureau_keys"), available_now,
                     columns=[credit.CLIENT_KEY, credit.CREDIT_KEY]),
        start_rollup(spark, ROLLUPS["bureau_client_rollup"], layout.landing("bureau"),
                     layout.bureau_clients(), layout.checkpoint("bureau_clients"), available_now),
        start_rollup(spark, ROLLUPS["bureau_balance_rollup"], layout.landing("bureau_balance"),
                     layout.store("bureau_balance"), layout.checkpoint("bureau_balance"), available_now),
    ]
    for table, rollup_name in CLIENT_STREAM_ROLLUPS.items():
        queries.append(
            start_rollup(spark, ROLLUPS[rollup_name], layout.landing(table), layout.store(table),
                         layout.checkpoint(table), available_now)
        )
    return queries


def _stored(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(path).select(*CONTRACTS[table].names)


def current_client_features(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """One row per arrived application: its columns and the current 46 rollup columns."""
    applications = _stored(spark, layout.store("application"), "application")
    keys = spark.read.parquet(layout.bureau_keys()).select(credit.CLIENT_KEY, credit.CREDIT_KEY)
    credit_months = current_rollup(spark, ROLLUPS["bureau_balance_rollup"], layout.store("bureau_balance"))
    month_measures = credit.rollup(
        credit.attach(keys, [credit_months], credit.CREDIT_KEY), credit.CLIENT_KEY, credit.bureau_month_measures()
    )
    row_measures = current_rollup(spark, ROLLUPS["bureau_client_rollup"], layout.bureau_clients())
    bureau_client = credit.attach(row_measures, [month_measures], credit.CLIENT_KEY)
    others = [
        current_rollup(spark, ROLLUPS[name], layout.store(table))
        for table, name in CLIENT_STREAM_ROLLUPS.items()
    ]
    return credit.attach(applications, [bureau_client] + others, credit.CLIENT_KEY)
