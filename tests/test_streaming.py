"""Streaming rollups and ingestion: restarts neither lose nor double-count rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from credence.plans import credit
from credence.sources.catalog import read_table
from credence.sources.contracts import INSTALLMENTS_PAYMENTS
from credence.streaming import ingest
from credence.streaming.rollups import (
    ROLLUPS,
    compact_log,
    current_rollup,
    run_to_completion,
    start_rollup,
    write_batch,
)
from tests.conftest import assert_same_rows, table_folder


def _staged_files(df, folder, pieces, fmt="parquet"):
    writer = df.coalesce(1).write.option("maxRecordsPerFile", max(1, df.count() // pieces + 1))
    if fmt == "csv":
        writer.option("header", True).csv(folder)
    else:
        writer.parquet(folder)
    return [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.startswith("part-")
            and f.endswith("." + fmt)]


def _land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for path in files:
        os.rename(path, os.path.join(landing, os.path.basename(path)))


def test_streaming_rollup_resumes_without_loss_or_double_counting(spark):
    work = tempfile.mkdtemp(prefix="run-")
    payments = read_table(spark, table_folder("sf0.001"), "installments_payments")
    files = _staged_files(payments, f"{work}/staging", 5)
    rollup = ROLLUPS["installment_rollup"]
    for wave in (files[:2], files[2:], []):
        _land(wave, f"{work}/landing")
        run_to_completion(start_rollup(spark, rollup, f"{work}/landing", f"{work}/log",
                                       f"{work}/checkpoint", max_files_per_trigger=1))
        if wave:
            compact_log(spark, rollup, f"{work}/log", f"{work}/base")
    batch = credit.installment_rollup(payments)
    for base in (None, f"{work}/base"):  # with and without the compacted base
        streamed = current_rollup(spark, rollup, f"{work}/log", base)
        assert streamed.columns == batch.columns
        assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()], batch.columns)


def test_replayed_batch_replaces_its_own_output(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/log"
    rows = spark.createDataFrame([(1, 2.0)], "k bigint, v double")
    write_batch(rows, path, 0)
    write_batch(rows.withColumn("v", F.lit(3.0)), path, 1)
    write_batch(rows.withColumn("v", F.lit(3.0)), path, 1)  # the same batch again after a failure
    assert sorted((r["batch_id"], r["v"]) for r in spark.read.parquet(path).collect()) == [(0, 2.0), (1, 3.0)]


def test_ingest_appends_valid_files_once_and_rejects_the_rest(spark):
    work = tempfile.mkdtemp(prefix="run-")
    payments = read_table(spark, table_folder("sf0.001"), "installments_payments")
    files = _staged_files(payments, f"{work}/valid", 4, "csv")
    broken = _staged_files(payments.drop("AMT_PAYMENT").limit(10), f"{work}/broken", 1, "csv")
    args = (INSTALLMENTS_PAYMENTS, f"{work}/target", f"{work}/rejects", f"{work}/checkpoint")
    for wave in (files[:2] + broken, files[2:], []):
        _land(wave, f"{work}/landing")
        run_to_completion(ingest.start_ingest(spark, f"{work}/landing", *args))
    rows = ingest.ingested_rows(spark, f"{work}/target", INSTALLMENTS_PAYMENTS)
    assert rows.dtypes == [(n, t) for n, t in INSTALLMENTS_PAYMENTS.columns]
    assert rows.count() == payments.count()
    assert rows.exceptAll(payments).count() == 0 and payments.exceptAll(rows).count() == 0
    rejects = ingest.rejected_files(spark, f"{work}/rejects").collect()
    assert len(rejects) == 1 and "AMT_PAYMENT" in rejects[0]["reason"]
