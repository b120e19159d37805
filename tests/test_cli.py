"""The command line lists the jobs and writes one job's result as Parquet."""

from __future__ import annotations

import tempfile

from credence.__main__ import job_registry, main
from tests.conftest import table_folder


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "feature_table" in listed and "daily" in listed and listed == sorted(job_registry())


def test_run_writes_the_job_result(spark):
    out = tempfile.mkdtemp(prefix="run-") + "/months"
    assert main(["run", "delinquency_by_month", "--tables", table_folder("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["MONTHS_BALANCE", "credit_months", "late_months", "severe_months", "late_share"]
    assert written.count() > 0
