"""Each job with reference SQL returns the same rows as that SQL, on two scales and the odd tables."""

from __future__ import annotations

import pytest

from credence.__main__ import job_registry
from credence.plans import monitoring, reference_sql, reference_sql_names
from tests.conftest import compare_with_sql, table_folder

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, scale):
    folder = table_folder(scale)
    compare_with_sql(job_registry()[name](spark, folder), reference_sql(name), folder)


@pytest.mark.parametrize("scale", SCALES)
def test_single_feature_auc_matches_sql(spark, scale):
    """Means and sums may tie in one engine and differ in the last digit in the other."""
    folder = table_folder(scale)
    compare_with_sql(monitoring.run_single_feature_auc(spark, folder), monitoring.SINGLE_FEATURE_AUC_SQL, folder, rel=1e-3)
