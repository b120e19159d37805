"""credence: a credit-default feature pipeline, classifier and reports built on Spark.

The library validates loan applications and six credit-history extracts against
their contracts, rolls the histories up to one row per applicant, derives
encoded, time and ratio features, keeps the result as dated Parquet snapshots,
and trains, scores and evaluates a boosted-tree default classifier with MLlib.
Every stage is a Spark DataFrame job: no table passes through the driver.
"""

__version__ = "0.1.0"
