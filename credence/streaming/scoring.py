"""Score applications as they stream in, each exactly once, with a fitted classifier.

The classifier, its training snapshot's vocabulary and the clients' history
rollups are fixed beforehand.  The rollups are stored as tables once, so each
micro-batch only looks its applications up in them (one join per rollup,
planned by Spark from the batch's size) instead of re-aggregating the
histories.  Scores are written as partition ``batch_id=<id>``, replaced if a
failed batch is replayed, and the checkpoint records which files were scored,
so a restart neither drops nor rescores an application.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from credence.plans import credit, model
from credence.sources.contracts import APPLICATION, conform
from credence.streaming.rollups import read_stream, write_batch


def score_applications(
    applications: DataFrame,
    fitted: GBTClassificationModel,
    vocabulary: DataFrame,
    rollups: list[DataFrame],
) -> DataFrame:
    """SK_ID_CURR, score and prediction of each application row.

    The rollups are first reduced to the clients at hand, so a small batch is sent to them and they are not shuffled.
    """
    clients = applications.select(credit.CLIENT_KEY)
    rollups = [rollup.join(clients, credit.CLIENT_KEY, "left_semi") for rollup in rollups]
    features = credit.features_from_rollups(conform(applications, APPLICATION), rollups, vocabulary)
    return model.with_prediction(model.score(fitted, features)).select(
        credit.CLIENT_KEY, "score", "prediction"
    )


def start_scoring(
    spark: SparkSession,
    landing_dir: str,
    fitted: GBTClassificationModel,
    vocabulary: DataFrame,
    rollups: list[DataFrame],
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start scoring application files landing in ``landing_dir``."""
    arrivals = read_stream(spark, landing_dir, APPLICATION, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(score_applications(batch, fitted, vocabulary, rollups), output_dir, batch_id)

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def scored_applications(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select(credit.CLIENT_KEY, "score", "prediction")
