"""Streaming jobs that ingest Parquet files from a landing folder.

Each function returns a ``StreamingSink``: call ``start`` to keep its table updated, or ``catch_up`` for a single run.
Transformations are shared with the batch jobs, so results do not depend on batching, arrival order or restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fungo.functions.dates import to_utc_date
from fungo.operators import metrics
from fungo.plans.batted_balls import feed
from fungo.plans.box_scores.summaries import SIDE_KEY, batting_sides
from fungo.plans.home_runs.jobs import PREDICTION
from fungo.plans.home_runs.model import HomeRunModel
from fungo.plans.scores.reports import MODEL_SPLIT_KEY
from fungo.sources import schemas
from fungo.streaming.sinks import AppendSink, StreamingSink, UpsertSink

FILES_PER_BATCH = 1_000


def follow_batting(
    spark: SparkSession,
    landing_folder: str,
    store_folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingSink:
    """Upsert batting totals per team and game as batting lines arrive."""
    batting_df = _read_file_stream(
        spark, landing_folder, schemas.BATTING_LINES, files_per_batch
    )
    return UpsertSink(batting_sides(batting_df), store_folder, SIDE_KEY)


def follow_batted_balls(
    spark: SparkSession,
    landing_folder: str,
    store_folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingSink:
    """Append batted balls from the pitch stream to a table partitioned by season."""
    pitches_df = _read_file_stream(
        spark, landing_folder, schemas.PITCH_FEED, files_per_batch
    )
    return AppendSink(
        feed.select_batted_balls(pitches_df), store_folder, partition_by=("season",)
    )


def follow_home_run_scores(
    spark: SparkSession,
    model_folder: str,
    landing_folder: str,
    store_folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingSink:
    """Score each complete batted ball in the stream with the saved home-run model and append the predictions."""
    pitches_df = _read_file_stream(
        spark, landing_folder, schemas.PITCH_FEED, files_per_batch
    )
    keyed_df = pitches_df.withColumn(
        "pitch", F.struct("game_pk", "at_bat_number", "pitch_number")
    )
    balls_df = feed.select_batted_balls(keyed_df, keep=["pitch"]).where(
        feed.is_complete()
    )
    predictions_df = HomeRunModel.load(spark, model_folder).predict(balls_df)
    return AppendSink(
        predictions_df.select("pitch.*", "is_hr", *PREDICTION), store_folder
    )


def follow_score_metrics(
    spark: SparkSession,
    landing_folder: str,
    store_folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingSink:
    """Upsert each model's confusion counts, accuracy and F1 per UTC day as predictions are logged."""
    predictions_df = _read_file_stream(
        spark, landing_folder, schemas.SCORE_LOG, files_per_batch
    )
    keys = [*MODEL_SPLIT_KEY, "log_date"]
    daily_df = (
        predictions_df.withColumn("log_date", to_utc_date("logged_at"))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(actual IS NULL) AS n_unlabelled"),
            *metrics.confusion_counts(),
        )
    )
    return UpsertSink(
        daily_df.withColumns(metrics.confusion_rates()).drop("precision", "recall"),
        store_folder,
        keys,
    )


def _read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
