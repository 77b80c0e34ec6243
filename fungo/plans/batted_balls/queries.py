"""Batted-ball build and profiling queries over the standard tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.operators import profiling
from fungo.operators.ordering import spread
from fungo.plans.batted_balls import build, file_profile, files, monthly
from fungo.sources.schemas import PITCH_METRICS
from fungo.sources.tables import load, union_with_source, table_path
from fungo.sources.workspace import new_scratch_path

PROFILED_TABLES = ["pitch_feed", "balls_train", "balls_test"]
LAUNCH_MEASURES = ["launch_speed", "launch_angle"]


def batted_ball_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned, labelled and renumbered batted-ball table from the pitch feed."""
    return build.build_batted_balls(
        spark, table_path(data_dir, "pitch_feed"), new_scratch_path(spark)
    )


def batted_ball_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pitch feed into monthly batted-ball partitions, and return the row counts for each filter."""
    return monthly.load_months(
        spark, table_path(data_dir, "pitch_feed"), new_scratch_path(spark)
    )


def ball_files_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the completeness of the landed batted-ball files, per file and overall."""
    return files.check_completeness(load(spark, data_dir, "ball_file_lines"))


def ball_files_merge_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed batted-ball files into a training and a test set."""
    return files.merge_and_split(
        load(spark, data_dir, "ball_file_lines"), new_scratch_path(spark)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, null count and distinct count of every column in the feed and both batted-ball tables."""
    profiles = {
        name: profiling.column_profile(spread(load(spark, data_dir, name)))
        for name in PROFILED_TABLES
    }
    return union_with_source("table_name", profiles)


def csv_folder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each landed file's columns: inferred type, null and distinct counts, min/max and home run correlation."""
    lines = load(spark, data_dir, "ball_file_lines")
    return file_profile.profile_lines(
        lines, new_scratch_path(spark), "is_hr", LAUNCH_MEASURES
    )


def pitch_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every pair of tracking metrics, over pitches where both are non-null."""
    return profiling.correlation_matrix(
        load(spark, data_dir, "pitch_feed"), PITCH_METRICS
    )


def pitch_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of every feed column, per season."""
    pitches = load(spark, data_dir, "pitch_feed")
    return profiling.approximate_distinct(spread(pitches), _season(), pitches.columns)


def pitch_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles of every tracking metric, per season."""
    return profiling.approximate_quartiles(
        spread(load(spark, data_dir, "pitch_feed")), _season(), PITCH_METRICS
    )


def launch_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute launch speed and angle histograms for home runs and for other batted balls."""
    balls = load(spark, data_dir, "balls_train")
    histograms = profiling.class_histograms(balls, LAUNCH_MEASURES, "is_hr")
    return histograms.withColumnRenamed("n_rows", "n_balls")


def ball_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home run class distribution and the class weights that correct the imbalance."""
    return profiling.class_balance(
        load(spark, data_dir, "balls_train"), "is_hr"
    ).withColumnRenamed("n_rows", "n_balls")


def _season() -> Column:
    return F.year("game_date").alias("season")
