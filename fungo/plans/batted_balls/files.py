"""Validate a folder of landed batted-ball files and merge them into training and test sets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.errors import DataError
from fungo.functions.numeric import safe_divide, totals
from fungo.operators.splits import random_split
from fungo.sources.landed_files import (
    compute_completeness_by_file,
    parse_lines,
    read_lines,
)
from fungo.sources.schemas import BATTED_BALLS
from fungo.sources.tables import write_csv_tables
from fungo.sources.workspace import materialize

log = logging.getLogger(__name__)

ALL_FILES = "(all)"
MAX_INCOMPLETE_PERCENT = 40
SPLIT_SEED = 42
_MAX_ERROR_EXAMPLES = 5


def check_completeness(lines: DataFrame) -> DataFrame:
    """Report incomplete row counts and the strict and lenient check results, per file and overall."""
    file_stats = compute_completeness_by_file(parse_lines(lines, BATTED_BALLS))
    overall_stats = file_stats.agg(
        F.lit(ALL_FILES).alias("file_name"), *totals(["n_rows", "n_incomplete"])
    )
    check_cols = {
        "incomplete_share": safe_divide("n_incomplete", "n_rows"),
        "passes_strict": F.expr("n_incomplete = 0"),
        "passes_lenient": F.expr(
            f"100 * n_incomplete <= {MAX_INCOMPLETE_PERCENT} * n_rows"
        ),
    }
    return file_stats.unionByName(overall_stats).withColumns(check_cols)


def merge_and_split(
    lines: DataFrame, output_folder: str, strict: bool = False
) -> DataFrame:
    """Enforce the completeness threshold, then write the complete rows of all files as an 80/20 train/test split."""
    parsed_df = materialize(parse_lines(lines, BATTED_BALLS))
    file_stats = compute_completeness_by_file(parsed_df)
    n_files, n_rows, n_incomplete = file_stats.agg(
        F.count("*"), *totals(["n_rows", "n_incomplete"])
    ).first()
    log.info(
        "Read %d files with %d rows, of which %d are incomplete.",
        n_files,
        n_rows,
        n_incomplete,
    )
    allowed_percent = 0 if strict else MAX_INCOMPLETE_PERCENT
    if 100 * n_incomplete > allowed_percent * n_rows:
        message = f"{n_incomplete} of {n_rows} rows are incomplete, where {allowed_percent}% are allowed"
        raise DataError(f"{message}:\n{_format_incomplete_rows(parsed_df)}")
    complete_df = parsed_df.where("is_complete").drop("is_data", "is_complete")
    balls = random_split(complete_df, ["file_name", "line_no"], SPLIT_SEED)
    write_split(balls, output_folder)
    return balls


def merge_ball_files(
    spark: SparkSession, input_folder: str, output_folder: str, strict: bool = False
) -> DataFrame:
    """Merge a folder of batted-ball CSV files with differing headers into a training and a test file."""
    return merge_and_split(read_lines(spark, input_folder), output_folder, strict)


def write_split(balls: DataFrame, folder: str) -> None:
    """Write each split's 34 schema columns as CSV with a header, to ``folder/train`` and ``folder/test``."""
    columns = BATTED_BALLS.fieldNames()
    splits = {
        name: balls.where(F.col("split_name") == name).selectExpr(*columns)
        for name in ("train", "test")
    }
    write_csv_tables(splits, folder)


def _format_incomplete_rows(parsed_df: DataFrame) -> str:
    rows = (
        parsed_df.where("is_data AND NOT is_complete")
        .orderBy("file_name", "line_no")
        .take(_MAX_ERROR_EXAMPLES)
    )
    null_cols = [
        ", ".join(name for name in BATTED_BALLS.fieldNames() if row[name] is None)
        for row in rows
    ]
    return "\n".join(
        f"{row.file_name} line {row.line_no} lacks {names}"
        for row, names in zip(rows, null_cols)
    )
