"""Clean a raw feature file and build the win model inputs: 47 standard features plus any user-defined ones."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.errors import DataError
from fungo.functions.cells import parse_cell, quoted
from fungo.functions.dates import parse_day_first_date
from fungo.operators.examples import assemble_features
from fungo.operators.ordering import number_rows
from fungo.operators.profiling import numeric_columns, top_correlations
from fungo.operators.quantiles import column_medians
from fungo.sources.schemas import REAL, TEAM_METRICS, WIN_STATS
from fungo.sources.tables import (
    conform_to_schema,
    build_cast_exprs,
    file_position,
    read_file,
)

log = logging.getLogger(__name__)

TEAM_COLUMNS = ["off_team", "def_team"]

# Missing-value sentinels used in feature files, and the fill value for a missing team.
MISSING_NUMBER_SENTINEL = -1
MISSING_TEXT_MARKERS = ["unknown", "none", ""]
MISSING_TEAM = "missing"

# Form, matchup and trend features, as name -> (SQL template, input columns).
DERIVED_FEATURES = {
    "team_diff_avg": ("{} - {}", ["bat_avg", "bat_avg_week"]),
    "team_diff_obp": ("{} - {}", ["obp", "obp_week"]),
    "team_diff_slg": ("{} - {}", ["slg", "slg_week"]),
    "team_diff_war": ("{} - {}", ["war", "war_week"]),
    "team_diff_wrc": ("{} - {}", ["wrc_plus", "wrc_plus_week"]),
    "runs_to_era_ratio": ("try_divide({}, {} + 0.1D)", ["total_runs", "era"]),
    "recent_performance": ("{} * {} * {}", ["bat_avg_top5", "obp_top5", "slg_top5"]),
    "pitching_quality": ("try_divide({}, {} + 0.1D)", ["opp_k9", "opp_bb9"]),
    "teams_war_diff": ("abs({} - {})", ["war", "opp_war"]),
}
WIN_FEATURES = [*TEAM_METRICS, *DERIVED_FEATURES]

# Index columns added by data tools, and column names reserved by the preprocessing steps.
_INDEX_COLUMN = re.compile(r"Unnamed.*|_c\d+")
_RESERVED_COLUMNS = {
    *WIN_STATS.names,
    *DERIVED_FEATURES,
    "gid",
    "game_year",
    "trial",
    "features",
    "seq_no",
    "split_name",
}


def read_stats(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    numeric: Sequence[str] = (),
) -> DataFrame:
    """Read a feature file's schema columns, plus extra columns inferred as numeric or listed in ``numeric``.

    If the file has no ``row_id``, one is assigned in file order.
    """
    raw_df = read_file(spark, path)
    cast_exprs = build_cast_exprs(
        raw_df, path, WIN_STATS, optional=set(WIN_STATS.fieldNames()) - set(required)
    )
    extra_columns = [name for name in raw_df.columns if name not in cast_exprs]
    custom_features = _infer_numeric_columns(
        raw_df.select(*map(quoted, filter(_is_candidate_feature, extra_columns))),
        numeric,
    )
    if ignored_columns := [
        name for name in extra_columns if name not in custom_features
    ]:
        log.info(
            "These columns of %s are no features: %s.", path, ", ".join(ignored_columns)
        )
    custom_exprs = (
        f"{parse_cell(f'string({quoted(name)})', REAL)} AS {quoted(name)}"
        for name in custom_features
    )
    stats_df = raw_df.selectExpr(*cast_exprs.values(), *custom_exprs)
    if not set(TEAM_METRICS) & set(stats_df.columns):
        raise DataError(f"{path} is no feature file: it has none of the measures.")
    if "row_id" in stats_df.columns:
        return stats_df
    return number_rows(
        stats_df.withColumn("_position", file_position()), ["_position"], "row_id"
    )[0].drop("_position")


def feature_names(stats_df: DataFrame) -> list[str]:
    """Return the standard features followed by any custom numeric columns. String and date columns are excluded."""
    return [*WIN_FEATURES, *filter(_is_candidate_feature, numeric_columns(stats_df))]


def parse_stats(stats_df: DataFrame) -> DataFrame:
    """Parse game dates (null if invalid) and normalise missing team names to ``MISSING_TEAM``."""
    team_exprs = {
        name: F.when(~F.col(name).isin(MISSING_TEXT_MARKERS), F.col(name)).otherwise(
            MISSING_TEAM
        )
        for name in TEAM_COLUMNS
    }
    column_exprs = {"game_date": parse_day_first_date("game_date"), **team_exprs}
    return stats_df.withColumns(
        {name: expr for name, expr in column_exprs.items() if name in stats_df.columns}
    )


def filled(stats_df: DataFrame, columns: Sequence[str] = TEAM_METRICS) -> DataFrame:
    """Impute nulls and sentinels with the exact median of each column's valid values, skipping absent columns."""
    present_columns = [name for name in columns if name in stats_df.columns]
    nullify_template = f"if({{0}} = {MISSING_NUMBER_SENTINEL}, NULL, double({{0}}))"
    nullified_df = stats_df.withColumns(
        {
            name: F.expr(nullify_template.format(quoted(name)))
            for name in present_columns
        }
    )
    medians = column_medians(nullified_df, present_columns).items()
    return nullified_df.withColumns(
        {
            name: F.expr(f"coalesce({quoted(name)}, {median}D)")
            for name, median in medians
        }
    )


def clean_stats(stats_df: DataFrame) -> DataFrame:
    """Parse the stats, add ``game_year`` and impute missing values."""
    parsed_df = parse_stats(stats_df).withColumn("game_year", F.year("game_date"))
    imputed_df = filled(parsed_df, ["game_year", *TEAM_METRICS, "runs_scored"])
    return imputed_df.selectExpr(
        "row_id",
        "game_date",
        "game_year",
        *TEAM_COLUMNS,
        *TEAM_METRICS,
        "runs_scored",
        "win",
    )


def with_derived_features(stats_df: DataFrame) -> DataFrame:
    """Add each derived feature whose input columns are all present."""
    present_columns = set(stats_df.columns)
    derived_exprs = {
        name: F.expr(formula.format(*input_columns))
        for name, (formula, input_columns) in DERIVED_FEATURES.items()
        if present_columns.issuperset(input_columns)
    }
    return stats_df.withColumns(derived_exprs)


def build_model_inputs(
    stats_df: DataFrame, features: Sequence[str] = WIN_FEATURES
) -> DataFrame:
    """Impute with the input's own medians and assemble unscaled ``features``. Unavailable features are null."""
    features_df = with_derived_features(
        filled(stats_df, [name for name in features if name not in DERIVED_FEATURES])
    )
    missing_columns = {
        name: F.lit(None) for name in features if name not in features_df.columns
    }
    return assemble_features(features_df.withColumns(missing_columns), features)


def compute_win_correlations(stats_df: DataFrame) -> DataFrame:
    """Return the correlation matrix of ``win`` and the twenty standard columns most correlated with it."""
    games_df = with_derived_features(
        clean_stats(conform_to_schema(stats_df, WIN_STATS))
    )
    return top_correlations(
        games_df, numeric_columns(games_df, leave_out=["row_id", "win"]), "win"
    )


def _is_candidate_feature(name: str) -> bool:
    return name.lower() not in _RESERVED_COLUMNS and not _INDEX_COLUMN.fullmatch(name)


def _infer_numeric_columns(df: DataFrame, known_numeric: Sequence[str]) -> list[str]:
    """Return numeric and ``known_numeric`` columns, plus string columns whose non-missing values are all numbers."""
    numeric_names = {*known_numeric, *numeric_columns(df)}
    if string_columns := [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in known_numeric
    ]:
        check_template = "bool_and({} IS NOT NULL) FILTER (WHERE {} NOT IN {})"
        check_exprs = (
            check_template.format(
                parse_cell(column, REAL), column, tuple(MISSING_TEXT_MARKERS)
            )
            for column in map(quoted, string_columns)
        )
        numeric_names.update(
            name
            for name, is_numeric in zip(
                string_columns, df.selectExpr(*check_exprs).first()
            )
            if is_numeric
        )
    return [name for name in df.columns if name in numeric_names]
