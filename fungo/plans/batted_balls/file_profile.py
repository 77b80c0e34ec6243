"""Profile CSV files that have no declared schema, using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.functions.arrays import nested_literal
from fungo.operators.correlation import RANKING_DECIMALS
from fungo.operators.lookup import join_lookup
from fungo.operators.ordering import spread
from fungo.sources.landed_files import CSV_SUFFIX, read_lines, with_cells
from fungo.sources.tables import write_csv_tables
from fungo.sources.workspace import materialize

# Strings that data tools commonly write for missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
N_BINS = 30

_COLUMN_KEY = ["file_name", "column_no"]


def profile_csv_files(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    label: str | None = None,
    histograms: Sequence[str] = (),
) -> DataFrame:
    """Write inferred types, null and distinct counts, correlations and histograms for CSV files with headers."""
    return profile_lines(
        read_lines(spark, input_path), output_folder, label, histograms
    )


def profile_lines(
    lines: DataFrame, output_folder: str, label: str | None, histograms: Sequence[str]
) -> DataFrame:
    """Write profiling reports for raw CSV lines and return the profile, with one row per file and column.

    A column's type is the first of bigint, double, boolean and string that fits all its values. Numeric columns also
    get their min, max and correlation with the file's first column named ``label``, if that is numeric too.
    """
    lines = lines.where(F.col("file_name").endswith(CSV_SUFFIX))
    headers = with_cells(lines.where("line_no = 1")).select(
        "file_name", F.posexplode("cells")
    )
    headers = materialize(
        headers.selectExpr("file_name", "pos + 1 AS column_no", "col AS column_name")
    )
    data_df = with_cells(spread(lines).where("line_no > 1 AND line_text <> ''"))
    normalized_cells = F.transform(
        "cells", lambda cell: F.when(~cell.isin(*NULL_MARKERS), cell)
    )
    data_df = materialize(
        data_df.select(
            "file_name",
            normalized_cells.alias("cells"),
            F.transform("cells", _parse_finite_double).alias("numbers"),
        )
    )

    column_stats = materialize(_compute_column_stats(headers, data_df))
    numeric_stats = column_stats.where("min_value IS NOT NULL")
    label_positions = headers.where(F.col("column_name") == F.lit(label)).groupBy(
        "file_name"
    )
    label_positions = label_positions.agg(F.min("column_no").alias("other_no"))
    correlations = materialize(_compute_correlations(numeric_stats, data_df))
    label_correlations = correlations.join(label_positions, ["file_name", "other_no"])
    profile = column_stats.join(
        label_correlations.selectExpr(*_COLUMN_KEY, "correlation AS label_correlation"),
        _COLUMN_KEY,
        "left",
    )
    is_histogram_col = F.array_contains(
        nested_literal(list(histograms), "array<string>"), F.col("column_name")
    )
    reports = {
        "profile": profile,
        "types": column_stats.groupBy("file_name", "data_type").agg(
            F.count("*").alias("n_columns")
        ),
        "correlations": correlations,
        "histograms": _compute_histograms(
            numeric_stats.where(is_histogram_col).join(
                label_positions, "file_name", "left"
            ),
            data_df,
        ),
    }
    write_csv_tables(reports, output_folder)
    return profile


def _parse_finite_double(cell: Column) -> Column:
    number = F.when(
        cell.rlike(r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"),
        cell.try_cast("double"),
    )
    return F.when(F.abs(number) < float("inf"), number)


def _compute_column_stats(headers: DataFrame, data_df: DataFrame) -> DataFrame:
    cells = data_df.select("file_name", F.posexplode("cells")).where("col IS NOT NULL")
    value_counts = cells.groupBy(
        "file_name", (F.col("pos") + 1).alias("column_no"), F.col("col").alias("text")
    ).count()
    bigint_value = F.when(
        F.col("text").rlike(r"^[+-]?[0-9]++\z"), F.col("text").try_cast("bigint")
    )
    agg_exprs = [
        "sum(count) AS n_present",
        "count(*) AS n_texts",
        "count(DISTINCT whole) AS n_wholes",
        "count(DISTINCT real) AS n_reals",
        "min(real) AS least",
        "max(real) AS most",
        """CASE count(*) WHEN count(whole) THEN 'bigint' WHEN count(real) THEN 'double'
                         WHEN count_if(text IN ('True', 'False')) THEN 'boolean' END AS fitting""",
    ]
    stats = (
        value_counts.withColumns(
            {"whole": bigint_value, "real": _parse_finite_double(F.col("text"))}
        )
        .groupBy(*_COLUMN_KEY)
        .agg(*map(F.expr, agg_exprs))
    )
    row_counts = data_df.groupBy("file_name").agg(F.count("*").alias("n_rows"))
    joined_df = headers.join(stats, _COLUMN_KEY, "left").join(
        row_counts, "file_name", "left"
    )
    return joined_df.fillna(0, ["n_rows", "n_present", "n_texts"]).selectExpr(
        *_COLUMN_KEY,
        "column_name",
        "coalesce(fitting, 'string') AS data_type",
        "n_rows - n_present AS n_missing",
        "n_present",
        "CASE fitting WHEN 'bigint' THEN n_wholes WHEN 'double' THEN n_reals ELSE n_texts END AS n_distinct",
        "if(fitting IN ('bigint', 'double'), least, NULL) AS min_value",
        "if(fitting IN ('bigint', 'double'), most, NULL) AS max_value",
    )


def _compute_correlations(numeric_stats: DataFrame, data_df: DataFrame) -> DataFrame:
    """Compute each file's pairwise-complete correlation matrix by aggregating the upper triangle and mirroring it."""
    numeric_positions = numeric_stats.groupBy("file_name").agg(
        F.sort_array(F.collect_list("column_no")).alias("places")
    )
    pairs = (
        join_lookup(data_df, numeric_positions, ["file_name"])
        .selectExpr(
            "file_name", "numbers", "places", "posexplode(places) AS (skipped, a)"
        )
        .selectExpr(
            "file_name",
            "numbers",
            "a",
            "explode(slice(places, skipped + 1, size(places))) AS b",
        )
        .selectExpr(
            "file_name",
            "a",
            "b",
            "get(numbers, a - 1) AS x",
            "get(numbers, b - 1) AS y",
        )
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    upper_triangle = pairs.dropna().groupBy("file_name", "a", "b")
    upper_triangle = upper_triangle.agg(
        F.expr(
            f"if(min(x) < max(x) AND min(y) < max(y), round({pearson}, {RANKING_DECIMALS}), NULL) AS r"
        )
    )
    mirror_expr = "inline(array_distinct(array((a AS column_no, b AS other_no), (b AS column_no, a AS other_no))))"
    matrix = upper_triangle.selectExpr(
        "file_name", "nanvl(r, NULL) AS correlation", mirror_expr
    )
    names = numeric_stats.select(*_COLUMN_KEY, "column_name")
    other_names = names.toDF("file_name", "other_no", "other_name")
    return names.join(other_names.join(matrix, ["file_name", "other_no"]), _COLUMN_KEY)


def _compute_histograms(column_stats: DataFrame, data_df: DataFrame) -> DataFrame:
    """Count values per observed label in equal-width bins from each column's min to max, including empty bins."""
    padding = "if(min_value = max_value, 0.5D, 0D)"
    bin_spec = f"""struct(column_no, column_name, other_no, min_value - {padding} AS low,
                       (max_value - min_value + 2 * {padding}) / {N_BINS} AS step)"""
    bin_specs = column_stats.groupBy("file_name").agg(
        F.collect_list(F.expr(bin_spec)).alias("scales")
    )
    values = join_lookup(data_df, bin_specs, ["file_name"]).select(
        "*", F.inline("scales")
    )
    values = values.selectExpr(
        "*", "get(numbers, column_no - 1) AS value", "get(cells, other_no - 1) AS label"
    )
    group_cols = [*_COLUMN_KEY, "column_name", "label"]
    counts = (
        values.where("value IS NOT NULL")
        .groupBy(
            *group_cols,
            "low",
            "step",
            F.expr(f"least({N_BINS}, int((value - low) / step + 1e-9) + 1) AS bin_no"),
        )
        .count()
        .groupBy(*group_cols, "low", "step")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
    )
    return counts.selectExpr(
        "*", f"explode(sequence(1, {N_BINS})) AS bin_no"
    ).selectExpr(
        *group_cols,
        "bin_no",
        "low + (bin_no - 1) * step AS bin_low",
        "low + bin_no * step AS bin_high",
        "coalesce(counts[bin_no], 0) AS n_rows",
    )
