"""Read a directory of CSV files with differing headers.

Spark's CSV reader maps fields to columns by position. This module instead reads the files as text, which keeps them
splittable, and joins each line to the column positions from its own file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fungo.functions.arrays import nested_literal
from fungo.functions.cells import STRICT_BOOLEAN_VALUES, parse_cell
from fungo.operators.lookup import join_lookup
from fungo.operators.ordering import rank_rows, spread
from fungo.sources import filesystem
from fungo.sources.schemas import TEXT
from fungo.sources.tables import file_position

CSV_SUFFIX = ".csv"
# Matches a quoted field, with quotes escaped by doubling. The closing quote is optional to allow truncated lines.
_QUOTED_FIELD_PATTERN = '"([^"]*+(?:""[^"]*+)*+)"?'


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``file_name``, 1-based ``line_no`` and ``line_text`` for each line of the CSV files in a directory."""
    filesystem.require_exists(spark, directory)
    # File names are percent-encoded, but plus signs are literal and must not be decoded as spaces.
    file_name = F.expr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    )
    raw_df = spark.read.text(directory, pathGlobFilter=f"*{CSV_SUFFIX}")
    lines = raw_df.select(
        file_name, F.col("value").alias("line_text"), file_position().alias("position")
    )
    return rank_rows(lines, ["file_name"], ["position"], "line_no").select(
        "file_name", "line_no", "line_text"
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines into the ``schema`` columns by header name, using the first occurrence of a duplicate name.

    ``is_data`` is false for headers and empty lines. ``is_complete`` is true for data lines in which no schema
    field is missing, empty or malformed.
    """
    lines = lines.where(F.col("file_name").endswith(CSV_SUFFIX))
    field_names = nested_literal(schema.fieldNames(), "array<string>")
    positions = F.transform(
        field_names, lambda name: F.array_position("cells", name).cast("int") - 1
    )
    header_positions = with_cells(lines.where("line_no = 1")).select(
        "file_name", positions.alias("positions")
    )

    extract_exprs = (
        f"get(cells, positions[{index}]) AS {name}"
        for index, name in enumerate(schema.fieldNames())
    )
    parse_exprs = (
        f"{parse_cell(field.name, field.dataType, STRICT_BOOLEAN_VALUES)} AS {field.name}"
        for field in schema
    )
    all_present = " AND ".join(
        (
            f"({field.name} <> '') IS TRUE"
            if field.dataType == TEXT
            else f"{field.name} IS NOT NULL"
        )
        for field in schema
    )
    return (
        with_cells(join_lookup(spread(lines), header_positions, ["file_name"]))
        .selectExpr(
            "file_name",
            "line_no",
            "line_no > 1 AND line_text <> '' AS is_data",
            *extract_exprs,
        )
        .selectExpr("file_name", "line_no", "is_data", *parse_exprs)
        .withColumn("is_complete", F.expr(f"is_data AND {all_present}"))
    )


def compute_completeness_by_file(parsed_df: DataFrame) -> DataFrame:
    """Count total and incomplete data rows per file in the output of ``parse_lines``."""
    return parsed_df.groupBy("file_name").agg(
        F.expr("count_if(is_data) AS n_rows"),
        F.expr("count_if(is_data AND NOT is_complete) AS n_incomplete"),
    )


def with_cells(lines: DataFrame) -> DataFrame:
    """Add a ``cells`` array of unquoted field values. Most lines have no quotes and only need a split on commas."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(cell, f"^{_QUOTED_FIELD_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    line = F.col("line_text")
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*)")
    )
    unquoted_cells = F.when(line.contains('"'), F.transform(cells, unquote)).otherwise(
        F.split(line, ",")
    )
    return lines.withColumn("cells", unquoted_cells)
