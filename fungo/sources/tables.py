"""Schema-aware readers and round-trip-safe writers for Parquet and CSV with headers."""

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fungo.errors import DataError, SetupError
from fungo.functions.cells import parse_cell, quoted
from fungo.session import run_concurrently
from fungo.sources import filesystem
from fungo.sources.schemas import HEADER_ALIASES, TABLES, TEXT

log = logging.getLogger(__name__)

# Preserve whitespace. A quoted empty field is an empty string, while an unquoted one is null.
_CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\0",
    "enforceSchema": False,
}
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Marker file written to every job output folder. Only folders with this marker are ever overwritten.
_OUTPUT_MARKER = "_FUNGO_OUTPUT"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_input(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read a Parquet or CSV (with header) file or folder and cast its columns to ``schema``.

    Columns are matched by name or alias in any order, and extra columns are dropped. Values that cannot be
    cast become null. A missing column raises ``DataError`` unless it is ``optional``, in which case it is omitted.
    """
    raw_df = read_file(spark, path)
    return raw_df.selectExpr(*build_cast_exprs(raw_df, path, schema, optional).values())


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a Parquet or CSV (with header) file or folder. CSV columns are read as strings."""
    filesystem.require_exists(spark, path)
    return (
        spark.read.parquet(path) if _is_parquet(spark, path) else _read_csv(spark, path)
    )


def build_cast_exprs(
    raw_df: DataFrame, path: str, schema: StructType, optional: Collection[str]
) -> dict[str, str]:
    """Map each source column that matches a schema field to a SQL expression that casts and renames it."""
    source_types = {field.name: field.dataType for field in raw_df.schema}
    exprs, missing = {}, []
    for field in schema:
        source = (
            field.name if field.name in source_types else HEADER_ALIASES.get(field.name)
        )
        if source not in source_types:
            missing.append(field.name)
        elif source_types[source] == TEXT:
            exprs[source] = (
                f"{parse_cell(quoted(source), field.dataType)} AS {field.name}"
            )
        else:
            exprs[source] = (
                f"try_cast({quoted(source)} AS {field.dataType.simpleString()}) AS {field.name}"
            )
    if missing_required := [name for name in missing if name not in optional]:
        raise DataError(f"{path} lacks the columns {', '.join(missing_required)}.")
    return exprs


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that may have different headers or multiline fields.

    Spark maps fields by position and splits files at any line break, so external files are pre-scanned and
    grouped by header. Of these, only files with a line ending inside quotes use the unsplittable multiLine mode.
    """
    if _OUTPUT_MARKER in filesystem.list_names(spark, path):
        return spark.read.options(**_CSV_READ_OPTIONS, multiLine=True).csv(path)
    lines_df = spark.read.text(path).select("value", file_position().alias("position"))
    unbalanced_line_count = F.expr(
        """count_if((length(value) - length(replace(value, '"'))) % 2 = 1)"""
    )
    file_stats_df = lines_df.groupBy("position.path").agg(
        F.min_by("value", "position"), unbalanced_line_count
    )
    groups = defaultdict(list)
    for file, header, n_unbalanced in sorted(file_stats_df.collect()):
        groups[header, n_unbalanced > 0].append(file)
        if n_unbalanced:
            log.warning(
                "%d lines of %s have an unmatched quote; taking them for cells that span lines.",
                n_unbalanced,
                file,
            )
    if len(groups) <= 1:
        return spark.read.options(
            **_CSV_READ_OPTIONS, multiLine=any(multiline for _, multiline in groups)
        ).csv(path)
    group_dfs = (
        spark.read.options(**_CSV_READ_OPTIONS, multiLine=multiline).csv(
            [_escape_glob_path(file) for file in files]
        )
        for (_, multiline), files in groups.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), group_dfs)


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    names = [
        name
        for name in filesystem.list_names(spark, path)
        if not name.startswith(("_", "."))
    ]
    return bool(names) and _is_parquet(spark, f"{path}/{names[0]}")


def file_position() -> Column:
    """Return a sort key that orders the rows of a file scan by file name, then by position in the file."""
    return F.struct(
        F.input_file_name().alias("path"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    null_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_cols
    }
    return df.withColumns(null_cols).selectExpr(*schema.fieldNames())


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame (e.g. fitted values or report rows) via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_with_source(source_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union the DataFrames by name, prepending a ``source_col`` column that holds each one's key."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(key).alias(source_col), "*") for key, df in dfs.items()),
    )


def write_csv(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    keep_other_partitions: bool = False,
) -> None:
    """Write CSV with a header, overwriting either the whole output or only the partitions present in ``df``."""
    bool_cols = {
        name: F.initcap(F.col(name).cast("string"))
        for name, dtype in df.dtypes
        if dtype == "boolean"
    }
    writer = df.withColumns(bool_cols).write.options(
        **_CSV_WRITE_OPTIONS,
        partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
    )
    with _guard_output_folder(df.sparkSession, folder):
        writer.save(folder, format="csv", mode="overwrite", partitionBy=partition_by)


def write_empty_partition(df: DataFrame, folder: str, partition: str) -> None:
    """Write only the header of ``df`` to one partition of a CSV output, such as ``month=2020-03``."""
    with _guard_output_folder(df.sparkSession, folder):
        df.limit(0).write.options(**_CSV_WRITE_OPTIONS).csv(
            f"{folder}/{partition}", mode="overwrite"
        )


def write_csv_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table as CSV with a header to a subfolder named after it."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark, lambda name: write_csv(tables[name], f"{folder}/{name}"), tables
    )


def write_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write Parquet, overwriting any previous output, and return a DataFrame that reads the written files."""
    with _guard_output_folder(df.sparkSession, folder):
        df.write.parquet(folder, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def _guard_output_folder(spark: SparkSession, folder: str) -> Iterator[None]:
    """Allow writing to ``folder`` only if it is empty or a previous job output, so a typo cannot cause data loss."""
    names = filesystem.list_names(spark, folder)
    contents = [
        name for name in names if not name.startswith(("_temporary", ".spark-staging"))
    ]
    if contents and _OUTPUT_MARKER not in names:
        raise SetupError(
            f"Not writing to {folder}: it holds {contents[-1]}, which is no job output."
        )
    # Mark first so an interrupted write can be retried, and again after because a full overwrite deletes the marker.
    _mark_as_output(spark, folder)
    yield
    _mark_as_output(spark, folder)


def _mark_as_output(spark: SparkSession, folder: str) -> None:
    if not filesystem.exists(spark, f"{folder}/{_OUTPUT_MARKER}"):
        filesystem.write_bytes(spark, f"{folder}/{_OUTPUT_MARKER}", b"")
