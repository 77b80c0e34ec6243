"""Shared test helpers, including brute-force reference implementations."""

import inspect
import re
from itertools import accumulate
from pathlib import Path
from types import ModuleType

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fungo.operators.examples import Examples
from fungo.sources.schemas import TABLES


def create_df(
    spark: SparkSession, records: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(
    data_dir: Path, table_name: str, records: list[dict], file_name: str | None = None
) -> str:
    """Write records to Parquet using the named table's schema, and return the directory."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLES[table_name])),
        data_dir / f"{file_name or table_name}.parquet",
    )
    return str(data_dir)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_folder(folder: Path) -> pd.DataFrame:
    return pd.concat(pd.read_csv(path) for path in sorted(folder.rglob("*.csv")))


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pandas_df = df.toArrow().to_pandas()
    return (
        pandas_df.sort_values(list(sort_cols), ignore_index=True)
        if sort_cols
        else pandas_df
    )


def create_examples(
    spark: SparkSession, *trials: tuple[np.ndarray, np.ndarray]
) -> Examples:
    """Create Examples from one (features, labels) pair per trial, numbering trials and row ids from 0."""
    tables = [
        pa.table(
            {
                "trial": np.full(len(labels), trial, np.int32),
                "id": np.arange(len(labels)),
                "label": np.asarray(labels, np.int64),
                "features": np.asarray(features, float).tolist(),
            }
        )
        for trial, (features, labels) in enumerate(trials)
    ]
    return Examples.count(
        spark.createDataFrame(pa.concat_tables(tables)), trials[0][0].shape[1]
    )


def make_classification_data(
    n_rows: int, n_features: int = 5, seed: int = 0, shift: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate Gaussian features and binary labels; only the first two features are informative."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, n_features))
    return features, (
        2 * features[:, 0] - features[:, 1] + rng.logistic(size=n_rows) > shift
    ).astype(int)


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix, with infinity on the diagonal."""
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def fit_reference_logistic_regression(
    features: np.ndarray, labels: np.ndarray, c: float
):
    """Fit class-balanced, L2-regularised logistic regression by gradient descent and return a scoring function."""
    design_matrix = np.c_[features, np.ones(len(labels))]
    sample_weights = c * balanced_weights(labels)
    learning_rate = 1 / (
        np.linalg.norm(design_matrix.T * sample_weights @ design_matrix, 2) / 4 + 1
    )
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(20_000):
        errors = 1 / (1 + np.exp(-design_matrix @ weights)) - labels
        weights -= learning_rate * (
            design_matrix.T @ (sample_weights * errors) + np.append(weights[:-1], 0)
        )
    return lambda x: 1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1])))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            if table_name in statement:
                connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                    table_name
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    left, right = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    pd.testing.assert_frame_equal(
        _sort_rows(left), _sort_rows(right), rtol=1e-9, atol=1e-9
    )


def get_query_names_with_sql(queries: ModuleType, statements: ModuleType) -> list[str]:
    """Return the names of the queries that have an SQL statement of the same name."""
    names = (
        name
        for name, _ in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_")
    )
    return [name for name in names if hasattr(statements, name.upper())]


def assert_matches_sql(
    spark: SparkSession,
    data_dir: str,
    queries: ModuleType,
    statements: ModuleType,
    query_name: str,
) -> None:
    assert_same_rows(
        getattr(queries, query_name)(spark, data_dir),
        run_sql(getattr(statements, query_name.upper()), data_dir),
    )


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    pandas_df = table.to_pandas()
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_index = (
        pandas_df.round(7)
        .sort_values([field.name for field in fields_floats_last])
        .index
    )
    return pandas_df.loc[sorted_index].reset_index(drop=True)


def get_plan_lambda_text(df: DataFrame) -> str:
    """Return the text of all lambdas in the optimized plan. These are evaluated once per array element."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    lambda_bodies = []
    for match in re.finditer("lambdafunction", plan):
        remainder = plan[match.end() :]
        lambda_bodies.append(
            remainder[
                : list(
                    accumulate((char == "(") - (char == ")") for char in remainder)
                ).index(0)
            ]
        )
    return " ".join(lambda_bodies)
