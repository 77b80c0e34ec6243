"""Exact-size splits and folds, determined by a seed and row keys and independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fungo.functions.draws import shuffle_key
from fungo.operators.ordering import number_rows


def ceil_percent(n_rows: int, percent: int) -> int:
    return -(-n_rows * percent // 100)


def ordered_split(
    df: DataFrame,
    order_by: Sequence[Column | str],
    train_percent: int = 70,
    validation_percent: int = 15,
) -> tuple[DataFrame, dict[str, int]]:
    """Add a 1-based ``seq_no`` and a ``split_name``, training rows first. Also return the split sizes."""
    numbered_df, n_rows = number_rows(df, order_by, "seq_no")
    n_train = n_rows * train_percent // 100
    n_validation = n_rows * validation_percent // 100
    row_index = F.col("seq_no")
    split_df = numbered_df.withColumns(
        {
            "seq_no": row_index + 1,
            "split_name": _assign_split_name(row_index, n_train, n_validation),
        }
    )
    return split_df, {
        "train": n_train,
        "validation": n_validation,
        "test": n_rows - n_train - n_validation,
    }


def random_split(
    df: DataFrame, key_cols: Sequence[str], seed: int, test_percent: int = 20
) -> DataFrame:
    """Add ``split_name``: 'test' for a random ``test_percent`` of the rows, rounded up, and 'train' for the rest."""
    numbered_df, n_rows = number_rows(
        df, [shuffle_key(seed, "split", *key_cols), *key_cols], "_number"
    )
    n_train = n_rows - ceil_percent(n_rows, test_percent)
    return numbered_df.withColumn(
        "split_name", _assign_split_name(F.col("_number"), n_train, 0)
    ).drop("_number")


def stratified_split(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    seed: int,
    holdout_percent: int = 20,
) -> DataFrame:
    """Add ``split_name``, holding out ``holdout_percent`` of all rows for testing, then of the rest for validation.

    Each split preserves the class balance of the 0/1 ``label_col``.
    """
    numbered_df, n_rows = number_rows(
        df, [label_col, shuffle_key(seed, "split", *key_cols), *key_cols], "_number"
    )
    n_negatives = numbered_df.where(F.col(label_col) == 0).count()
    n_train_val = n_rows - ceil_percent(n_rows, holdout_percent)
    n_validation = ceil_percent(n_train_val, holdout_percent)
    n_train = n_train_val - n_validation
    train_negatives, train_val_negatives = (
        round(size * n_negatives / max(n_rows, 1)) for size in (n_train, n_train_val)
    )
    val_negatives = train_val_negatives - train_negatives
    split_name = F.when(
        F.col(label_col) == 0,
        _assign_split_name(F.col("_number"), train_negatives, val_negatives),
    ).otherwise(
        _assign_split_name(
            F.col("_number") - n_negatives,
            n_train - train_negatives,
            n_validation - val_negatives,
        )
    )
    return numbered_df.withColumn("split_name", split_name).drop("_number")


def stratified_folds(
    df: DataFrame, key_cols: Sequence[str], label_col: str, n_folds: int, seed: int
) -> DataFrame:
    """Add a 1-based ``fold``, assigned round-robin over each shuffled class to balance sizes per class and overall."""
    numbered_df, _ = number_rows(
        df, [label_col, shuffle_key(seed, "folds", *key_cols), *key_cols], "fold"
    )
    return numbered_df.withColumn("fold", F.expr(f"int(fold % {n_folds}) + 1"))


def _assign_split_name(row_index: Column, n_train: int, n_validation: int) -> Column:
    return (
        F.when(row_index < n_train, "train")
        .when(row_index < n_train + n_validation, "validation")
        .otherwise("test")
    )
