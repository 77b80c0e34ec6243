"""Categorical encoders: ordinal, smoothed target and one-hot encoding.

Mapping tables stay DataFrames and are applied with joins, so columns can have any cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.functions.arrays import nested_literal
from fungo.operators.lookup import (
    BROADCAST_BYTES,
    HOT_KEY_SHARE,
    join_lookup,
    estimate_row_bytes,
)
from fungo.operators.ordering import running_totals
from fungo.sources import filesystem
from fungo.sources.tables import write_parquet
from fungo.sources.workspace import materialize

_CODE_TABLE_SCHEMA = "column_name STRING, category STRING, code DOUBLE"


def category_statistics(
    df: DataFrame,
    columns: Sequence[str],
    is_training: Column,
    label_col: str,
    min_samples_leaf: int = 20,
    smoothing: float = 10.0,
) -> DataFrame:
    """Compute the statistics used by the encoders, with one row per column and category.

    ``rank`` is the category's 0-based index in code-point order. ``target_rate`` blends its mean training label
    with the global ``prior``; the weight of the category mean is a sigmoid of its training row count and
    reaches 0.5 at ``min_samples_leaf`` (Micci-Barreca, 2001).
    """
    counts = (
        df.select(
            *columns, F.when(is_training, F.col(label_col)).alias("training_label")
        )
        .unpivot("training_label", list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(
            F.count("training_label").alias("n_train"),
            F.expr("count_if(training_label = 1) AS n_positive"),
            F.expr("count_if(training_label IS NULL) AS n_other"),
        )
        .selectExpr("*", "int(category IS NOT NULL) AS known")
    )
    weight_expr = f"1 / (1 + exp(({min_samples_leaf} - n_train) / {smoothing}D))"
    return (
        running_totals(
            counts, ["column_name"], ["category"], ["known", "n_train", "n_positive"]
        )
        .where("category IS NOT NULL")
        .withColumns(
            {
                "prior": F.try_divide("n_positive_total", "n_train_total"),
                "trust": F.expr(weight_expr),
            }
        )
        .selectExpr(
            "column_name",
            "category",
            "n_train",
            "n_positive",
            "n_other",
            "int(known_so_far - 1) AS rank",
            "try_divide(n_train, n_train_total) AS share",
            "prior",
            "if(n_train = 0, prior, trust * n_positive / n_train + (1 - trust) * prior) AS target_rate",
        )
    )


@dataclass(frozen=True)
class CategoryCodes:
    """A materialized category-to-code mapping, with each column's ``size``, ``bytes`` and ``unseen`` fallback code.

    Each column's ``frequent`` training categories are also stored, because hot keys cannot be detected on a stream.
    """

    table: DataFrame
    columns: dict[str, dict]

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        columns: Sequence[str],
        code: Column,
        unseen_code: Column,
    ) -> "CategoryCodes":
        """Materialize ``code`` and ``unseen_code``, expressions over ``column_name``, ``category`` and ``share``."""
        encoded_df = stats_df.withColumns(
            {"code": code.cast("double"), "unseen": unseen_code.cast("double")}
        )
        table = materialize(
            encoded_df.select("column_name", "category", "code", "unseen", "share")
        )
        metadata = {
            name: {"size": 0, "bytes": 0, "unseen": None, "frequent": []}
            for name in columns
        }
        hot_keys = F.collect_list(
            F.when(F.col("share") >= HOT_KEY_SHARE, F.col("category"))
        )
        summary = table.groupBy("column_name").agg(
            F.count("*"), F.sum(estimate_row_bytes(table)), F.max("unseen"), hot_keys
        )
        for name, size, n_bytes, fallback, categories in summary.collect():
            metadata[name] = {
                "size": size,
                "bytes": n_bytes,
                "unseen": fallback,
                "frequent": sorted(categories),
            }
        return cls(table.drop("unseen", "share"), metadata)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each category with its code. Small mappings share one lookup table, so it is broadcast once."""
        output_cols = df.columns
        broadcast_cols = [
            name
            for name, meta in self.columns.items()
            if meta["bytes"] * len(self.columns) <= BROADCAST_BYTES
        ]
        for name in self.columns:
            lookup_cols = broadcast_cols if name in broadcast_cols else [name]
            mapping_df = self.table.where(
                F.expr(f"column_name IN ({', '.join(map(repr, lookup_cols))})")
            )
            lookup_df = mapping_df.selectExpr(
                "concat(column_name, '=', category) AS _entry", f"code AS _{name}"
            )
            n_bytes = sum(
                self.columns[lookup_col]["bytes"] for lookup_col in lookup_cols
            )
            keyed_df = df.withColumn("_entry", F.expr(f"concat('{name}=', {name})"))
            hot_keys = [
                f"{name}={category}"
                for category in self.columns[name].get("frequent", [])
            ]
            is_hot_key = F.array_contains(
                nested_literal(hot_keys, "array<string>"), F.col("_entry")
            )
            df = join_lookup(
                keyed_df,
                lookup_df,
                ["_entry"],
                n_bytes,
                is_hot_key if df.isStreaming else None,
            )
        encoded_cols = {
            name: F.coalesce(f"_{name}", F.lit(meta["unseen"]))
            for name, meta in self.columns.items()
        }
        return df.withColumns(encoded_cols).selectExpr(*output_cols)

    def save(self, path: str) -> None:
        """Write the mapping table and column metadata, including fallback codes, to a new directory."""
        self.table.write.parquet(f"{path}/table")
        filesystem.write_json(
            self.table.sparkSession, f"{path}/columns.json", self.columns
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryCodes":
        metadata = filesystem.read_json(spark, f"{path}/columns.json")
        return cls(
            spark.read.schema(_CODE_TABLE_SCHEMA).parquet(f"{path}/table"), metadata
        )


@dataclass(frozen=True)
class Indicators:
    """One-hot encoder for training categories, indexed from 0 across columns. Unseen categories encode as all zeros."""

    codes: CategoryCodes

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Indicators":
        categories = train_df.unpivot(
            [], list(columns), "column_name", "category"
        ).dropna()
        counts = categories.groupBy("column_name", "category").agg(
            F.count("*").alias("n"), F.lit(1).alias("known")
        )
        ranked_df = running_totals(
            counts, ["column_name"], ["category"], ["n", "known"]
        )
        stats_df = ranked_df.withColumn("share", F.col("n") / F.col("n_total"))
        return cls(
            CategoryCodes.fit(stats_df, columns, F.col("known_so_far") - 1, F.lit(None))
        )

    @property
    def sizes(self) -> dict[str, int]:
        return {name: meta["size"] for name, meta in self.codes.columns.items()}

    @property
    def first_slots(self) -> dict[str, int]:
        return dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))

    @property
    def n_slots(self) -> int:
        return sum(self.sizes.values())

    def names(self) -> DataFrame:
        """Return each vector index (``slot``) with its feature ``name``, formatted as ``<column>_<category>``."""
        offsets = F.create_map(
            *(F.lit(item) for pair in self.first_slots.items() for item in pair)
        )
        slot = (offsets[F.col("column_name")] + F.col("code")).cast("int")
        return self.codes.table.select(
            slot.alias("slot"),
            F.concat_ws("_", "column_name", "category").alias("name"),
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column with its one-hot index, ``<column>_slot``, and add ``n_slots``."""
        slots = {
            f"{name}_slot": (F.col(name) + offset).cast("int")
            for name, offset in self.first_slots.items()
        }
        return (
            self.codes.transform(df)
            .withColumns({**slots, "n_slots": F.lit(self.n_slots)})
            .drop(*self.sizes)
        )

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with ``indicators``, a fixed-size sparse vector."""
        # OneHotEncoder reads the cardinality from column metadata and maps the first out-of-range index to all zeros.
        index_cols = {
            name: F.coalesce(name, F.lit(size)).alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": size}}
            )
            for name, size in self.sizes.items()
        }
        indexed_df = self.codes.transform(df).select(
            *(index_cols.get(name, name) for name in df.columns)
        )
        vector_cols = [f"_{name}_block" for name in index_cols]
        encoder = OneHotEncoder(
            inputCols=list(index_cols),
            outputCols=vector_cols,
            handleInvalid="keep",
            dropLast=True,
        )
        assembler = VectorAssembler(inputCols=vector_cols, outputCol="indicators")
        return assembler.transform(encoder.fit(indexed_df).transform(indexed_df)).drop(
            *index_cols, *vector_cols
        )

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write the one-hot encoded model input to ``<path>/inputs`` and the feature names to ``<path>/names``."""
        write_parquet(self.names(), f"{path}/names")
        return write_parquet(self.with_vector(df), f"{path}/inputs")
