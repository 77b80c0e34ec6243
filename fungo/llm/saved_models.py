"""Save and load quality, toxicity and transcript models so that new corpora can be scored without retraining."""

from dataclasses import fields
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from fungo.learning import store

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, model_dir: str) -> None:
    """Save a new model version to ``model_dir`` as JSON. The model must be a dataclass of arrays and tuples."""

    def encode_field(value: np.ndarray | tuple) -> dict | tuple:
        return (
            {"dtype": value.dtype.name, "values": value.tolist()}
            if isinstance(value, np.ndarray)
            else value
        )

    manifest = {
        field.name: encode_field(getattr(model, field.name)) for field in fields(model)
    }
    store.save_version(spark, model_dir, lambda _: manifest)


def load_model(spark: SparkSession, model_class: type[Model], model_dir: str) -> Model:
    """Load the latest complete model version, which must have been saved from a ``model_class`` instance."""

    def decode_field(value: dict | list) -> np.ndarray | tuple:
        return (
            np.array(value["values"], value["dtype"])
            if isinstance(value, dict)
            else tuple(value)
        )

    return store.read_version(
        spark,
        model_dir,
        lambda _, manifest: model_class(
            **{name: decode_field(manifest[name]) for name in manifest}
        ),
    )
