"""Versioned model storage.

Each save adds a numbered version to the model directory. The manifest is written last and marks the version as
committed, so retraining never affects a job that is still scoring with an earlier version.
"""

import re
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from fungo.errors import ModelError
from fungo.learning.adaboost import StumpEnsemble
from fungo.learning.base import Classifier
from fungo.learning.bayes import NaiveBayesModel
from fungo.learning.boosting import BoostedModel
from fungo.learning.linear import LinearModel
from fungo.learning.mllib import MLlibModel
from fungo.learning.network import NetworkModel
from fungo.sources import filesystem
from fungo.sources.workspace import get_shared_folder

Loaded = TypeVar("Loaded")

_MANIFEST_FILE = "model.json"
# Bump this when the saved model format changes, so that default directories in the old format are ignored.
_FORMAT_VERSION = 2
_MODEL_CLASSES = (
    LinearModel,
    NaiveBayesModel,
    StumpEnsemble,
    BoostedModel,
    NetworkModel,
    MLlibModel,
)
_CLASSIFIERS = {model_cls.__name__: model_cls for model_cls in _MODEL_CLASSES}


def default_model_dir(spark: SparkSession, name: str, inputs: list[str]) -> str:
    """Return the default directory for model ``name``, keyed by a fingerprint of the input files."""
    return f"{get_shared_folder(spark)}/fungo-models/layout-{_FORMAT_VERSION}/{name}-{filesystem.fingerprint_paths(spark, inputs)}"


def save(
    spark: SparkSession,
    model_dir: str,
    classifier: Classifier,
    write_artifacts: Callable[[str], dict],
) -> None:
    """Save a classifier as a new model version. ``write_artifacts`` works like ``write`` in ``save_version``."""

    def write(version_dir: str) -> dict:
        document = {
            "kind": type(classifier).__name__,
            **classifier.save(f"{version_dir}/classifier"),
        }
        return {**write_artifacts(version_dir), "classifier": document}

    save_version(spark, model_dir, write)


def load(
    spark: SparkSession,
    model_dir: str,
    build_model: Callable[[str, dict, Classifier], Loaded],
) -> Loaded:
    """Load the latest committed model version and return ``build_model(version_dir, manifest, classifier)``."""

    def build_with_classifier(version_dir: str, manifest: dict) -> Loaded:
        document = manifest["classifier"]
        classifier = _CLASSIFIERS[document["kind"]].load(
            spark, f"{version_dir}/classifier", document
        )
        return build_model(version_dir, manifest, classifier)

    return read_version(spark, model_dir, build_with_classifier)


def save_version(
    spark: SparkSession, model_dir: str, write: Callable[[str], dict]
) -> None:
    """Save any fitted object. ``write`` may add files to the new version directory and must return the manifest."""
    versions = _list_versions(spark, model_dir)
    version_dir = f"{model_dir}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
    filesystem.write_json(spark, f"{version_dir}/{_MANIFEST_FILE}", write(version_dir))


def read_version(
    spark: SparkSession, model_dir: str, build_model: Callable[[str, dict], Loaded]
) -> Loaded:
    """Read the latest committed version and return ``build_model(version_dir, manifest)``."""
    version_dir = latest_version(spark, model_dir)
    if version_dir is None:
        raise ModelError(f"No saved model in {model_dir}.")
    try:
        return build_model(
            version_dir, filesystem.read_json(spark, f"{version_dir}/{_MANIFEST_FILE}")
        )
    except Exception as exc:
        raise ModelError(
            f"The model in {version_dir} is unreadable or of another kind: {exc!r}"
        ) from exc


def latest_version(spark: SparkSession, model_dir: str) -> str | None:
    paths = (
        f"{model_dir}/{name}" for name in reversed(_list_versions(spark, model_dir))
    )
    return next(
        (
            path
            for path in paths
            if filesystem.exists(spark, f"{path}/{_MANIFEST_FILE}")
        ),
        None,
    )


def _list_versions(spark: SparkSession, model_dir: str) -> list[str]:
    return [
        name
        for name in filesystem.list_names(spark, model_dir)
        if re.fullmatch(r"v\d{6}", name)
    ]
