"""Train multiple learners and evaluate them on held-out data."""

import logging
from collections import ChainMap, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.errors import DataError
from fungo.functions.cells import quoted
from fungo.learning.base import DECISION_THRESHOLD, Classifier, Learner
from fungo.learning.mllib import Forest, Tree
from fungo.operators import metrics
from fungo.operators.examples import FULL_TRIAL, Examples
from fungo.operators.splits import stratified_folds
from fungo.session import Item, Result, run_concurrently
from fungo.sources.workspace import materialize

log = logging.getLogger(__name__)

N_FOLDS = 10


@dataclass(frozen=True)
class Trials:
    """Training examples and the ``held_out`` rows used to evaluate each trial's model."""

    training: Examples
    held_out: DataFrame

    @classmethod
    def of_folds(
        cls,
        examples: Examples,
        seed: int,
        n_folds: int = N_FOLDS,
        final_rows: DataFrame | None = None,
    ) -> "Trials":
        """Create one trial per stratified fold, plus a full trial evaluated on ``final_rows`` if provided.

        Each row is materialized once with its fold and exploded into its training trials at read time.
        """
        examples.require_both_classes()
        folds_df = stratified_folds(examples.rows, ["id"], "label", n_folds, seed)
        held_out = folds_df.withColumn("trial", F.col("fold")).drop("fold")
        if final_rows is not None:
            held_out = held_out.unionByName(final_rows, allowMissingColumns=True)
        start = 1 if final_rows is None else FULL_TRIAL
        training = folds_df.withColumn(
            "trial", F.expr(f"explode(sequence({start}, {n_folds}))")
        ).where("trial <> fold")
        return cls(
            replace(Examples.count(training, examples.width), shares_rows=True),
            held_out,
        )

    @property
    def folds(self) -> list[int]:
        return [trial for trial in self.training.class_counts if trial != FULL_TRIAL]

    def only(self, trials: Collection[int]) -> "Trials":
        return Trials(
            self.training.only(trials),
            self.held_out.where(F.col("trial").isin(list(trials))),
        )

    def resampled(self, resampler: Callable[..., Examples], *args) -> "Trials":
        """Resample the training rows, leaving the held-out rows unchanged."""
        return replace(self, training=resampler(self.training, *args))

    def mapped(self, features: Column, n_features: int | None = None) -> "Trials":
        """Apply the same feature transformation to the training and held-out rows."""
        return Trials(
            self.training.mapped(features, n_features),
            self.held_out.withColumn("features", features),
        )

    def stored(self) -> "Trials":
        return Trials(self.training.stored(), materialize(self.held_out))


def run_skipping_failures(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``func`` on the items concurrently. Log and skip failures; raise ``DataError`` if every item fails."""
    failures = {}

    def try_run(item: Item) -> Result | None:
        try:
            return func(item)
        except Exception as exc:
            log.exception("Skipping %s, which failed.", item)
            failures[item] = exc
            return None

    results = run_concurrently(spark, try_run, items)
    if failures and len(failures) == len(results):
        first_error = next(iter(failures.values()))
        raise DataError(
            f"All of {list(results)} failed, the first with: {first_error}"
        ) from first_error
    return {item: result for item, result in results.items() if item not in failures}


def predict(classifiers: Mapping[str, Classifier], df: DataFrame) -> DataFrame:
    """Return ``actual``, ``probability`` and ``predicted`` per ``model_name`` and labelled row, for reporting."""
    id_cols = [name for name in df.columns if name != "features"]
    for name, classifier in classifiers.items():
        df = classifier.score(df).withColumnRenamed("probability", name)
    scored = df.unpivot(
        id_cols, list(map(quoted, classifiers)), "model_name", "probability"
    )
    predicted = (F.col("probability") > DECISION_THRESHOLD).cast("int")
    return scored.withColumnRenamed("label", "actual").withColumn(
        "predicted", predicted
    )


def _group_learners(learners: Mapping[str, Learner]) -> list[tuple[str, ...]]:
    """Group the names of learners that can be fitted together in shared passes over the data."""
    groups = defaultdict(list)
    for name, learner in learners.items():
        groups[getattr(learner, "fit_together", name)].append(name)
    return [tuple(names) for names in groups.values()]


def _fit_group(
    learners: Mapping[str, Learner], names: tuple[str, ...], training: Examples
) -> dict[str, Classifier]:
    first, *others = (learners[name] for name in names)
    return dict(
        zip(
            names,
            (
                first.fit_together([first, *others], training)
                if others
                else [first.fit(training)]
            ),
        )
    )


def fit_all(
    learners: Mapping[str, Learner], training: Examples
) -> dict[str, Classifier]:
    """Fit all learners concurrently, propagating any failure."""
    spark = training.rows.sparkSession
    groups = run_concurrently(
        spark,
        lambda names: _fit_group(learners, names, training),
        _group_learners(learners),
    )
    fitted = ChainMap(*groups.values())
    return {name: fitted[name] for name in learners}


def fit_and_predict(
    learners: Mapping[str, Learner], trials: Trials
) -> tuple[dict[str, Classifier], DataFrame]:
    """Return the successfully fitted models and their materialized held-out predictions by ``model_name``."""
    spark = trials.held_out.sparkSession

    def run_group(names: tuple[str, ...]) -> tuple[dict[str, Classifier], DataFrame]:
        try:
            classifiers = _fit_group(learners, names, trials.training)
        except Exception as exc:
            if len(names) == 1:
                raise
            log.warning(
                "Fitting %s one by one, because together they failed: %s",
                ", ".join(names),
                exc,
            )
            return run_groups([(name,) for name in names])
        log.info("Fitted %s.", ", ".join(names))
        return classifiers, materialize(predict(classifiers, trials.held_out))

    def run_groups(
        groups: list[tuple[str, ...]],
    ) -> tuple[dict[str, Classifier], DataFrame]:
        classifiers, predictions = zip(
            *run_skipping_failures(spark, run_group, groups).values()
        )
        return dict(ChainMap(*classifiers)), reduce(DataFrame.unionByName, predictions)

    return run_groups(_group_learners(learners))


def cross_validate(learners: Mapping[str, Learner], trials: Trials) -> DataFrame:
    """Return mean metrics and total counts across folds for each ``model_name``, propagating any failure."""

    def run_group(names: tuple[str, ...]) -> DataFrame:
        return materialize(
            predict(_fit_group(learners, names, training), trials.held_out)
        )

    # Trees and forests need the preprocessed folds materialized; all learners then share that copy.
    should_materialize = any(
        isinstance(learner, Tree | Forest) for learner in learners.values()
    )
    with (
        trials.training.stored_by_trial()
        if should_materialize
        else nullcontext(trials.training)
    ) as training:
        group_predictions = run_concurrently(
            trials.held_out.sparkSession, run_group, _group_learners(learners)
        )
    predictions = reduce(DataFrame.unionByName, group_predictions.values())
    return metrics.fold_averages(
        metrics.all_metrics(predictions, ["model_name", "trial"]), ["model_name"]
    )
