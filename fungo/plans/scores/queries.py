"""Model evaluation queries over the prediction log of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from fungo.operators import metrics
from fungo.plans.scores import reports
from fungo.plans.scores.reports import MODEL_SPLIT_KEY
from fungo.sources.tables import load


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, precision, recall, F1 and log loss for each model and split."""
    return _compute_threshold_metrics(spark, data_dir).select(
        *MODEL_SPLIT_KEY, "n_rows", "accuracy", "precision", "recall", "f1", "loss"
    )


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC for each model and split."""
    metrics_df = metrics.all_metrics(_load_score_log(spark, data_dir), MODEL_SPLIT_KEY)
    return metrics_df.select(*MODEL_SPLIT_KEY, "n_positive", "n_negative", "roc_auc")


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each model and split."""
    return metrics.confusion_matrix(
        _compute_threshold_metrics(spark, data_dir), MODEL_SPLIT_KEY
    )


def score_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report (per-class metrics and their averages) for each model and split."""
    return metrics.class_report(
        _compute_threshold_metrics(spark, data_dir), MODEL_SPLIT_KEY
    )


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve for each model and split."""
    return metrics.roc_curve(_load_score_log(spark, data_dir), MODEL_SPLIT_KEY)


def score_precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall at every threshold for each model and split."""
    return metrics.precision_recall_curve(
        _load_score_log(spark, data_dir), MODEL_SPLIT_KEY
    )


def score_roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 101-point ROC curve for each model and split, small enough to plot."""
    return metrics.approximate_roc_curve(
        _load_score_log(spark, data_dir), MODEL_SPLIT_KEY
    )


def score_fold_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's cross-validation metrics, averaged over its folds."""
    return reports.summarise_cross_validation(_load_score_log(spark, data_dir))


def score_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models in each run and flag the best by validation AUC."""
    return reports.compare_models(_load_score_log(spark, data_dir))


def score_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every misclassified example with the number of models that misclassified it."""
    errors_df = metrics.shared_misclassifications(
        _load_score_log(spark, data_dir),
        ["run_id", "split_name", "example_id"],
        "model_name",
    )
    return errors_df.select(
        *MODEL_SPLIT_KEY,
        "fold",
        "example_id",
        "error_type",
        "confidence",
        "n_models_wrong"
    )


def _load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "score_log")


def _compute_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_metrics(_load_score_log(spark, data_dir), MODEL_SPLIT_KEY)
