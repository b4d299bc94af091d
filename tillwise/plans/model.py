"""Churn model jobs: features, fit and scores, validation metrics and importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import churn, drift
from tillwise.plans.features import SnapshotPlan
from tillwise.plans.inputs import cleaned_lines
from tillwise.session import shared_dir, work_path


class ModelRun:
    """Panels of one cleaned-lines frame, their feature rows and a fitted model.

    The panel and feature rows are stored in the shared folder: they feed
    the fit, the scoring and the evaluation, and a fit of many rounds would
    otherwise recompute the whole snapshot plan.
    """

    def __init__(self, cleaned: DataFrame, output_dir: str | None = None, **params):
        spark = cleaned.sparkSession
        shared_dir(spark)
        self.panel, self.scoring_rows = SnapshotPlan(cleaned).stored_panels()
        self.labels = self.panel.select("snapshot_date", "customer_id", "churned")
        self.features = churn.model_features(self.panel, self.scoring_rows).checkpoint()
        self.model = churn.fit_churn_model(self.features, self.labels, **params)
        self.model_path = (f"{output_dir.rstrip('/')}/churn_model" if output_dir
                           else work_path(spark, "churn_model", unique=True))
        self.model.save(spark, self.model_path)

    def probabilities(self) -> DataFrame:
        scored = churn.score(self.model, self.features)
        return (scored.join(self.labels, ["snapshot_date", "customer_id"], "left")
                .select("role", "snapshot_date", "customer_id", "churned", "churn_probability"))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 model inputs of every panel and scoring row."""
    return churn.model_features(*SnapshotPlan(cleaned_lines(spark, data_dir)).stored_panels())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the customers to be scored differ from those the model is trained on, input by input."""
    return drift.feature_drift(model_features(spark, data_dir))


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on the training cutoffs; churn probability of every row."""
    return ModelRun(cleaned_lines(spark, data_dir)).probabilities()


def churn_model_rounds(spark: SparkSession, data_dir: str, rounds: int = churn.MAX_ITER) -> DataFrame:
    """As ``churn_model``, with a chosen number of boosting rounds."""
    churn.check_rounds(rounds)  # before any work
    found = ModelRun(cleaned_lines(spark, data_dir), max_iter=rounds).probabilities()
    return found.select("role", "snapshot_date", "customer_id", "churned", F.lit(rounds).cast("int").alias("rounds"),
                        "churn_probability")


def model_validation_metrics(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ranking quality of the fitted model on the train and validation panels,
    also written as the JSON metric document ``model_metrics`` inside ``output_dir``."""
    from tillwise.sources.sinks import write_json
    run = ModelRun(cleaned_lines(spark, data_dir))
    metrics = churn.validation_metrics(run.probabilities())
    write_json(metrics, f"{output_dir.rstrip('/')}/model_metrics" if output_dir
               else work_path(spark, "model_metrics", unique=True))
    return metrics


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC drop when each model input is shuffled, ranked."""
    run = ModelRun(cleaned_lines(spark, data_dir))
    return churn.permutation_importance(run.model, run.features, run.labels)
