"""Label-history, review-queue and report jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.operators import labels as L
from kinlink.operators import metrics as M
from kinlink.operators.rules import REGISTERED_BLOCKERS
from kinlink.sources.tables import distinct_records, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled candidate pairs per rule and in total."""
    return M.sample_counts(_t(spark, data_dir, "sampled_pairs"))


def labeled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled pairs joined to every distinct label event of the same pair."""
    return L.labeled_candidates(_t(spark, data_dir, "sampled_pairs"), _t(spark, data_dir, "pair_labels"))


def labels_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trained model's settings, the latest label per pair before its cutoff."""
    labeled = L.labeled_candidates(_t(spark, data_dir, "sampled_pairs"), _t(spark, data_dir, "pair_labels"))
    return L.labels_as_of(labeled, _t(spark, data_dir, "model_runs"))


def unlabeled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelling queue: sampled pairs with no label in any batch."""
    return L.unlabeled_candidates(_t(spark, data_dir, "sampled_pairs"), _t(spark, data_dir, "pair_labels"))


def disputed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's predictions that disagree with their label and await a second look."""
    return L.disputed_predictions(_t(spark, data_dir, "pair_predictions"), _t(spark, data_dir, "pair_labels"))


def draw_for_review(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1234) -> DataFrame:
    """Up to k random pairs from every labelling queue and dispute queue."""
    return L.draw_for_review(
        _t(spark, data_dir, "sampled_pairs"),
        _t(spark, data_dir, "pair_labels"),
        _t(spark, data_dir, "pair_predictions"),
        k=k,
        seed=seed,
    )


def review_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both records of every disputed pair side by side, field by field."""
    disputed = L.disputed_predictions(_t(spark, data_dir, "pair_predictions"), _t(spark, data_dir, "pair_labels"))
    return L.review_sheet(disputed, distinct_records(spark, data_dir))


def blocker_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and total label events per blocking rule."""
    return M.blocker_label_counts(_t(spark, data_dir, "sampled_pairs"), _t(spark, data_dir, "pair_labels"))


def blocker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per registered or run blocking rule."""
    return M.blocker_report(
        spark,
        REGISTERED_BLOCKERS,
        _t(spark, data_dir, "rule_runs"),
        _t(spark, data_dir, "sampled_pairs"),
        _t(spark, data_dir, "pair_labels"),
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and total events and latest label time per batch, with an overall row."""
    return M.batch_summary(_t(spark, data_dir, "pair_labels"))


def match_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each model's stored predictions."""
    return M.match_metrics(_t(spark, data_dir, "pair_predictions"))


def metrics_by_blocker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's match metrics broken down by the rules that sampled the pairs."""
    return M.metrics_by_blocker(_t(spark, data_dir, "pair_predictions"), _t(spark, data_dir, "sampled_pairs"))


def evaluate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's predicted matches scored against the truth of the whole label log."""
    preds = _t(spark, data_dir, "pair_predictions")
    matches = preds.where(F.col("prediction") == 1)
    truth = M.true_pairs(_t(spark, data_dir, "pair_labels"))
    return M.evaluate_matches(matches, truth, preds.select("model"))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trained models and the current state of each match run."""
    return M.run_report(_t(spark, data_dir, "model_runs"), _t(spark, data_dir, "match_runs"))
