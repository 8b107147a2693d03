"""Models against held-out verdicts, a direct solver, and leaks from the future."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from cardrisk.models import classifier, convergence
from cardrisk.models.classifier import held_out_quality
from cardrisk.models.unsupervised import (
    BEHAVIOUR_FEATURES,
    anomaly_scores,
    card_segments,
)
from cardrisk.operators.rules import WEIGHTS
from cardrisk.plans import sql
from cardrisk.plans.catalog import PLANS
from cardrisk.plans.learning import TRAINING_CUT
from cardrisk.schemas import STORED_TRANSACTION_SCHEMA
from cardrisk.sources.tables import read_tables
from tests.awkward import generate_edge_case_tables, write_tables
from tests.compare import run_sql
from tests.rows import by_key, column, make_df, txn

CLASSIFIERS = ["fraud_classifier", "stream_model_scoring"]
HOLDOUT_IDS_SQL = f"SELECT transaction_id FROM stored_transactions WHERE ingested_at >= '{TRAINING_CUT}'"


def area_under_curve(scores: dict[str, float], data_dir: str) -> float:
    labels = (
        run_sql(data_dir, f"FROM {sql.LABELS}").to_pandas().set_index("transaction_id")
    )
    labelled = labels.join(pd.Series(scores, name="score"), how="inner")
    num_fraud = labelled.is_fraud.sum()
    num_legit = (~labelled.is_fraud).sum()
    fraud_rank_sum = labelled.score.rank()[labelled.is_fraud].sum()
    return (fraud_rank_sum - num_fraud * (num_fraud + 1) / 2) / num_fraud / num_legit


def predict_probabilities(spark, name: str, data_dir: str) -> dict[str, float]:
    probabilities = by_key(PLANS[name](spark, data_dir), "probability")
    assert set(probabilities) == set(run_sql(data_dir, HOLDOUT_IDS_SQL)[0].to_pylist())
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    return probabilities


@pytest.fixture
def training_settles(monkeypatch):
    """Assert on teardown that a classifier was trained and its loss converged."""
    losses = []

    def fit_and_record_losses(*args):
        model = convergence.fit_to_tolerance(*args)
        losses.extend(model.summary.objectiveHistory)
        return model

    monkeypatch.setattr(classifier, "fit_to_tolerance", fit_and_record_losses)
    yield
    assert len(losses) < convergence.MAX_ITERATIONS
    assert losses[-2] - losses[-1] < classifier.TOLERANCE * losses[-1]


def test_fit_raises_if_not_converged_within_max_iterations(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(convergence, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="no convergence"):
        PLANS["stream_model_scoring"](spark, awkward_dir)


def test_classifier_outperforms_rule_score_and_reports_correct_auc(
    spark, sample_dir, training_settles
):
    predictions = PLANS["fraud_classifier"](spark, sample_dir)
    eval_tables = read_tables(spark, sample_dir, "stored_alerts", "fraud_labels")
    metrics = held_out_quality(predictions, *eval_tables).first()
    auc = area_under_curve(by_key(predictions, "probability"), sample_dir)
    assert metrics.model_auc == pytest.approx(auc, abs=0.002)
    assert auc > 0.85 > metrics.rule_score_auc > 0.5


def test_stream_model_has_high_holdout_auc(spark, sample_dir, training_settles):
    probabilities = predict_probabilities(spark, "stream_model_scoring", sample_dir)
    assert area_under_curve(probabilities, sample_dir) > 0.85


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_future_labels_and_transactions_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, name
):
    tables = generate_edge_case_tables(seed=7)
    for label in {id(row): row for row in tables["fraud_labels"]}.values():
        label["is_fraud"] ^= label["labelled_at"] >= TRAINING_CUT
    cutoff = TRAINING_CUT + timedelta(minutes=1)
    tables["stored_transactions"] = [
        row
        for row in tables["stored_transactions"]
        if (row["ingested_at"] or cutoff) < cutoff
    ]
    perturbed = predict_probabilities(spark, name, write_tables(tmp_path, tables))
    baseline = predict_probabilities(spark, name, awkward_dir)
    assert perturbed and perturbed == pytest.approx(
        {key: baseline[key] for key in perturbed}, abs=1e-9
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_probability_is_one_half_without_labels(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, {"stored_transactions": [txn("a"), txn("b", amount=None)]}
    )
    assert predict_probabilities(spark, name, data_dir) == pytest.approx(
        {"a": 0.5, "b": 0.5}
    )


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir"])
def test_rule_weights_match_newtons_method(spark, request, source):
    data_dir = request.getfixturevalue(source)
    alerted_ids_sql = f"SELECT transaction_id FROM {sql.ALERT_REASONS}"
    flags = ", ".join(
        f"transaction_id IN ({alerted_ids_sql} WHERE reason = '{code}')"
        for code in WEIGHTS
    )
    query = (
        f"SELECT {flags}, true, is_fraud FROM {sql.LABELLED} WHERE is_fraud IS NOT NULL"
    )
    examples = run_sql(data_dir, query).to_pandas().to_numpy(float)
    features = examples[:, :-1]
    labels = examples[:, -1]
    ridge = np.diag([0.001] * 4 + [0])
    weights = np.zeros(5)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + ridge @ weights
        hessian = (features.T * probs * (1 - probs)) @ features / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)

    learned = PLANS["learn_rule_weights"](spark, data_dir)
    terms = [*WEIGHTS, "intercept"]
    assert by_key(learned, "weight", "term") == pytest.approx(
        dict(zip(terms, weights)), abs=1e-4
    )
    assert by_key(learned, "examples", "term") == dict(zip(terms, features.sum(axis=0)))


def test_rule_weights_are_null_without_both_classes(spark, empty_dir):
    learned = PLANS["learn_rule_weights"](spark, empty_dir).collect()
    assert [(row.weight, row.examples) for row in learned] == [(None, 0)] * 5


def test_unsupervised_anomaly_scores_rank_fraud_high(spark, sample_dir):
    scores = by_key(PLANS["anomaly_scores"](spark, sample_dir), "anomaly_score")
    assert area_under_curve(scores, sample_dir) > 0.75


def test_every_transaction_gets_a_finite_anomaly_score_and_its_label(spark, data_dir):
    scored = PLANS["anomaly_scores"](spark, data_dir)
    labelled = run_sql(data_dir, f"FROM {sql.LABELLED}")
    assert by_key(scored, "is_fraud") == by_key(labelled, "is_fraud")
    assert np.isfinite(column(scored, "anomaly_score")).all()


def test_identical_features_score_equally_and_outlier_scores_higher(spark):
    rows = [txn(txn_id, card_id="c") for txn_id in "abc"] + [
        txn("odd", amount=9e6, country="KP")
    ]
    scores = by_key(
        anomaly_scores(make_df(spark, rows, STORED_TRANSACTION_SCHEMA)), "anomaly_score"
    )
    assert scores["odd"] > scores["a"] == scores["b"] == scores["c"]


def test_segments_converge_with_low_within_cluster_variance(spark, sample_dir):
    cards = PLANS["card_segments"](spark, sample_dir).toPandas()
    points = cards[list(BEHAVIOUR_FEATURES)] / cards[list(BEHAVIOUR_FEATURES)].std()
    centroids = points.groupby(cards.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == cards.segment).mean() > 0.97
    assert (
        squared_distances.min(axis=1).sum()
        < 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_card_behaviour_features_match_sql(spark, data_dir):
    query = f"""
        SELECT card_id, ln(count(*)) AS log_count, avg(ln(1 + amount)) AS mean_log_amount,
            1 - max(alike) / count(*) AS away_share
        FROM (
            SELECT *, count(*) OVER (PARTITION BY card_id, upper(country)) AS alike
            FROM stored_transactions WHERE card_id IS NOT NULL AND {sql.IS_PAYMENT})
        GROUP BY card_id"""
    actual = PLANS["card_segments"](spark, data_dir)
    expected = run_sql(data_dir, query)
    for feature in BEHAVIOUR_FEATURES:
        assert by_key(actual, feature, "card_id") == pytest.approx(
            by_key(expected, feature, "card_id")
        )


@pytest.mark.parametrize("count", [1, 3])
def test_identical_cards_share_one_segment(spark, count):
    cards = card_segments(
        make_df(spark, [txn(str(n)) for n in range(count)], STORED_TRANSACTION_SCHEMA)
    )
    assert column(cards, "segment") == [0] * count
