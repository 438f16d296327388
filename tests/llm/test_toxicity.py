from random import Random

import numpy as np
import pytest

from bunkhouse.llm.jobs import read_table
from bunkhouse.llm.ordinal import (
    SparseMatrix,
    fit_ordinal,
    likelihood_gradient,
    sigmoid,
)
from bunkhouse.llm.toxicity import (
    drop_toxic,
    train_on_flags,
    train_on_grades,
    with_toxicity,
)
from bunkhouse.operators.rows import create_small_dataframe
from tests.llm.corpora import assert_extra_columns_preserved, make_corpus, generate_text
from tests.tables import to_records, to_sorted_tuples

# Synthetic insults for testing, in order of increasing severity.
INSULTS = ["", "drat", "blaggard", "fiendspawn"]
NEUTRAL_WORDS = generate_text("everyday", 200).split()


def generate_toxic_text(seed: int, grade: int) -> str:
    return " ".join(Random(seed).choices(NEUTRAL_WORDS, k=50) + [INSULTS[grade]] * 2)


def grades(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, grade int")


def dense_to_sparse(dense: np.ndarray) -> SparseMatrix:
    return SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)


@pytest.fixture(scope="module")
def model(spark):
    docs = make_corpus(
        spark,
        [(i, generate_toxic_text(i, i % 4)) for i in range(200)]
        + [(200, None), (None, "drat")],
        "grade",
    )
    edge_case_labels = [(3, 0), (200, 0), (None, 3), (4, None), (999, 3)]
    return train_on_grades(
        docs, grades(spark, [(i, i % 4) for i in range(200)] + edge_case_labels)
    )


def test_cumulative_link_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(40, 2))
    levels = np.arange(40) % 4
    params = np.array([0.3, -0.8, -1.0, 0.2, 1.5])

    def log_likelihood(theta: np.ndarray) -> float:
        bounds = np.array([-np.inf, *theta[2:], np.inf])
        scores = features @ theta[:2]
        return np.log(
            sigmoid(bounds[levels + 1] - scores) - sigmoid(bounds[levels] - scores)
        ).sum()

    numerical_gradient = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert likelihood_gradient(
        dense_to_sparse(features), levels, params[:2], params[2:]
    ) == pytest.approx(numerical_gradient, abs=1e-5)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(6000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    assert np.concatenate(
        fit_ordinal(dense_to_sparse(features), levels, 0.3)
    ) == pytest.approx(weights + thresholds, abs=0.15)


def test_expected_severity_approximates_grades_of_unseen_texts(spark, model):
    scored_df = with_toxicity(
        make_corpus(
            spark, [(i, generate_toxic_text(i, i % 4)) for i in range(1000, 1040)]
        ),
        model,
    )
    assert (np.diff(model.thresholds) > 0).all()
    for doc_id, severity, is_toxic in to_sorted_tuples(
        scored_df, "doc_id", "expected_severity", "toxic"
    ):
        assert (severity, is_toxic) == (
            pytest.approx(doc_id % 4, abs=0.2),
            doc_id % 4 > 0,
        )


def test_toxicity_filter_handles_edge_case_rows(spark, model):
    clean_rows = [(1, None), (1, None), (None, ""), (2, " ".join(NEUTRAL_WORDS * 500))]
    toxic_rows = [
        (None, "«FIENDSPAWN»!"),
        (2, " ".join(NEUTRAL_WORDS * 500 + ["blaggard"] * 300)),
    ]
    filtered_rows = to_records(
        drop_toxic(make_corpus(spark, clean_rows + toxic_rows, "toxic"), model)
    )
    assert [(row["doc_id"], row["text"], row["toxic"]) for row in filtered_rows] == [
        (*row, "toxic") for row in clean_rows
    ]
    assert_extra_columns_preserved(filtered_rows)
    assert to_sorted_tuples(with_toxicity(make_corpus(spark, []), model)) == []


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = make_corpus(spark, [(1, "fiendspawn")], "toxic")
    scored_df = with_toxicity(docs, train_on_grades(docs, grades(spark, [])))
    assert to_sorted_tuples(scored_df, "expected_severity", "toxic") == [(0.0, False)]


def test_recall_and_precision_on_held_out_sample_documents(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    trained_model = train_on_flags(docs, labels.filter("doc_id % 5 > 0"))
    held_out_df = docs.join(
        labels.filter("doc_id % 5 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    outcomes = to_sorted_tuples(
        with_toxicity(held_out_df, trained_model), "truth", "toxic"
    )
    true_positives = outcomes.count((True, True))
    assert list(trained_model.grades) == [0, 1, 2, 3]
    assert true_positives >= 0.9 * (true_positives + outcomes.count((True, False)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((False, True)))
