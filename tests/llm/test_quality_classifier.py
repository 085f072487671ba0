"""Tests for the ordinal quality classifier: numerics, holdout accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from shelfrank.llm import jobs, ordinal
from shelfrank.llm.quality_classifier import fit_quality_model, classify_documents
from shelfrank.session import create_local_dataframe
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows, get_sample_folder

RATINGS_SCHEMA = "doc_id long, grade double"


def generate_ratings(n_rows, weights, thresholds):
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(n_rows, len(weights)))
    levels = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=n_rows))
    return ordinal.SparseRows(n_rows, *np.nonzero(dense), dense.ravel()), levels


def test_gradient_matches_finite_differences():
    features, levels = generate_ratings(200, [1.0, -1.0], [-1.0, 0.0, 2.0])
    params = np.array([0.3, 0.2, -0.5, 0.1, -0.2])
    loss, gradient = ordinal.negative_log_likelihood(params, features, levels)
    perturbed = params + 1e-7 * np.eye(5)
    results = [
        ordinal.negative_log_likelihood(point, features, levels) for point in perturbed
    ]
    assert [(value - loss) / 1e-7 for value, _ in results] == pytest.approx(
        gradient, abs=1e-3
    )


def test_fit_recovers_true_weights_and_thresholds():
    features, levels = generate_ratings(20_000, [1.5, -0.7, 0.0], [-1.0, 0.5, 2.0])
    weights, thresholds = ordinal.fit_cumulative_link(
        features, levels, n_slots=4, l1=150.0
    )
    assert weights[:2] == pytest.approx([1.5, -0.7], abs=0.1) and not weights[2:].any()
    assert thresholds == pytest.approx([-1.0, 0.5, 2.0], abs=0.1)


def test_ranks_and_filters_holdout_documents_by_grade(spark):
    folder = get_sample_folder("sf0.1")
    docs = jobs.read_quality_labels(spark, folder, "documents")
    ratings = jobs.read_ratings(spark, folder)
    model = fit_quality_model(docs, ratings.filter("doc_id % 3 > 0"), max_rated=1_500)
    holdout_df = ratings.filter("doc_id % 3 = 0")
    classified_df = classify_documents(
        docs.join(holdout_df, "doc_id"), model, jobs.CLEAN
    )
    means = avg("expected_grade"), avg(col("kept").cast("int"))
    by_grade_df = classified_df.join(holdout_df, "doc_id").groupBy("grade").agg(*means)
    _, mean_grades, keep_rates = zip(*collect_sorted_rows(by_grade_df))
    assert mean_grades[0] + 0.5 < mean_grades[1] < mean_grades[2] - 0.5
    assert (
        keep_rates[jobs.JUNK] < 0.03
        and keep_rates[jobs.TOXIC] < 0.1
        and keep_rates[jobs.CLEAN] > 0.97
    )


def test_handles_edge_case_documents_and_ratings(spark):
    rows = [(n, generate_text(n, 30) + " spam" * (n % 2)) for n in range(40)]
    ratings = [(n, 2.5 if n % 2 else 7.0) for n in range(40)]
    edge_ratings = [(1, 7.0), (None, 0.0), (2, None), (999, 0.0), (100, 0.0)]
    edge_rows = [
        rows[0],
        (None, rows[0][1]),
        (99, generate_text(0, 50_000)),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    baseline_model, edge_model = (
        fit_quality_model(
            create_documents_df(spark, doc_rows),
            create_local_dataframe(spark, rating_rows, RATINGS_SCHEMA),
        )
        for doc_rows, rating_rows in (
            (rows, ratings),
            (rows + edge_rows, ratings + edge_ratings),
        )
    )
    assert edge_model.grades.tolist() == [2.5, 7.0] and np.array_equal(
        edge_model.weights, baseline_model.weights
    )

    classified = collect_sorted_rows(
        classify_documents(
            create_documents_df(spark, rows + edge_rows), edge_model, min_grade=7
        )
    )
    predictions = {doc_id: prediction for doc_id, *prediction in classified}
    assert (
        len(classified) == len(rows + edge_rows) and predictions[None] == predictions[0]
    )
    assert [predictions[n][2] for n in (*range(40), 99)] == [True, False] * 20 + [True]
    assert (
        predictions[100] == predictions[101] == predictions[102] == [None, None, False]
    )


@pytest.mark.parametrize(
    "ratings, verdict",
    [
        ([], (None, None, True)),
        ([(1, 2)], (2.0, 1.0, True)),
        ([(1, 0)], (0.0, 0.0, False)),
    ],
)
def test_fewer_than_two_grades_yields_constant_model(spark, ratings, verdict):
    docs = create_documents_df(spark, [(1, "some words")])
    model = fit_quality_model(
        docs, create_local_dataframe(spark, ratings, RATINGS_SCHEMA)
    )
    assert collect_sorted_rows(classify_documents(docs, model, min_grade=2)) == [
        (1, *verdict)
    ]
    assert (
        classify_documents(create_documents_df(spark, []), model, min_grade=2).collect()
        == []
    )
