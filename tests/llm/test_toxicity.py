"""Tests for toxicity grading on held-out documents. The insults are synthetic."""

import random

import numpy as np
import pytest

from ordermill.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from ordermill.llm.toxicity import drop_toxic, fit_toxicity, build_toxicity_report
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    load_labelled_corpus,
    generate_text,
)
from tests.support import create_dataframe, rows

INSULTS = {1: "grumpfish", 2: "Snarlwort!", 3: "vexmonger"}


def _make_graded_document(number: int) -> tuple[int, str]:
    words = generate_text(number, 60).split()
    for _ in range(3 * (number % 4 > 0)):
        words.insert(
            random.Random(number + len(words)).randrange(60), INSULTS[number % 4]
        )
    return number, " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, doc_id % 4) for doc_id in range(400)),
        (None, 1),
        (1, None),
        (2, 0),
    ]
    training_df = make_documents(spark, map(_make_graded_document, [*range(400), 5]))
    return fit_toxicity(
        training_df,
        create_dataframe(spark, "doc_id bigint, level int", labels),
        "level",
    )


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    dense = rng.random((6000, 3))
    features = SparseMatrix(6000, 3, *np.nonzero(dense), dense.ravel())
    true_model = OrdinalModel(
        np.arange(4), np.array([1.0, 2.5, 4.0]), np.array([4.0, 0.0, 1.5])
    )
    probabilities = true_model.probabilities(dense @ true_model.weights)
    sampled_labels = (probabilities.cumsum(axis=1) < rng.random((6000, 1))).sum(axis=1)
    fitted_model = fit_ordinal(features, sampled_labels)
    assert fitted_model.weights == pytest.approx(true_model.weights, abs=0.25)
    assert fitted_model.thresholds == pytest.approx(true_model.thresholds, abs=0.25)


def test_predicts_grades_for_held_out_documents(spark, model):
    assert len(model.fit.thresholds) == 3 and (np.diff(model.fit.thresholds) > 0).all()
    for row in build_toxicity_report(
        make_documents(spark, map(_make_graded_document, range(400, 480))), model
    ).collect():
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.severity == pytest.approx(row.grade, abs=0.4)


def test_keeps_edge_case_rows_and_drops_long_document_with_trailing_insults(
    spark, model
):
    edge_case_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (8, generate_text(1, 20_000) + " vexmonger" * 3)]
    )
    assert build_toxicity_report(edge_case_df, model).count() == len(EDGE_CASE_ROWS) + 1
    assert rows(drop_toxic(edge_case_df, model)) == rows(
        make_documents(spark, EDGE_CASE_ROWS)
    )
    assert build_toxicity_report(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(4, 0), (5, 0)], [(404, 1)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    edge_case_df = make_documents(spark, EDGE_CASE_ROWS)
    fitted_model = fit_toxicity(
        edge_case_df,
        create_dataframe(spark, "doc_id bigint, toxic int", labels),
        flag_grades=3,
    )
    assert {
        row[1:] for row in build_toxicity_report(edge_case_df, fitted_model).collect()
    } == {(0, 0, 0, False)}


def test_model_trained_on_graded_flags_detects_held_out_toxic_documents(spark):
    corpus_df, labels_df = load_labelled_corpus(spark)
    fitted_model = fit_toxicity(
        corpus_df, labels_df.filter("doc_id % 5 > 0"), flag_grades=3
    )
    held_out_df = labels_df.filter("doc_id % 5 = 0").selectExpr(
        "doc_id", "toxic AS flag"
    )
    scored_df = build_toxicity_report(
        corpus_df.join(held_out_df, "doc_id"), fitted_model
    ).join(held_out_df, "doc_id")
    predictions_df = scored_df.selectExpr("flag", "int(toxic) AS hit")
    positive_rate_by_label = dict(predictions_df.groupBy("flag").avg("hit").collect())
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
