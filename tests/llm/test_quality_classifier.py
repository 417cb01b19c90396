from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm.jobs import classify_quality
from forecourt.llm.quality_classifier import score_quality, train_quality_classifier
from forecourt.llm.rule_ensemble import fit_rule_ensemble, lasso_logistic
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import get_data_folder, make_df, get_physical_plan

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def junk(random: Random, n_words: int) -> str:
    """Generate low-quality text by inserting symbols between words."""
    return prose(random, n_words).replace(" ", "### ")


def test_lasso_satisfies_optimality_conditions():
    random = np.random.default_rng(0)
    design_matrix = np.column_stack([np.ones(2000), random.random((2000, 30)) < 0.4])
    labels = (
        random.random(2000)
        < 1 / (1 + np.exp(1 - 3 * design_matrix[:, 1] + 2 * design_matrix[:, 2]))
    ).astype(float)
    weights = lasso_logistic(design_matrix, labels, 0.02)
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - labels) / 2000
    )
    assert list(np.flatnonzero(weights)) == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-3)
        and np.abs(gradient[3:]).max() <= 0.02
    )


def test_ensemble_learns_conjunction_with_few_rules_and_compiles_to_equivalent_expression(
    spark,
):
    values = np.random.default_rng(0).random((3000, 3))
    labels = ((values[:, 0] > 0.5) & (values[:, 1] <= 0.4)).astype(float)
    model = fit_rule_ensemble(dict(zip("xyz", values[:2000].T)), labels[:2000])
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {condition.feature for condition in top_rule} == {"x", "y"} and len(
        model.weights
    ) < 10

    features = dict(zip("xyz", values[2000:].T))
    log_odds = model.intercept + sum(
        weight * np.all([condition.holds(features) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    df = make_df(spark, "x DOUBLE, y DOUBLE, z DOUBLE", list(map(tuple, values[2000:])))
    spark_scores = [
        score
        for (score,) in df.select(model.probability(F.struct("x", "y", "z"))).collect()
    ]
    assert spark_scores == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.mean((log_odds > 0) == labels[2000:]) > 0.99


def test_handles_edge_case_labels_and_texts(spark):
    random = Random(0)
    texts = [
        (junk if doc_id % 3 == 0 else prose)(random, random.randint(20, 200))
        for doc_id in range(90)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)] * 2 + [
        (1, None),
        (2, 7),
        (None, 0),
        (500, 0),
    ]
    model = train_quality_classifier(
        with_clashing_columns(documents(spark, texts)),
        with_clashing_columns(make_df(spark, LABELS_SCHEMA, labels)),
        60,
    )
    good_text = prose(random, 100)
    text_with_junk_suffix = f"{prose(random, 20_000)} {junk(random, 200_000)}"
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                text_with_junk_suffix,
                (None, good_text),
                (None, good_text),
            ],
        )
    )
    scored = score_quality(docs.withColumn("score", F.lit("old")), model).drop("text")
    rows = scored.collect()
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert rows[0].score == rows[1].score and [row.predicted for row in rows[-3:]] == [
        0,
        1,
        1,
    ]
    assert_clashing_columns_preserved(scored)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, ["a", None])
    model = train_quality_classifier(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score, score]
    )
    assert score_quality(docs.limit(0), model).isEmpty()


def test_job_is_accurate_on_held_out_labels_and_scores_without_python_udfs(spark):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(get_data_folder("sf0.01"), "labels")
    }
    scored = classify_quality(spark, get_data_folder("sf0.01"))
    rows = scored.collect()
    assert len(rows) == len(read_sample_rows(get_data_folder("sf0.01"), "documents"))
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.95
    )
    assert "Python" not in get_physical_plan(scored)
