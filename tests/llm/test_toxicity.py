from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from epiweave.llm import ordinal
from epiweave.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    hash_feature,
    fit_severity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

# Synthetic words used in place of real insults.
INSULTS = [f"grum{letter}" for letter in "abcdefghijkl"]


def generate_graded_text(rng: random.Random, grade: int) -> str:
    words = generate_text(rng, rng.randrange(5, 200), 800).split() + rng.sample(
        INSULTS, (0, 1, 3, 6)[grade]
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark) -> SeverityModel:
    rng = random.Random(5)
    grades = rng.choices(range(4), [7, 1, 1, 1], k=1500)
    rows = [
        (doc_id, generate_graded_text(rng, grade))
        for doc_id, grade in enumerate(grades)
    ]
    rows += [*rows[:20], (None, "gruma"), *enumerate(EDGE_CASE_TEXTS, start=2000)]
    labels = [
        *enumerate(grades),
        (0, None),
        (None, 3),
        (grades.index(3), 0),
        (2000, 0),
        (2001, 0),
        (9999, 2),
    ]
    return fit_severity_model(
        with_clashing_columns(documents(spark, rows)),
        create_df(spark, "doc_id bigint, grade bigint", labels),
    )


def test_predicts_grades_for_held_out_texts(spark, model):
    rng = random.Random(6)
    rows = [(doc_id, generate_graded_text(rng, doc_id % 4)) for doc_id in range(200)]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert np.mean([row.grade == row.doc_id % 4 for row in scored]) >= 0.97
    assert np.mean([abs(row.severity - row.doc_id % 4) for row in scored]) < 0.1
    assert all(row.is_toxic == (row.doc_id % 4 > 0) for row in scored)
    assert min(map(model.weight_of, INSULTS)) > 1
    assert model.grades == (0, 1, 2, 3)
    assert (np.diff(model.thresholds) > 0).all()


def test_expected_severity_is_weighted_by_grade_increments(spark):
    manual_model = SeverityModel(
        (hash_feature("gruma"), hash_feature("grumb")),
        (1.0, 2.0),
        (0, 1, 5),
        (3.0, 3.0 + np.log(3)),
    )
    (row,) = score_toxicity(
        documents(spark, [(1, "Gruma, gruma «GRUMB»")]), manual_model
    ).collect()
    assert (row.p_toxic, row.severity) == pytest.approx((0.5, 0.5 + 4 * 0.25))


def test_drops_long_text_with_trailing_insult_and_keeps_edge_cases(spark, model):
    long_text = generate_text(random.Random(7), 400_000, 800)
    rows = [
        (-2, f"{long_text} Grumc!"),
        (-1, long_text),
        (None, "grumd"),
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
    ]
    result = drop_toxic(
        with_clashing_columns(documents(spark, rows)).withColumn(
            "is_toxic", lit("own")
        ),
        model,
    )
    assert collect_sorted_rows(result, "doc_id", "is_toxic") == [
        (doc_id, "own") for doc_id in [-1, 0, *range(len(EDGE_CASE_TEXTS))]
    ]
    assert_clashing_columns_preserved(result)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_empty_or_single_class_labels_predict_non_toxic(spark, labels):
    docs = documents(spark, [(1, "gruma a"), (2, "gruma b")])
    trivial_model = fit_severity_model(
        docs, create_df(spark, "doc_id bigint, grade bigint", labels)
    )
    assert (
        collect_sorted_rows(score_toxicity(docs, trivial_model), "severity", "is_toxic")
        == [(0.0, False)] * 2
    )


def test_fit_over_all_features_matches_reference_optimiser(spark, monkeypatch):
    monkeypatch.setattr(ordinal, "_FIRST_INTAKE", 2)
    rng = np.random.default_rng(8)
    signs = np.array([1, 1, -1, 1, -1, 1, 1, -1])
    lasso = 1.5
    ridge = 0.3
    features = rng.random((300, 8)) < 0.25
    lengths = rng.normal(size=300)
    grades = np.digitize(
        features @ [3, 2, -2, 1, -1, 0, 0, 0] - 0.5 * lengths + rng.logistic(size=300),
        [0.5, 2.5],
    )

    def loss(params) -> float:
        magnitudes, length_coef, threshold, gap = params[:8], *params[8:]
        scores = features @ (signs * magnitudes) - length_coef * lengths
        cumulative_probs = [
            1 / (1 + np.exp(scores - cutpoint))
            for cutpoint in (-np.inf, threshold, threshold + gap, np.inf)
        ]
        likelihoods = np.diff(cumulative_probs, axis=0)[grades, np.arange(300)]
        return (
            -np.log(likelihoods).sum()
            + lasso * magnitudes.sum()
            + ridge * (magnitudes**2).sum() / 2
        )

    best_params, step = np.ones(11), 1.0
    while step > 1e-4:
        candidates = [
            best_params + direction * step * axis
            for axis in np.eye(11)
            for direction in (1, -1)
        ]
        candidate = min(
            (
                params
                for params in candidates
                if params[:9].min() >= 0 and params[10] > 0
            ),
            key=loss,
        )
        best_params, step = (
            (candidate, step)
            if loss(candidate) < loss(best_params)
            else (best_params, step / 2)
        )

    rows = [
        (n, float(signs[n]), lasso, ridge, np.flatnonzero(features[:, n]).tolist())
        for n in range(8)
    ]
    features_df = spark.createDataFrame(
        rows,
        "feature long, sign double, lasso double, ridge double, examples array<int>",
    )
    fit = ordinal.fit_ordinal(features_df, grades, lengths)
    weights = np.zeros(8)
    weights[fit.features["feature"].to_numpy()] = fit.weights
    assert [*weights, fit.allowance] == pytest.approx(
        [*(signs * best_params[:8]), best_params[8]], abs=0.01
    )
    assert fit.thresholds == pytest.approx(np.cumsum(best_params[9:]), abs=0.01)


def test_learns_toxic_bigram_and_mitigating_context_word(spark):
    # In this synthetic data, "sour fig" is an insult except in a recipe. Every text contains both "sour" and "fig".
    rng = random.Random(9)
    endings = ["sour fig", "fig {} sour", "sour {} fig", "fig {} sour"] * 4
    endings[-1] = "sour fig {} recipe"
    rows = [
        (
            n,
            f"{generate_text(rng, 30, 300)} {endings[n % 16].format(generate_text(rng, 1))}",
        )
        for n in range(800)
    ]
    labels = create_df(
        spark, "doc_id bigint, grade bigint", [(n, int(n % 4 == 0)) for n in range(700)]
    )
    fitted_model = fit_severity_model(documents(spark, rows), labels, max_examples=600)
    assert fitted_model.weight_of("sour") == fitted_model.weight_of("fig") == 0
    assert fitted_model.weight_of("recipe") < 0 < fitted_model.weight_of("Sour fig")
    scored = score_toxicity(documents(spark, rows[700:] * 2), fitted_model)
    assert collect_sorted_rows(scored, "doc_id", "is_toxic") == sorted(
        [(n, n % 4 == 0) for n in range(700, 800)] * 2
    )
    assert fit_severity_model(
        documents(spark, rows), labels, max_examples=1
    ).thresholds == (math.inf,)


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_binary_labels_give_graded_predictions_on_held_out_documents(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    fitted_model = fit_severity_model(
        docs,
        labels.where(~is_held_out).withColumnRenamed("toxic", "grade"),
        split_into=3,
    )
    scored = (
        score_toxicity(docs.join(labels.where(is_held_out), "doc_id"), fitted_model)
        .drop("text")
        .toPandas()
    )
    assert fitted_model.grades == (0, 1, 2, 3)
    assert scored.is_toxic[scored.toxic == 1].mean() >= 0.95
    assert scored.is_toxic[scored.toxic == 0].mean() <= 0.005
