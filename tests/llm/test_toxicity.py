"""Tests for ordinal regression and toxicity severity grades. The insults are synthetic test data."""

from __future__ import annotations

from itertools import product
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.corpus import read_table
from rollbook.llm.ordinal import CooMatrix, fit_ordinal
from rollbook.llm.toxicity import SeverityModel
from rollbook.operators.columns import create_literal_df
from tests.llm.odd_rows import (
    LONG_TEXT,
    collect_results_by_text,
    in_order,
    create_text_df,
)

GRADES_SCHEMA = "doc_id bigint, grade int"
WORD_BY_GRADE = {0: "lovely", 1: "sillyish", 2: "dimwitted", 5: "vilebeast"}


@pytest.fixture(scope="module")
def graded(spark):
    rng = Random(0)
    grades = rng.choices(list(WORD_BY_GRADE), k=300)
    filler_words = "you are such a person and that is all I have to say today".split()
    texts = [
        " ".join([*rng.choices(filler_words, k=12), WORD_BY_GRADE[grade]])
        for grade in grades
    ]
    return create_text_df(spark, texts), create_literal_df(
        spark, enumerate(grades), GRADES_SCHEMA
    )


def test_fit_ordinal_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-1, 0.5, 2]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = CooMatrix(*np.nonzero(features), features.ravel(), features.shape)
    assert np.concatenate(fit_ordinal(sparse_features, grades, 0.01)) == pytest.approx(
        weights + thresholds, abs=0.06
    )


def test_severity_matches_grades_and_generalizes_to_unseen_word_forms(spark, graded):
    model = SeverityModel.fit(*graded)
    assert (np.diff(model.thresholds) > 0).all() and model.grades.tolist() == [
        0,
        1,
        2,
        5,
    ]
    words = [*map(str.upper, WORD_BY_GRADE.values()), "vilebeasts"]
    texts = [f"you are such a {word}, and that is all I have to say" for word in words]
    predictions = model.score(create_text_df(spark, texts)).orderBy("doc_id").collect()
    assert [row.grade for row in predictions[:4]] == [0, 1, 2, 5] and predictions[
        4
    ].grade > 0
    assert [row.severity for row in predictions[:4]] == pytest.approx(
        [0, 1, 2, 5], abs=0.2
    )
    assert (
        predictions[0].toxic_probability < 0.05
        and predictions[1].toxic_probability > 0.95
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(graded):
    docs_df, grades_df = graded
    model, repartitioned_model = (
        SeverityModel.fit(df, grades_df, sample_rows=60)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert (
        model.features.equals(repartitioned_model.features)
        and model.weights.tolist() == repartitioned_model.weights.tolist()
    )
    single_feature_df = docs_df.selectExpr("doc_id", "string(doc_id) AS text")
    assert (
        len(SeverityModel.fit(single_feature_df, grades_df, sample_rows=60).weights)
        == 60
    )


def test_every_sampled_feature_has_a_weight(spark):
    words = ["".join(letters) for letters in product("abcdefghijklmno", repeat=3)]
    texts = [" ".join(["you", *words[start::30]]) for start in range(30)]
    grades_df = create_literal_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(30)], GRADES_SCHEMA
    )
    model = SeverityModel.fit(create_text_df(spark, texts), grades_df)
    assert len(model.weights) == len(words) + 1 and np.count_nonzero(
        model.weights
    ) >= len(words)


def test_exact_duplicates_are_sampled_once(spark):
    docs_df = create_text_df(spark, ["oaf"] * 200 + ["pal", "hi"])
    grades_df = create_literal_df(spark, enumerate([1] * 200 + [0, 0]), GRADES_SCHEMA)
    assert len(SeverityModel.fit(docs_df, grades_df, sample_rows=3).features) == 3


@pytest.mark.parametrize("ending", ["", " post{}"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_mask_other_insults(spark, ending):
    # All words and texts are synthetic.
    rng = Random(0)
    words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(3010)]
    insults, neutral_words = words[:10], words[10:]
    grades = [int(doc_id % 4 == 0) for doc_id in range(600)]
    texts = [
        " ".join(rng.sample(neutral_words, 30) + rng.sample(insults, 2 * g))
        for g in grades
    ]
    duplicates = [
        " ".join([*neutral_words[:1500], "vilebeast"]) + ending.format(n)
        for n in range(200)
    ]
    model = SeverityModel.fit(
        create_text_df(spark, texts[:400] + duplicates),
        create_literal_df(
            spark, enumerate(grades[:400] + [1] * len(duplicates)), GRADES_SCHEMA
        ),
    )
    predictions = np.array(
        in_order(model.score(create_text_df(spark, texts[400:])), "grade")
    )
    is_toxic = np.array(grades[400:], bool)
    assert predictions[is_toxic].mean() > 0.95 and predictions[~is_toxic].mean() < 0.03


def test_predicts_held_out_labels(spark, larger_data, documents):
    labels_df = read_table(spark, larger_data, "labels").selectExpr(
        "doc_id", "toxic", "toxic AS grade"
    )
    model = SeverityModel.fit(documents, labels_df.where("doc_id % 3 != 0"))
    scored_df = model.score(documents.join(labels_df.where("doc_id % 3 = 0"), "doc_id"))
    positive_rate_by_label = dict(scored_df.groupBy("toxic").avg("grade").collect())
    assert positive_rate_by_label[1] > 0.75 and positive_rate_by_label[0] < 0.03


def test_query_scores_every_document(spark, sample_data):
    scored_df = queries.toxicity_severity(spark, sample_data)
    predictions = dict(scored_df.select("doc_id", "toxic").collect())
    labels = read_table(spark, sample_data, "labels").collect()
    assert len(predictions) == read_table(spark, sample_data, "documents").count()
    assert (
        np.mean([predictions[label.doc_id] == label.toxic for label in labels]) > 0.97
    )


@pytest.mark.parametrize(
    ("rows", "only_grade"), [([], 0), ([(1, 1), (1, 3), (2, None), (None, 0)], 3)]
)
def test_edge_case_rows_get_constant_severity_with_at_most_one_grade(
    spark, odd, rows, only_grade
):
    model = SeverityModel.fit(odd, create_literal_df(spark, rows, GRADES_SCHEMA))
    assert set(collect_results_by_text(model.score(odd), "severity").values()) == {
        only_grade
    }
    assert in_order(model.score(odd.limit(0)), "severity") == []


def test_empty_and_out_of_vocabulary_texts_get_same_score(odd, graded):
    severities = collect_results_by_text(
        SeverityModel.fit(*graded).score(odd), "severity"
    )
    assert severities[None] == severities[""] == severities[LONG_TEXT]
