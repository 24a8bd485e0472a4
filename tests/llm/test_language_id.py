"""Test the language ID decoder against a brute-force reference and the model on held-out texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.language_id import LanguageModel
from rollbook.llm.viterbi import decode_best_runs
from rollbook.operators.columns import create_literal_df
from tests.llm.odd_rows import (
    LONG_TEXT,
    PLAIN_TEXT,
    collect_results_by_text,
    in_order,
    create_text_df,
)

SAMPLES = {
    "en": "the weather was fine and we walked through the woods with the children all day",
    "de": "das Wetter war schön und wir gingen mit den Kindern durch den Wald",
    "ru": "погода была хорошая и мы гуляли с детьми по лесу",
    "ja": "天気が良かったので子供と森を歩いた",
}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        *SAMPLES.items(),
        ("en", SAMPLES["en"]),
        (None, "no label"),
        ("xx", "1 2 3"),
    ]
    return LanguageModel.fit(
        create_literal_df(spark, rows, "lang string, text string").coalesce(2)
    )


@pytest.mark.parametrize(
    ("spread", "penalty"), [(9, 0), (9, 12), (2, 3), (2, 400), (1, 5)]
)
def test_viterbi_finds_optimal_path(spread, penalty):
    rng = np.random.default_rng(penalty)
    offsets = lengths_to_offsets([0, 1, 700, 0, 128, 3, 300, 0])
    scores = -rng.integers(0, spread, (4, offsets[-1])).astype(np.int16)
    run_offsets, states = decode_best_runs(scores.copy(), offsets, penalty)
    path = np.repeat(states, np.diff(run_offsets))
    for start, end in pairwise(offsets):
        best_scores = np.zeros(4)
        for column in scores[:, start:end].T:
            best_scores = np.maximum(best_scores, best_scores.max() - penalty) + column
        switches = np.count_nonzero(np.diff(path[start:end]))
        assert (
            scores[path[start:end], range(start, end)].sum() - penalty * switches
            == best_scores.max()
        )


def test_identifies_held_out_documents(spark, larger_data, documents):
    predictions_df = queries.document_languages(spark, larger_data).join(
        documents, "doc_id"
    )
    metrics_df = predictions_df.where("held_out").selectExpr(
        "count(*)", "avg(int(lang_pred = lang))", "min(score)"
    )
    count, accuracy, min_score = metrics_df.first()
    assert 280 < count < 390 and accuracy > 0.98 and 0 < min_score <= 1


def test_spans_align_with_word_and_script_boundaries(spark, model):
    parts = [
        "we walked through the Wald with the children",
        "wir gingen mit den Kindern",
        "лесу",
    ]
    text = f"🙂 {parts[0]}, 12 {parts[1]} ({parts[2]}) 森を γειά"
    (row,) = model.identify(create_text_df(spark, [text])).collect()
    spans = [(span.lang, text[span.start : span.end]) for span in row.lang_spans]
    assert spans == list(zip(["en", "de", "ru", "ja", "und"], [*parts, "森を", "γειά"]))
    assert (row.lang_pred, row.lang_share) == ("en", 37 / 69)


def test_rejects_unknown_and_mixed_language_texts(spark, model):
    assert model.languages[0] == "en" and set(model.languages) == set(SAMPLES)
    docs_df = create_text_df(
        spark, [SAMPLES["de"], "γειά σου", " ".join(SAMPLES.values()), "42", None]
    )
    assert in_order(model.identify(docs_df), "lang_pred") == [
        "de",
        "en",
        "en",
        "und",
        "und",
    ]
    assert in_order(model.keep_identified(docs_df), "text") == [SAMPLES["de"]]


def test_handles_edge_cases_and_empty_input(odd):
    model = LanguageModel.fit(odd)
    predictions = collect_results_by_text(model.identify(odd), "lang_pred")
    assert predictions[PLAIN_TEXT] == predictions[LONG_TEXT] == "en"
    assert all(
        (predictions[text] == "und") != any(map(str.isalpha, text or ""))
        for text in predictions
    )
    assert model.keep_identified(odd).columns == odd.columns
    assert model.identify(odd.limit(0)).collect() == []
    assert (
        model.identify(odd.where("text IS NULL")).select("lang_spans").collect()
        == [([],)] * 2
    )
    assert set(
        collect_results_by_text(
            LanguageModel.fit(odd.limit(0)).identify(odd), "lang_pred"
        ).values()
    ) == {"und"}


def test_empty_model_rejects_only_texts_without_letters(spark, odd):
    filtered_df = LanguageModel.fit(odd.limit(0)).keep_identified(
        create_text_df(spark, ["a", "1", None])
    )
    assert in_order(filtered_df, "text") == ["a"]


def test_fit_rejects_high_cardinality_labels(spark):
    with pytest.raises(ValueError, match="different values"):
        LanguageModel.fit(
            spark.range(300).select(F.col("id").alias("lang"), F.lit("a").alias("text"))
        )
