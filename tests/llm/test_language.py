"""Tests for language identification, using held-out accuracy and exact kernel ridge regression."""

from collections import Counter

import numpy as np
import pytest

from claimtrail.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    ngram_presence_matrix,
)
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Doc,
    assert_columns_preserved,
    create_docs_df,
    generate_text,
)

# Synthetic languages with partially overlapping syllables.
SYLLABLES = {"aa": "ta ko ri men sul", "bb": "ta ko sch ung ie", "cc": "ri да не то ка"}


def make_labelled_docs(seeds, n_words=40):
    return [
        Doc(seed, generate_text(seed, n_words, syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [
        Doc(0, "1 2", "xx"),
        Doc(0, None, "yy"),
        Doc(0, "ta", None),
        Doc(0, "a", "und"),
    ]
    train_df = create_docs_df(
        spark, make_labelled_docs(range(100)) + invalid_docs, clashing=True
    )
    return fit_language_model(
        train_df, sample_per_language=30, landmarks_per_language=8
    )


def test_presence_matrix_counts_shared_ngrams_once():
    def extract_ngrams(text):
        padded = f" {text}    "
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        }

    left, right = ngram_presence_matrix(["Banana,band", "bandana"])
    assert left @ right == len(
        extract_ngrams("banana band") & extract_ngrams("bandana")
    )


def test_fit_is_exact_when_all_rows_are_landmarks(spark):
    docs = make_labelled_docs(range(5))
    fitted_model = fit_language_model(create_docs_df(spark, docs), ridge=0.5)
    features = ngram_presence_matrix([doc.text for doc in docs])
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    targets = [[doc.lang == lang for lang in fitted_model.languages] for doc in docs]
    dual_coefs = np.linalg.solve(
        features @ features.T + 0.5 * np.eye(len(docs)), targets
    )
    assert np.allclose(fitted_model.weights, features.T @ dual_coefs, atol=1e-4)


def test_classifies_held_out_texts_of_varying_length(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    misleading_prefix_doc = Doc(
        0,
        generate_text(0, 500, SYLLABLES["aa"])
        + generate_text(0, 50_000, SYLLABLES["bb"]),
        "bb",
    )
    docs = [
        *make_labelled_docs(range(200, 250), 12),
        *make_labelled_docs(range(250, 260), 900),
        misleading_prefix_doc,
    ]
    predictions = identify_languages(create_docs_df(spark, docs), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_handles_edge_case_documents(spark, model):
    docs = [*EDGE_CASE_DOCS, Doc(9, "12 + 3 = 15 😀")]
    docs_df = create_docs_df(spark, docs, clashing=True)
    predictions = assert_columns_preserved(
        identify_languages(docs_df, model), ("lang_pred", "score")
    )
    assert Counter(Doc(*list(row.values())[:4]) for row in predictions) == Counter(docs)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    filtered_rows = assert_columns_preserved(
        filter_by_language_score(docs_df, model, min_score=0.6)
    )
    assert 0 < len(filtered_rows) == sum(row["score"] >= 0.6 for row in predictions)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(create_docs_df(spark, []), model).count() == 0
    predictions = identify_languages(
        create_docs_df(spark, EDGE_CASE_DOCS),
        fit_language_model(create_docs_df(spark, [])),
    ).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("und", 0)}
