"""Test GRU backpropagation against numerical gradients, and the language classifier on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm import gru, queries
from cardlake.llm.language import (
    WINDOW_BYTES,
    LanguageModel,
    fit_language_model,
    identify_language,
)
from cardlake.session import create_local_df
from tests.llm.corpus import (
    make_docs_df,
    load_table_as_dict,
    make_docs_with_invalid_ids,
)


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(np.float64) for param in gru.Weights.random(3, 2, rng))
    )
    windows = np.array([[1, 2, 1, 0, 2], [2, 2, 0, gru.PAD, gru.PAD]])
    labels = np.array([0, 1])
    loss, gradients = gru.loss_and_gradients(weights, windows, labels)
    for weight, gradient in zip(weights, gradients, strict=True):
        direction = rng.normal(size=weight.shape)
        weight += 1e-7 * direction
        finite_difference = (
            gru.loss_and_gradients(weights, windows, labels)[0] - loss
        ) / 1e-7
        weight -= 1e-7 * direction
        assert abs(finite_difference - (gradient * direction).sum()) < 1e-5


def reference_language_probabilities(weights: gru.Weights, text: str) -> np.ndarray:
    """Return the language probabilities averaged over all bytes, computed directly from the GRU equations."""

    def compute_states(window: bytes, direction: int) -> list[np.ndarray]:
        states = [np.zeros(weights.inputs.shape[-1])]
        for byte in window:
            input_proj = weights.inputs[:, 257 * direction + byte]
            hidden_proj = states[-1] @ weights.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            states.append(
                update * states[-1]
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    data, probabilities = text.encode(), []
    for start in range(0, len(data), WINDOW_BYTES):
        chunk = list(data[start : start + WINDOW_BYTES])
        window = chunk + [gru.PAD] * (WINDOW_BYTES - len(chunk))
        for _, forward, backward in zip(
            chunk,
            compute_states(window, 0),
            compute_states(window[::-1], 1)[::-1],
            strict=False,
        ):
            scores = np.exp(
                weights.outputs[0] @ forward
                + weights.outputs[1] @ backward
                + weights.bias
            )
            probabilities.append(scores / scores.sum())
    return np.mean(probabilities, axis=0)


def test_scores_match_reference_and_ties_resolve_to_first_language(spark):
    weights = gru.Weights.random(5, 3, np.random.default_rng(1))
    texts = {1: "x", 2: "naïve 日本語 " * 11, 3: "ab" * 32}
    for row in identify_language(
        make_docs_df(spark, texts), LanguageModel(["a", "b", "c"], weights)
    ).collect():
        expected = reference_language_probabilities(weights, row.text)
        assert (row.lang_pred, row.score) == (
            "abc"[expected.argmax()],
            pytest.approx(expected.max(), abs=1e-5),
        )
    uniform_model = LanguageModel(
        ["a", "b", "c"], weights._replace(outputs=0 * weights.outputs)
    )
    assert {
        row.lang_pred
        for row in identify_language(
            make_docs_df(spark, texts), uniform_model
        ).collect()
    } == {"a"}


def test_training_samples_from_all_parts_of_long_text(spark):
    # Two synthetic languages with one document each; every third of a document uses different letters.
    patterns = {"early": ("ab", "cd", "ef"), "late": ("uv", "wx", "yz")}
    train_rows = [
        (n, "".join(pattern * 5000 for pattern in patterns[lang]), lang)
        for n, lang in enumerate(patterns)
    ]
    model = fit_language_model(
        create_local_df(spark, train_rows, "doc_id long, text string, lang string"),
        steps=40,
    )
    eval_rows = [
        (pattern * 40, lang) for lang in patterns for pattern in patterns[lang]
    ]
    eval_df = create_local_df(spark, eval_rows, "text string, lang string")
    assert all(
        row.lang_pred == row.lang and row.score > 0.9
        for row in identify_language(eval_df, model).collect()
    )


def test_held_out_accuracy(spark, supplied_dir):
    languages = load_table_as_dict(supplied_dir, value="lang")
    rows = queries.document_languages(spark, supplied_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 3 == 1 for n in languages
    }
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98 and all(0 <= row.score <= 1 for row in rows)


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark):
    # Two synthetic languages with the same letters in reverse order, which only a recurrent model can distinguish.
    examples = [
        (1, "abc" * 90, "up"),
        (2, "cba" * 90, "down"),
        (3, "zzz", None),
        (4, None, "none"),
        (5, "123", "none"),
    ]
    model = fit_language_model(
        create_local_df(spark, examples, "doc_id long, text string, lang string"),
        steps=60,
    )
    assert model.languages == ["down", "up"]
    texts = {
        1: "abc" * 3000 + "cba" * 400_000,
        2: "bcabca",
        3: None,
        4: "",
        5: "12 + 3 😀",
    }
    predictions = {
        row.doc_id: (row.lang_pred, row.score)
        for row in identify_language(make_docs_df(spark, texts), model).collect()
    }
    assert [predictions[n][0] for n in (1, 2)] == ["down", "up"] and 0.9 < predictions[
        1
    ][1] < 0.995
    assert [predictions[n] for n in (3, 4, 5)] == [("und", 0.0)] * 3

    collision_rows = identify_language(
        make_docs_with_invalid_ids(spark, "abcabc", "score", "_fields"), model
    ).collect()
    assert sorted(row.lang_pred for row in collision_rows) == ["und"] * 2 + ["up"] * 4
    assert identify_language(make_docs_df(spark, {}), model).collect() == []


def test_predicts_undetermined_without_labelled_examples(spark):
    docs = make_docs_df(spark, {1: "text"}).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert identify_language(docs, fit_language_model(docs)).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
