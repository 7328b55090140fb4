"""Tests for the GRU language model, using a reference forward pass and held-out texts."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricing_lake.llm import gru
from pricing_lake.llm.arrays import sizes_to_offsets
from pricing_lake.llm.lm_scoring import score_documents
from tests.llm.corpora import make_documents_df

SHAPE = gru.ModelShape(n_classes=3, class_size=3, n_inputs=3, n_hidden=5, n_alone=3)


@pytest.fixture
def vector():
    return np.random.default_rng(0).normal(0, 0.7, len(SHAPE.initial(np.zeros(12))))


def reference_lm_score(params, tokens):
    weights, state = SHAPE.views(params), np.zeros(5)
    for prev_token, token in zip([gru.END_TOKEN, *tokens], tokens):
        input_proj = (
            weights["input"] @ weights["embedding"][prev_token] + weights["bias"][:, 0]
        )
        hidden_proj = weights["recurrent"] @ state
        update, reset = np.split(
            1 / (1 + np.exp(-input_proj[:10] - hidden_proj[:10])), 2
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[10:] + reset * hidden_proj[10:]
        )
        class_scores = np.exp(weights["classes"] @ [*state, 1])
        if token < 3:
            yield math.log(class_scores[token] / class_scores.sum())
        else:
            class_idx, member_idx = divmod(token - 3, 3)
            member_scores = np.exp(weights["members"][class_idx] @ [*state, 1])
            yield math.log(
                class_scores[3 + class_idx]
                / class_scores.sum()
                * member_scores[member_idx]
                / member_scores.sum()
            )


def test_hidden_state_persists_within_and_resets_between_documents(vector):
    rng = random.Random(0)
    sizes = (0, 70, 3, 16, 40, 0, 33, 15)
    texts = [[*rng.choices(range(1, 12), k=size), gru.END_TOKEN] for size in sizes]
    tokens = np.concatenate(texts).astype(gru.TOKEN_TYPE)
    actual = gru.log_probabilities(
        SHAPE, vector, tokens, sizes_to_offsets(list(map(len, texts)))
    )
    expected = [score for text in texts for score in reference_lm_score(vector, text)]
    assert actual == pytest.approx(expected)


def test_gradients_match_finite_differences(vector):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(12, size=(2, 6, 4))
    inputs[3, 1] = gru.END_TOKEN
    state = rng.normal(size=(5, 4))

    def loss(params, gradients=None):
        return -gru.run_window(SHAPE.views(params), inputs, targets, state, gradients)[
            0
        ].sum()

    gradient = np.zeros_like(vector)
    loss(vector, SHAPE.views(gradient))
    loss_diffs = [
        loss(vector + step) - loss(vector - step) for step in 1e-6 * np.eye(len(vector))
    ]
    assert gradient == pytest.approx(np.array(loss_diffs) / 2e-6, abs=1e-7)


def test_extreme_weights_give_finite_scores(vector):
    tokens = np.arange(12, dtype=gru.TOKEN_TYPE)[::-1]
    extreme_weights = (500 * vector).astype(np.float32)
    assert np.isfinite(
        gru.log_probabilities(SHAPE, extreme_weights, tokens, sizes_to_offsets([12]))
    ).all()


def test_distributed_training_learns_word_order(spark):
    rng = random.Random(0)
    cycle = "a b c d e f g h".split()
    rows = [(n, " ".join((cycle * 30)[n % 8 :])) for n in range(1, 9)]
    rows += [(n, " ".join((cycle * 30)[n % 8 :][: 40 + n])) for n in range(9, 160)]
    rows += [(-1, " ".join(cycle * 10)), (-2, " ".join(rng.sample(cycle * 10, 80)))]
    docs = make_documents_df(spark, rows)
    scores = score_documents(docs, F.col("doc_id") < 0, SHAPE, tokens_per_task=3000)
    shuffled, ordered = sorted(scores.filter("held_out").collect())
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert shuffled.score < shuffled.base_score < 3 * ordered.score < 0


def test_counts_include_words_outside_broadcast_vocabulary(spark):
    rows = [
        (1, "A a a b b c É"),
        (None, None),
        (-1, "a C é"),
        (-2, "a b é"),
        (-3, "a x é"),
    ]
    scores = score_documents(
        make_documents_df(spark, rows), F.col("doc_id") < 0, SHAPE, n_frequent=1
    )
    unseen, seen_twice, seen_once = sorted(scores.filter("held_out").collect())
    assert (seen_once.n_tokens, seen_once.n_known, seen_once.train_tokens) == (4, 3, 9)
    assert seen_once.base_score == pytest.approx(math.log10(4 * 2 * 1 * 3 / 15**4))
    likelihood_ratios = [
        10 ** (row.score - unseen.score) for row in (seen_once, seen_twice)
    ]
    assert likelihood_ratios == pytest.approx([2, 3], rel=1e-4)


def test_scores_documents_with_empty_training_set(spark):
    (row,) = score_documents(
        make_documents_df(spark, [(1, "a b")]), F.lit(True), SHAPE
    ).collect()
    assert row[2:6] == (3, 0, 0, 0.0) and row.score == pytest.approx(
        3 * math.log10(1 / 12)
    )
