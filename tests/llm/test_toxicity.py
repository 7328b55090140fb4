"""Tests for toxicity scoring, using made-up insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricing_lake.llm import toxicity
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

INSULTS = ["grubworm", "dimwick", "slugbrain", "mudlark"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def text(doc_id):
    """Generate a document's text. In every fifth document, about 1 word in 40 is an insult."""
    rng = random.Random(doc_id)
    tokens = generate_text(doc_id, rng.randint(60, 300)).split()
    for i in rng.sample(
        range(len(tokens)), (2 + len(tokens) // 60) * (doc_id % 5 == 0)
    ):
        tokens[i] = rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    duplicate_ids = range(1000, 1300)
    rows = [
        *((n, text(n)) for n in range(300)),
        *((n, text(0)) for n in duplicate_ids),
        *EDGE_CASE_ROWS,
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        *((n, 1) for n in duplicate_ids),
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 0),
        (5, 0),
        (-1, 0),
        (-2, 0),
        (77777, 1),
    ]
    return toxicity.fit(
        make_documents_df(spark, rows),
        make_df(spark, LABELS_SCHEMA, *labels, *edge_case_labels),
    )


def test_kneser_ney_matches_hand_computed_values():
    counts = np.array([[[4, 0], [0, 0]], [[2, 1], [1, 0]]])
    probabilities = toxicity.kneser_ney(counts, discount=0.5)
    assert probabilities.sum(2) == pytest.approx(1)
    non_toxic = 0.5 / 4 * 2 / 5
    toxic = 0.5 / 4 + 1 / 4 * 2 / 5
    assert probabilities[..., 1].ravel() == pytest.approx(
        [non_toxic, non_toxic, toxic, toxic / 2]
    )


def test_classifies_held_out_documents_despite_duplicate_training_examples(
    spark, model
):
    scored = model.score(
        make_documents_df(spark, [(n, text(n)) for n in range(300, 600)])
    ).collect()
    assert sum((row.score >= 0.7) != (row.doc_id % 5 == 0) for row in scored) <= 3


def test_scores_full_text_regardless_of_case_punctuation_and_inflection(spark, model):
    suffixes = [
        "",
        " GRUBWORM!! the «Dimwick»",
        " slugbrained the mudlarks of",
        " dimwick dimwick",
    ]
    rows = [
        (n, generate_text("plain", 3000) + suffix * 100)
        for n, suffix in enumerate(suffixes)
    ]
    scored = sorted(model.score(make_documents_df(spark, rows)).collect())
    assert [row.score >= 0.7 for row in scored] == [False, True, True, True]


def test_edge_case_rows_are_not_toxic(spark, model):
    scores = [
        row.score
        for row in model.score(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for score in scores
    )


def test_single_class_training_data_gives_neutral_scores(spark):
    docs = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = toxicity.fit(
        docs, make_df(spark, LABELS_SCHEMA, (1, 0), (2, 1)), max_examples=1
    )
    assert [row.score for row in model.score(docs).collect()] == [0.5, 0.5]


@pytest.mark.parametrize("max_examples", [1, 300, 9000])
def test_sample_labels_selects_ids_with_smallest_hashes(spark, max_examples):
    labels = spark.range(5000).selectExpr("id AS doc_id", "id % 7 = 0 AS toxic")
    expected = labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    assert_same_rows(
        toxicity.sample_labels(labels.union(labels), max_examples), expected
    )
