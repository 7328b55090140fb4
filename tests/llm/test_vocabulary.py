"""Tests for selecting the frequent words to broadcast."""

import pytest

from pricing_lake.llm.vocabulary import MAX_FREQUENT_WORD_BYTES, frequent_words
from tests.builders import make_df

WORD_COUNTS = {
    b"d": 1,
    b"c": 5,
    b"b": 5,
    b"e": 1,
    b"a": 9,
    b"x" * (MAX_FREQUENT_WORD_BYTES + 1): 99,
}


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(0, b""), (1, b"a"), (2, b"a"), (3, b"abc"), (4, b"abc"), (5, b"abcde")],
)
def test_selects_most_frequent_short_words_without_splitting_ties(
    spark, limit, expected
):
    vocabulary = make_df(
        spark, "word binary, count long", *WORD_COUNTS.items()
    ).repartition(3)
    assert b"".join(frequent_words(vocabulary, limit)["word"].to_pylist()) == expected


def test_empty_vocabulary_has_no_frequent_words(spark):
    assert frequent_words(make_df(spark, "word binary, count long"), 5).num_rows == 0
