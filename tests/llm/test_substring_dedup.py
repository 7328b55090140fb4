"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricing_lake.llm.substring_dedup import HOT_ANCHOR_THRESHOLD, remove_repeated_spans
from pricing_lake.llm.suffix_automaton import RepeatAutomaton, build_automaton
from pricing_lake.llm.word_index import WordIndex
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text, words

SEQUENCES = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def sliding_windows(sequence, size):
    return [tuple(sequence[i : i + size]) for i in range(len(sequence) - size + 1)]


def reference_substring_dedup(rows, size):
    counts = Counter(
        window for _, text in rows for window in sliding_windows(words(text), size)
    )
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            i
            for i, window in enumerate(sliding_windows(tokens, size))
            if counts[window] > 1
        ]
        removed = {i + offset for i in starts for offset in range(size)}
        yield doc_id, len(tokens), len(removed), " ".join(
            w for i, w in enumerate(tokens) if i not in removed
        )


def summarize_result(result):
    return [
        (r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text)))
        for r in result.collect()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(SEQUENCES, st.sampled_from([1, 1, 1, 2])), max_size=4), SEQUENCES
)
def test_matching_statistics_return_longest_repeated_suffix_lengths(passages, query):
    counts = Counter(
        window
        for sequence, copies in passages
        for size in range(1, 13)
        for window in sliding_windows(sequence, size) * copies
    )
    query = [*query, b"unknown", *query]
    expected = [
        max(
            (n for n in range(1, end + 1) if counts[tuple(query[end - n : end])] > 1),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    automaton = RepeatAutomaton(build_automaton(passages))
    assert automaton.matching_statistics(query) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "\0", "é" * 4, " ", "\v"])), min_size=1
    )
)
def test_word_index_hashes_are_equal_iff_words_are_equal(fragments):
    texts = list(map("".join, fragments))
    index = WordIndex(pa.array(texts))
    tokens = [
        index.data[a:b].tobytes().decode() for a, b in zip(index.starts, index.ends)
    ]
    assert [tokens[a:b] for a, b in pairwise(index.bounds)] == list(map(words, texts))
    hashes = index.sequence_hashes(1)
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_removes_repeated_spans_with_and_without_broadcast(spark, broadcast_bytes):
    hot_span = generate_text("hot", 50)
    min_span = generate_text("enough", 35)
    short_span = generate_text("few", 34)
    texts = [
        *(
            f"{generate_text(n, 20)} w{n % 40} {hot_span} {generate_text(-n - 1, 9)}"
            for n in range(HOT_ANCHOR_THRESHOLD + 30)
        ),
        *(
            f"{generate_text(shared + delimiter, 40)} {delimiter} {shared} {delimiter}"
            for shared in (min_span, short_span)
            for delimiter in "xy"
        ),
        f"{generate_text('own', 40)} between {generate_text('own', 40)}",
        "echo " * 35,
        "again " * 36,
        "tick tock " * 500,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = remove_repeated_spans(
        make_documents_df(spark, rows), 35, 60, broadcast_bytes
    )
    assert_same_rows(summarize_result(result), reference_substring_dedup(rows, 35))


def test_matches_reference_on_small_vocabulary_with_many_partial_matches(spark):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices("abcdefg", [30, 9, 3, 1, 1, 1, 1], k=70)))
        for n in range(40)
    ]
    result = remove_repeated_spans(
        make_documents_df(spark, rows), 12, 150, broadcast_bytes=0
    )
    assert_same_rows(summarize_result(result), reference_substring_dedup(rows, 12))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " x\ta b\nc  y\n\nz a b c"), (2, None), (3, "  b  c ")]
    result = remove_repeated_spans(make_documents_df(spark, rows), min_words=3)
    expected = [(" x\ty\n\nz ", [(1, 4), (6, 9)]), (None, []), ("  b  c ", [])]
    assert_same_rows(result.select("text", "removed_spans"), expected)


def test_serialized_automaton_for_full_shard_is_compact():
    rng = random.Random(5)
    passages = [
        ([b"w%d" % rng.randrange(3000) for _ in range(500)], 2) for _ in range(100)
    ]
    serialized = build_automaton(passages)
    assert len(serialized) < 512 << 10
    assert RepeatAutomaton(serialized).matching_statistics(passages[7][0]) == list(
        range(1, 501)
    )
