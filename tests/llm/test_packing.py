"""Tests for document splitting and sequence packing against ``tokenizers`` and exhaustive search."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from pricing_lake.llm import packing
from pricing_lake.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    undominated_fillings,
)
from pricing_lake.llm.settings import PACKING_TOKENIZER, tokenizer_path
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text


def optimal_bin_count(sizes, capacity):
    packings = {()}
    for size in sizes:
        packings = {
            tuple(sorted((*loads[:i], load + size, *loads[i + 1 :])))
            for loads in packings
            for i, load in enumerate((*loads, 0))
            if load + size <= capacity
        }
    return min(map(len, packings))


def size_histogram(sizes, capacity):
    return np.bincount(sizes, minlength=capacity + 1)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 20) | st.integers(4, 9), max_size=11),
    st.sampled_from([20, 21]),
)
def test_completed_search_minimizes_bin_count(sizes, capacity):
    bins = complete_bins(sizes, capacity, max_steps=10**6)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= capacity for bin_items in bins)
    assert len(bins) == optimal_bin_count(sizes, capacity)


def test_search_finds_optimum_when_best_fit_is_suboptimal():
    rng, n_improved = random.Random(0), 0
    for _ in range(150):
        sizes = [rng.randint(7, 16) for _ in range(9)]
        n_bins = len(complete_bins(sizes, 35, max_steps=10**6))
        assert n_bins == optimal_bin_count(sizes, 35)
        n_improved += n_bins < len(best_fit_decreasing(size_histogram(sizes, 35)))
    assert n_improved > 5


def test_zero_step_budget_falls_back_to_best_fit():
    sizes = [4, 4, 3, 3, 3, 3]
    assert complete_bins(sizes, 10, max_steps=0) == [(4, 4), (3, 3, 3), (3,)]
    assert complete_bins(sizes, 10, max_steps=10) == [(4, 3, 3), (4, 3, 3)]


def test_prunes_dominated_fillings():
    fillings = undominated_fillings(
        size_histogram([6, 4, 4, 3, 3], 20), room=9, max_waste=9
    )
    assert list(filter(None, fillings)) == [(6, 3), (4, 4)]


def test_piece_token_ids_match_reference_tokenizer(spark):
    path = tokenizer_path(PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    boundary_rows = [(n, "a" + " a" * (n - 2)) for n in (63, 64, 65, 128)]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (1, "x <|endoftext|>"),
        (2, generate_text(2, 99)),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            expected.append((doc_id, piece_idx, start, end - start, token_bytes))
    assert_same_rows(
        packing.tokenize_and_split(make_documents_df(spark, rows), path, 2, 64),
        expected,
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_and_split(
            make_documents_df(spark, []), tokenizer_path("word_bpe_49k.json"), 2
        )


def test_multiple_searches_pack_all_pieces_contiguously(spark, monkeypatch):
    monkeypatch.setattr(packing, "SEARCHES_PER_ZONE", 2)
    rng = random.Random(0)
    lengths = [
        rng.choice([1, 100, rng.randint(1, 70), rng.randint(20, 45)])
        for _ in range(3000)
    ]
    pieces = make_df(spark, "serial int, length int", *enumerate(lengths))
    packed_rows = packing.pack(pieces, 100, pieces_per_search=600).collect()
    assert sorted(row[:2] for row in packed_rows) == list(enumerate(lengths))
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, sizes = zip(*sorted(spans))
        assert offsets == (0, *accumulate(sizes[:-1])) and sum(sizes) <= 100
    assert len(sequences) <= sum(lengths) / 100 + 6


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PySparkException, match="fits no sequence"):
        packing.pack(make_df(spark, "length int", (length,)), 100)
