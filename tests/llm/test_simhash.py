"""Tests for SimHash grouping, using a brute-force all-pairs comparison as the reference."""

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from pricing_lake.llm import simhash
from pricing_lake.sources.scratch import TempWorkspace
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    reference_connected_components,
    words,
)


def reference_simhash(text):
    lowered = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in words(text)
    ]
    starts = range(max(len(lowered) - 3, 1)) if lowered else []
    hashes = [
        xxh64_intdigest(" ".join(lowered[i : i + 4]).encode(), 42) for i in starts
    ]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in bits))


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


@pytest.fixture(scope="module")
def rows():
    """Edge-case rows plus sliding windows over one text, which form chains of near-duplicates."""
    source_words = generate_text("drift", 900).split()
    chain = [
        (100 - step, " ".join(source_words[3 * step :][:600])) for step in range(40)
    ]
    return [
        *EDGE_CASE_ROWS,
        *chain,
        (7, "Two Words"),
        (8, "two\nwords"),
        (9, "É"),
        (10, "é"),
    ]


@given(st.sampled_from([1, 10**7, 10**11]), st.sets(st.integers(0, 63), max_size=4))
def test_at_least_one_mask_matches_within_hamming_distance_four(n_fingerprints, bits):
    difference = sum(1 << bit for bit in bits)
    assert any(
        mask & difference == 0 for mask in simhash.block_masks(n_fingerprints, 4)
    )


def test_mask_width_increases_with_corpus_size():
    widths = [
        min(map(int.bit_count, simhash.block_masks(10**power, 4)))
        for power in (3, 8, 11)
    ]
    assert widths == [12, 20, 32]


@pytest.mark.parametrize("n_fingerprints", [1, 10**7])
def test_skewed_buckets_preserve_connected_components(spark, n_fingerprints):
    rng = random.Random(1)
    base_hash = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(2, 6)) for _ in range(250))
    nodes = {
        to_signed_int64(base_hash ^ sum(1 << bit for bit in bits)) for bits in bit_flips
    }
    masks = simhash.block_masks(n_fingerprints, 4)
    fingerprints = make_df(spark, "fingerprint long", *zip(nodes))
    with TempWorkspace(spark, "test") as workspace:
        edges = simhash.find_near_duplicate_edges(
            fingerprints, masks, 4, workspace, tile_side=20
        ).collect()
    expected = reference_connected_components(nodes, find_near_duplicate_pairs(nodes))
    assert 1 < len(set(expected.values())) < len(nodes)
    assert reference_connected_components(nodes, edges) == expected


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark, rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_hashes = {bits for _, bits in fingerprints}
    components = reference_connected_components(
        distinct_hashes, find_near_duplicate_pairs(distinct_hashes)
    )
    doc_groups = [
        (doc_id, components[bits])
        for doc_id, bits in fingerprints
        if doc_id is not None
    ]
    min_doc_ids = {
        group: min(
            (doc_id for doc_id, doc_group in doc_groups if doc_group == group),
            default=None,
        )
        for group in components.values()
    }
    assert len(min_doc_ids) < len(distinct_hashes)
    docs = make_documents_df(spark, rows)
    expected = [
        (doc_id, bits, min_doc_ids[components[bits]]) for doc_id, bits in fingerprints
    ]
    assert_same_rows(simhash.group_near_duplicates(docs), expected)
    assert_same_rows(
        simhash.drop_near_duplicates(docs).select("doc_id"), zip(min_doc_ids.values())
    )
