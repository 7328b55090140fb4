"""Tests for line deduplication, using a brute-force all-pairs comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricing_lake.llm import line_dedup
from pricing_lake.llm.minhash import MinHashConfig
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    reference_connected_components,
    words,
)

LINES = st.lists(st.text("aé😀", min_size=1, max_size=14), min_size=1, max_size=5)


def shingles(line):
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def add_typos(line, count, rng):
    """Return ``line`` with ``count`` randomly chosen characters replaced."""
    characters = list(line)
    for i in rng.sample(range(len(line)), count):
        characters[i] = rng.choice("QWXYZ")
    return "".join(characters)


def reference_line_dedup(rows):
    occurrences = sorted(
        (doc_id is None, doc_id, line_number, line)
        for doc_id, text in set(rows)
        for line_number, line in enumerate((text or "").split("\n"))
        if words(line)
    )
    shingle_sets = [shingles(occurrence[-1]) for occurrence in occurrences]
    pairs = combinations(range(len(shingle_sets)), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    components = reference_connected_components(range(len(shingle_sets)), similar_pairs)
    duplicates = {occurrences[i][1:] for i in components if components[i] != i}
    for doc_id, text in rows:
        lines = list(enumerate((text or "").split("\n")))
        removed = [
            line_number
            for line_number, line in lines
            if (doc_id, line_number, line) in duplicates
        ]
        yield doc_id, text and "\n".join(
            line for n, line in lines if n not in removed
        ), removed


@settings(deadline=None)
@given(LINES, LINES, st.sampled_from([0.2, 0.5, 0.8, 1.0]))
def test_matches_agree_with_exact_jaccard(left, right, threshold):
    starts = np.arange(len(left)) % len(right)
    ends = np.full(len(left), len(right))
    expected = [
        (a, b)
        for a, start in enumerate(starts)
        for b in range(start, len(right))
        if jaccard(shingles(left[a]), shingles(right[b])) >= threshold
    ]
    assert (
        list(zip(*MinHashConfig(threshold).matches(left, right, starts, ends)))
        == expected
    )


def test_lsh_bands_achieve_expected_recall_at_threshold():
    rng, config = random.Random(0), MinHashConfig()
    pairs = [
        (line, add_typos(line, 3, rng))
        for line in (generate_text(n, 22) for n in range(4000))
    ]
    pairs = [
        (a, b) for a, b in pairs if 0.8 <= jaccard(shingles(a), shingles(b)) < 0.83
    ]
    left_keys, right_keys = (config.band_keys(pa.array(side)) for side in zip(*pairs))
    assert len(pairs) > 1000 and config.recall(0.8) > 0.997
    assert (left_keys == right_keys).any(1).mean() > 0.995
    assert (left_keys[1:] == left_keys[:-1]).any(1).mean() < 0.005


@pytest.mark.parametrize("tile_side", [5, 256])
def test_keeps_one_line_per_component(spark, monkeypatch, tile_side):
    monkeypatch.setattr(line_dedup, "BAND_KEYS_PER_CELL", 500)
    rng = random.Random(tile_side)
    originals = [generate_text(f"original {n}", 25) for n in range(3)]
    mutated_line = generate_text("drift", 25)
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(60):
        mutated_line = add_typos(mutated_line, 1, rng)
        variant = add_typos(rng.choice(originals), rng.randint(1, 4), rng)
        rows.append(
            (
                doc_id,
                f"Menu\n\n{variant}\n{generate_text(doc_id, 8)}\n{mutated_line}\n \nMenu",
            )
        )
    rows.append((99, "Menu"))
    result = line_dedup.remove_repeated_lines(
        make_documents_df(spark, rows), tile_side=tile_side
    )
    assert_same_rows(result, reference_line_dedup(rows))


def test_keeps_one_near_duplicate_when_bucket_spans_batches(shuffling, monkeypatch):
    monkeypatch.setattr(line_dedup, "BAND_KEYS_PER_CELL", 200)
    shuffling.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    footer = generate_text("footer", 30)
    rows = [(n, f"{generate_text(n, 8)}\n{footer} {n}") for n in range(72)]
    expected = [(*rows[0], []), *((n, generate_text(n, 8), [1]) for n in range(1, 72))]
    assert_same_rows(
        line_dedup.remove_repeated_lines(make_documents_df(shuffling, rows)), expected
    )


def test_keeps_all_lines_without_band_collisions(spark):
    rows = [(1, "one short line\nand another"), (2, generate_text(2, 30))]
    result = line_dedup.remove_repeated_lines(make_documents_df(spark, rows))
    assert_same_rows(result, [(*row, []) for row in rows])
