"""Tests for byte-level BPE, using tiktoken as the reference."""

from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from pricing_lake.llm import bpe
from pricing_lake.llm.pretokens import PATTERN, character_classes, split_pretokens
from pricing_lake.llm.settings import MULTILINGUAL_RANKS, tokenizer_path
from tests.builders import make_df, physical_plan
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

TRICKY_TEXTS = st.text("'''   \n\tstrevmldS1٣.é😀 ́\x1c\x85", max_size=14)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def ranks(path):
    return bpe.read_ranks(path)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def classes():
    return character_classes()


@settings(max_examples=1000, deadline=None)
@given(texts=st.lists(TRICKY_TEXTS, min_size=1, max_size=5))
def test_pretokenization_matches_regex(classes, texts):
    pretokens, offsets = split_pretokens(pa.array(["skipped", *texts])[1:], classes)
    expected = [
        [pretoken.encode() for pretoken in regex.findall(PATTERN, text)]
        for text in texts
    ]
    assert pa.ListArray.from_arrays(offsets, pretokens).to_pylist() == expected


@settings(max_examples=500, deadline=None)
@given(word=st.text("aaeinthrßéж日", min_size=1, max_size=40))
def test_encode_word_matches_tiktoken(ranks, library, word):
    assert bpe.encode_word(word.encode(), ranks) == library.encode_ordinary(word)


@pytest.mark.parametrize("n_frequent", [0, 50])
def test_encode_matches_tiktoken_and_round_trips(shuffling, path, library, n_frequent):
    shuffling.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n)) for n in range(40)),
        (50, "<|endoftext|>"),
    ]
    encoded = bpe.encode(make_documents_df(shuffling, rows), path, n_frequent)
    assert_same_rows(
        encoded, [(i, text, library.encode_ordinary(text or "")) for i, text in rows]
    )
    decoded = bpe.decode(encoded, path)
    assert_same_rows(decoded, [(i, text, (text or "").encode()) for i, text in rows])


def test_decode_accepts_partial_utf8_and_rejects_unknown_ids(spark, path, ranks):
    partial_utf8_df = make_df(spark, "ids array<int>", ([ranks[b"\xc3"]],), (None,))
    assert_same_rows(bpe.decode(partial_utf8_df, path), [(b"\xc3",), (b"",)])
    with pytest.raises(PySparkException, match="no token has the id 999999"):
        bpe.decode(make_df(spark, "ids array<int>", ([1, 999_999],)), path).collect()


def test_unselected_text_column_is_pruned_before_shuffle(
    shuffling, data_dir, path, capsys
):
    docs = shuffling.read.parquet(f"{data_dir}/documents.parquet")
    plan = physical_plan(
        bpe.encode(docs, path).select("doc_id", "ids"), capsys
    ).splitlines()
    shuffle_inputs = [
        next_line for line, next_line in pairwise(plan) if "Exchange" in line
    ]
    assert shuffle_inputs and not any(
        "struct(" in line or ", text#" in line for line in shuffle_inputs
    )
