"""Tests for exact deduplication."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from pricing_lake.llm.exact_dedup import group_exact_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, words


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(words(text))].append((-len(text or ""), doc_id is None, doc_id))
    return [
        (
            doc_id,
            min(members)[2],
            len(members),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(members))
    ]


def test_groups_duplicates_across_partitions_and_batches(shuffling):
    shuffling.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    prefix = "texts that differ only long after their splitters "
    skewed_rows = [(i, prefix + " " * (i % 4) + "hot") for i in range(150)]
    other_rows = [(1000 + i, f"{prefix}{i % 90}") for i in range(200)]
    rows = [*skewed_rows, *skewed_rows[:20], *other_rows, *EDGE_CASE_ROWS]
    assert_same_rows(
        group_exact_duplicates(make_documents_df(shuffling, rows)),
        reference_exact_dedup(rows),
    )


def test_custom_normalizer_changes_grouping(spark):
    groups = group_exact_duplicates(
        make_documents_df(spark, [(1, "a B"), (2, "A b"), (3, "ab")]), F.lower
    )
    assert_same_rows(groups.select("doc_id", "keep_id"), [(1, 1), (2, 1), (3, 3)])
