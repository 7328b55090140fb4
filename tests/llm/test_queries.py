"""Tests for the predefined corpus queries and pipeline on sample documents and edge-case rows."""

from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricing_lake.llm import queries, queries_sql
from pricing_lake.llm.documents import read_documents
from pricing_lake.sources.scratch import materialize
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """
    doc_key text_key document original counts kept n_words result pii_kinds fingerprint first line
    number removed removed_lines found cut word ids position score held_out length content row
""".split()


def write_tables(output_dir, rows, labels):
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    char_counts = pa.array([text and len(text) or 0 for _, text in rows], pa.int64())
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    columns = {"doc_id": ids, "text": texts, "lang": pa.nulls(len(rows), pa.string())}
    pq.write_table(
        pa.table(columns | {"n_chars": char_counts} | extra_columns),
        output_dir / "documents.parquet",
    )
    pq.write_table(labels, output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def labels(data_dir):
    return pq.read_table(f"{data_dir}/labels.parquet")


@pytest.fixture(scope="module")
def rows(data_dir):
    sample = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return [*((row["doc_id"], row["text"]) for row in sample), *EDGE_CASE_ROWS[:-1]]


@pytest.fixture(scope="module")
def folder(rows, labels, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"), rows, labels)


@pytest.mark.parametrize(
    ("query", "statement", "unstated"),
    [
        (
            queries.texts_without_repeated_spans,
            queries_sql.WORDS_OUTSIDE_REPEATED_WINDOWS,
            [],
        ),
        (queries.exact_copy_groups, queries_sql.EXACT_COPY_GROUPS, []),
        (
            queries.quality_verdicts,
            queries_sql.BASIC_QUALITY_COUNTS,
            ["kept", "broken_rules"],
        ),
    ],
    ids=["spans", "copies", "quality"],
)
def test_query_matches_reference_sql(spark, folder, query, statement, unstated):
    assert_same_table(
        query(spark, folder).drop(*unstated).toArrow(), run_sql(folder, statement)
    )


def test_unigram_scores_match_sql_and_gru_outperforms_baseline(spark, folder, rows):
    ids = list({doc_id for doc_id, _ in rows} - {None})
    folds = {
        "doc_id": ids,
        "held_out": [crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids],
    }
    pq.write_table(pa.table(folds), f"{folder}/folds.parquet")
    scores = queries.language_model_scores(spark, folder)
    assert_same_table(
        scores.drop("score").toArrow(), run_sql(folder, queries_sql.UNIGRAM_SCORES)
    )
    assert scores.where("held_out").selectExpr("sum(score - base_score)").first()[0] > 0


def test_toxicity_is_accurate_on_held_out_labels(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.001", "sf0.1")
    scores = queries.toxicity_scores(spark, large_data_dir).where("held_out").toPandas()
    labeled_scores = scores.merge(
        pq.read_table(f"{large_data_dir}/labels.parquet").to_pandas()
    )
    assert all(crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labeled_scores.doc_id)
    assert labeled_scores.predicted[labeled_scores.toxic == 1].mean() > 0.88
    assert labeled_scores.predicted[labeled_scores.toxic == 0].mean() < 0.005


def test_tokenization_round_trip_preserves_text(spark, folder, rows):
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text in rows
    ]
    digests = queries.token_round_trips(spark, folder).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(digests, expected)


def test_fingerprints_are_sixteen_hex_digits(spark, folder, rows):
    groups = queries.near_copy_groups(spark, folder)
    assert groups.where("fingerprint RLIKE '^[0-9a-f]{16}$'").count() == len(rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.pseudonymized_documents,
        queries.toxicity_scores,
        queries.texts_without_repeated_lines,
    ],
)
def test_query_returns_one_row_per_document(spark, folder, rows, query):
    actual = [(row.doc_id,) for row in query(spark, folder).collect()]
    assert_same_rows(actual, [(doc_id,) for doc_id, _ in rows])


@pytest.mark.parametrize(
    "query",
    [
        queries.texts_without_repeated_spans,
        queries.near_copy_groups,
        queries.pseudonymized_documents,
        queries.exact_copy_groups,
        queries.packed_pieces,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.texts_without_repeated_lines,
        queries.token_round_trips,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, labels, tmp_path, query):
    assert query(spark, write_tables(tmp_path, [], labels)).collect() == []


def test_each_stage_processes_previous_stage_output(spark, labels, tmp_path):
    footer = generate_text("footer", 12)
    near_dup_words = generate_text("near", 2000).split()
    rewrapped = "\n".join(
        " ".join(near_dup_words[i : i + 100]) for i in range(0, 2000, 100)
    )
    # The email address is synthetic test data.
    input_rows = [
        (1, f"{generate_text(1, 80)} ann.lee@example.org\n{footer}"),
        (2, f"{generate_text(2, 80)}\n{footer}"),
        (3, f"junk ### {footer}"),
        (4, " ".join(near_dup_words[:-1])),
        (5, rewrapped),
    ]
    corpus_dir = write_tables(tmp_path, [*input_rows, *EDGE_CASE_ROWS], labels)
    docs = source_df = read_documents(spark, corpus_dir)
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), "stage")
        assert docs.dtypes == source_df.dtypes
        row_counts.append(docs.count())
    assert row_counts == [9, 9, 7, 7]
    cleaned = {row.doc_id: row for row in docs.collect()}
    assert "ann.lee" not in cleaned[1].text and cleaned[1].text.endswith(footer)
    assert (cleaned[2].text, cleaned[2].n_chars) == (
        generate_text(2, 80),
        len(generate_text(2, 80)),
    )
    assert {cleaned[2][name] for name in CONFLICTING_COLUMNS} == {"extra"}
    packed_doc_ids = (
        corpus_pipeline.run(spark, corpus_dir).where("piece = 0").select("doc_id")
    )
    assert_same_rows(packed_doc_ids, docs.select("doc_id"))


def test_write_sequences_requires_secret_key(spark, folder, tmp_path):
    with pytest.raises(ValueError, match="secret key"):
        corpus_pipeline.write_sequences(spark, folder, str(tmp_path / "sequences"))
    assert not (tmp_path / "sequences").exists()
