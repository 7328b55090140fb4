"""Tests for document quality rules."""

from pricing_lake.llm import quality
from tests.builders import physical_plan
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

CLEAN_TEXT = generate_text(0, 120)

# Maps each rule name to a text deliberately corrupted to violate that rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "odd_word_length": " ".join(
        word if word == "the" else word * 4 for word in CLEAN_TEXT.split()
    ),
    "many_symbols": CLEAN_TEXT.replace(" ", "# ", 13),
    "few_letters": CLEAN_TEXT.replace("a", "12345"),
    "shouting": CLEAN_TEXT.upper().replace("THE", "the"),
    "few_stop_words": " ".join(f"{word}x" for word in CLEAN_TEXT.split()),
    "repetitive": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": CLEAN_TEXT + f"\n{'long' * 60}" * 4,
    "bullet_list": "\n".join(f"- {generate_text(line, 20)}" for line in range(5)),
    "cut_off_lines": "\n".join(f"{generate_text(line, 20)}..." for line in range(5)),
}


def test_each_rule_flags_its_violation_and_clean_text_passes(spark):
    docs = make_documents_df(
        spark,
        enumerate([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, generate_text(2, 50)]),
    )
    expected = [
        *(([name], False) for name in LOW_QUALITY_TEXTS),
        ([], True),
        ([], True),
    ]
    result = quality.apply_rules(docs).orderBy("doc_id").select("broken_rules", "kept")
    assert list(map(tuple, result.collect())) == expected


def test_counts_match_hand_computed_values(spark):
    docs = make_documents_df(
        spark, [(1, "a b c é#\n \na b c é#\n \nx a a a a <"), (2, None)]
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert_same_rows(
        quality.apply_rules(docs).select(columns), [(14, 16, 3, 3, 1, 12), (0,) * 6]
    )


def test_custom_rules_replace_defaults(spark):
    docs = make_documents_df(spark, [(1, "a b"), (2, "a b c")])
    rules = [quality.QualityRule("wordy", "n_words", at_most=2)]
    assert_same_rows(quality.filter_by_rules(docs, rules), [(1, "a b")])
    assert quality.apply_rules(docs, []).filter("kept").count() == 2


def test_filter_matches_apply_rules_on_edge_cases(spark):
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *enumerate(LOW_QUALITY_TEXTS.values())]
    )
    passing_rows = [row[:2] for row in quality.apply_rules(docs).collect() if row.kept]
    assert len(passing_rows) == 5
    assert_same_rows(quality.filter_by_rules(docs), passing_rows)


def test_plan_splits_text_once_without_python_udf_or_shuffle(spark, data_dir, capsys):
    result = quality.apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plan = physical_plan(result, capsys)
    assert plan.count("array_remove(split(") == 1
    assert "Python" not in plan and "Exchange" not in plan
