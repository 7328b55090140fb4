"""Threshold-based quality rules, compiled into a single projection of built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricing_lake.llm.documents import (
    has_word,
    let,
    text_or_empty,
    unpack_documents,
    document_struct,
    split_on_whitespace,
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that it was for on with as be by at this from are have not
    der die und den das von zu mit ist des sich auf für nicht ein eine dem im
    le la les de et un une du est en que qui dans pour pas sur au par
    el los las y del se por con una su para es al lo como no
    """.split())

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_PATTERN = r"^\s*[-*•‣◦▪]\s"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the text statistic ``count``, or on its ratio to ``per`` if set."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, stats: Column) -> Column:
        """Return whether a text violates the rule. Avoids division, so a 0/0 ratio passes."""
        denominator = stats[self.per] if self.per else F.lit(1)
        violated = F.lit(False)
        if self.at_least is not None:
            violated |= stats[self.count] < denominator * self.at_least
        if self.at_most is not None:
            violated |= stats[self.count] > denominator * self.at_most
        return violated


TOO_SHORT = QualityRule("too_short", "n_words", at_least=50)
REPETITIVE = QualityRule("repetitive", "n_repeat_words", per="n_words", at_most=0.5)

# Thresholds follow the web text filters of Rae et al. (2021), relaxed for compounding languages.
RULES = (
    TOO_SHORT,
    QualityRule("too_long", "n_words", at_most=1_000_000),
    QualityRule("odd_word_length", "word_chars", per="n_words", at_least=2, at_most=14),
    QualityRule("many_symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_letters", "n_non_letters", per="word_chars", at_most=0.3),
    QualityRule("shouting", "n_capitals", per="word_chars", at_most=0.3),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    REPETITIVE,
    QualityRule("repeated_lines", "dup_line_chars", per="line_chars", at_most=0.3),
    QualityRule("bullet_list", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add text statistics, violated rule names in ``broken_rules``, and ``kept`` (no violations).

    Each row is evaluated independently on its full text, without a shuffle, so duplicate rows get
    the same result. All counts are zero for a null or empty text. The less obvious statistics are:

    * ``word_chars``: code points in words.
    * ``n_lines``, ``line_chars``: lines containing a word, and their code points.
    * ``n_dup_lines``, ``dup_line_chars``: the same for lines that duplicate an earlier one.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    stats_df = docs.select(
        document_struct(),
        _compute_text_stats(text_or_empty(), stop_words).alias("counts"),
    )
    stats = F.col("counts")
    rule_results = [F.when(rule.is_broken(stats), rule.name) for rule in rules]
    violations = F.array_compact(F.array(*rule_results).cast("array<string>"))
    return unpack_documents(
        stats_df,
        **{name: stats[name] for name in stats_df.schema["counts"].dataType.names},
        broken_rules=violations,
        kept=F.size(violations) == 0,
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that ``apply_rules`` would mark as ``kept``, unchanged.

    Prefer this to filtering on ``kept``, which makes Spark recompute the statistics for each rule.
    """

    def passes_all_rules(stats: Column) -> Column:
        violation_flags = F.array(
            F.lit(False), *(rule.is_broken(stats) for rule in rules)
        )
        return ~F.array_contains(violation_flags, True)

    return docs.filter(
        let(_compute_text_stats(text_or_empty(), stop_words), passes_all_rules)
    )


def _compute_text_stats(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_chars(texts: Column) -> Column:
        return F.length(F.concat_ws("", texts))

    def build_stats(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]

        def count_matches(pattern: str) -> Column:
            return F.regexp_count(parsed["marked"], F.lit(pattern))

        stats = {
            "n_words": F.size(words),
            "word_chars": count_chars(words),
            "n_symbols": count_matches(SYMBOL_PATTERN),
            "n_non_letters": count_matches(r"[^\p{L}\p{M}\s]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "line_chars": count_chars(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "dup_line_chars": count_chars(lines) - count_chars(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    parsed = F.struct(
        split_on_whitespace(text).alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        # Strip a-z and spaces once so the single-character patterns don't each rescan them.
        F.regexp_replace(text, "[a-z ]+", "").alias("marked"),
    )
    return let(parsed, build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by a repeated n-gram, finding duplicates by sorting in O(n log n).

    Integers sort much faster than strings, so each n-gram is first packed into a long holding its
    hash and start index. Only n-grams that share a hash are then compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    packed_ngrams = F.transform(
        F.slice(words, REPEAT_WINDOW, F.size(words)),
        lambda _, start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(
            start
        ),
    )
    candidates = _find_duplicates(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    positions = F.transform(
        duplicates["start"], lambda i: F.sequence(i, i + REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _find_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. The key must be a prefix of the items' sort order."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key_fn(item).isin(
                *(key_fn(F.get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
