"""Simple DuckDB reference queries for the corpus results that can be expressed in SQL."""

_WORDS_CTE = r"""
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""


def _windows_cte(size: int) -> str:
    return f"""
windows AS (
    SELECT row, start, array_to_string(words[start:start + {size - 1}], ' ') AS content
    FROM (SELECT row, words, unnest(range(1, len(words) - {size - 2})) AS start FROM worded))"""


WORDS_OUTSIDE_REPEATED_WINDOWS = f"""
WITH {_WORDS_CTE}, {_windows_cte(35)},
removed AS (
    SELECT DISTINCT row, unnest(range(start, start + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1)),
kept AS (
    SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    ANTI JOIN removed USING (row, place) GROUP BY row)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (row)"""

EXACT_COPY_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW preferred AS (PARTITION BY content ORDER BY size DESC, doc_id NULLS LAST)"""

BASIC_QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE}, {_windows_cte(3)},
repeats AS (
    SELECT row, count(DISTINCT place) AS n_repeated
    FROM (SELECT row, unnest(range(start, start + 3)) AS place
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, content) > 1))
    GROUP BY row),
lines AS (
    SELECT row, count(*) - count(DISTINCT line) AS n_doubled
    FROM (SELECT row, unnest(string_split(body, chr(10))) AS line FROM worded)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(n_doubled, 0) AS n_dup_lines, coalesce(n_repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeats USING (row) LEFT JOIN lines USING (row)"""

# DuckDB has no CRC-32, so the holdout split is read from a ``folds`` table (doc_id, held_out).
# The empty string represents the end-of-sequence token.
UNIGRAM_SCORES = f"""
WITH {_WORDS_CTE},
tokens AS (
    SELECT row, doc_id, coalesce(held_out, false) AS held_out,
           translate(unnest(list_append(words, '')),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM worded LEFT JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY row, doc_id, held_out"""
