"""Corpus word counts, and selection of frequent words for task-local lookups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricing_lake.llm.arrays import iter_chunks
from pricing_lake.llm.documents import text_or_empty

# Maps texts to a flat binary array of their words and the offsets of each text in that array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

MAX_FREQUENT_WORDS = 250_000
MAX_FREQUENT_WORD_BYTES = 48


def count_words(docs: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct ``word`` and its ``count``. Tasks pre-aggregate to avoid hot keys."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                words, _ = split(batch["text"][chunk])
                yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    return (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(count_batches, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the rows of up to ``limit`` of the most frequent short words, by descending count.

    Words with tied counts are all included or all excluded. Every remaining short word makes up
    less than ``1 / limit`` of the corpus, so a shuffle join on the remaining words is not skewed.

    A plain top-k would send ``limit`` rows from every partition to one task. The threshold comes
    from the distinct counts instead, of which a corpus of n words has fewer than sqrt(2 n).
    """
    short_words = vocabulary.filter(F.length("word") <= MAX_FREQUENT_WORD_BYTES)
    histogram = short_words.groupBy("count").agg(F.count("*").alias("n_words"))
    top_counts = histogram.orderBy(F.desc("count")).limit(limit + 1).toArrow()
    excluded = top_counts["count"].to_numpy()[
        np.cumsum(top_counts["n_words"].to_numpy()) > limit
    ]
    selected = short_words.filter(
        F.col("count") > int(excluded.max(initial=0))
    ).toArrow()
    return selected.sort_by([("count", "descending"), ("word", "ascending")])
