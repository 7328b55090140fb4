"""Document scoring with a recurrent language model trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricing_lake.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    lookup_indices,
    iter_chunks,
    split_words,
    sum_segments,
)
from pricing_lake.llm.documents import num_partitions_for, steps, text_or_empty
from pricing_lake.llm.gru import (
    END_TOKEN,
    TOKEN_TYPE,
    ModelShape,
    log_probabilities,
    train,
)
from pricing_lake.llm.vocabulary import MAX_FREQUENT_WORDS, count_words, frequent_words
from pricing_lake.sources.scratch import materialize

DEFAULT_MODEL_SHAPE = ModelShape()

# Training runs for one epoch, split into one phase per learning rate.
LEARNING_RATES = (0.01, 0.01, 0.005, 0.002)
TOKENS_PER_TASK = 2_000_000

# All words outside the model's shortlist map to this token; shortlist ids start after it.
_RARE_TOKEN = 1
_N_SPECIAL_TOKENS = 2

_ENCODED_SCHEMA = """
    doc_id long, held_out boolean, tokens binary, n_tokens long, n_rare long, n_known long,
    listed_weight double, rare_weight double, infrequent array<binary>
"""


def score_documents(
    docs: DataFrame,
    held_out: Column,
    shape: ModelShape = DEFAULT_MODEL_SHAPE,
    n_frequent: int = MAX_FREQUENT_WORDS,
    tokens_per_task: int = TOKENS_PER_TASK,
) -> DataFrame:
    """Train on the rows not ``held_out`` and return log10 probabilities for every input row.

    Text is tokenised into ASCII-lowercased words followed by an end token; null or empty text has
    only the end token. A null ``held_out`` is treated as false. The columns after ``doc_id`` and
    ``held_out`` are:

    * ``n_tokens``; ``n_known``, those seen in training; and ``train_tokens``, the training total.
    * ``base_score``: the add-one smoothed unigram score, with one pseudocount for all unseen words.
    * ``score``: the GRU score, with the hidden state carried through the whole document. The model
      predicts the most frequent words directly and maps all others to one token, whose probability
      is split among them in proportion to their add-one smoothed counts.

    Duplicate rows all contribute to the word counts, but texts are deduplicated for GRU training.
    If there are no training rows, the untrained model is used for scoring.
    """
    if not _N_SPECIAL_TOKENS < shape.n_tokens <= np.iinfo(TOKEN_TYPE).max:
        raise ValueError(f"a model cannot have {shape.n_tokens} tokens")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    with steps(docs, "language-model") as workspace:
        vocabulary = workspace.store(
            count_words(rows.filter("NOT held_out"), _split_lowercase_words)
        )
        n_end_tokens = rows.filter("NOT held_out").count()
        n_distinct, n_words = vocabulary.selectExpr(
            "count(*)", "nvl(sum(count), 0)"
        ).first()
        frequent = frequent_words(vocabulary, n_frequent)
        shortlist_counts = frequent["count"].to_numpy()[
            : shape.n_tokens - _N_SPECIAL_TOKENS
        ]
        n_rare_words = n_words - int(shortlist_counts.sum())
        counts = np.zeros(shape.n_tokens)
        counts[[END_TOKEN, _RARE_TOKEN]] = n_end_tokens, n_rare_words
        counts[_N_SPECIAL_TOKENS:][: len(shortlist_counts)] = shortlist_counts

        encoded = workspace.store(
            _encode_documents(rows, frequent, len(shortlist_counts)).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        texts = workspace.store(
            encoded.filter("NOT held_out").select("tokens").distinct()
        )
        n_tasks = num_partitions_for(
            n_words + n_end_tokens, tokens_per_task * len(LEARNING_RATES)
        )
        parameters = _train_distributed(texts, shape, shape.initial(counts), n_tasks)

        # A token's weight is log10(count + 1); these are the log10 totals of the smoothed counts.
        log_total = math.log10(
            n_words + n_end_tokens + n_distinct + min(n_end_tokens, 1) + 1
        )
        log_rare_total = math.log10(
            n_rare_words + n_distinct - len(shortlist_counts) + 1
        )
        rare_weight = F.col("rare_weight") + F.coalesce("infrequent_weight", F.lit(0.0))
        weight = F.col("listed_weight") + rare_weight + math.log10(n_end_tokens + 1)
        base_score = weight - F.col("n_tokens") * log_total
        score = F.col("network") + rare_weight - F.col("n_rare") * log_rare_total
        n_known = (
            F.col("n_known")
            + F.coalesce("n_infrequent", F.lit(0))
            + min(n_end_tokens, 1)
        )
        scores = encoded.withColumn("network", _gru_score(shape, parameters))
        return materialize(
            scores.join(
                _aggregate_infrequent_words(encoded, vocabulary), "row", "left"
            ).select(
                "doc_id",
                "held_out",
                "n_tokens",
                n_known.alias("n_known"),
                F.lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
                score.alias("score"),
            ),
            "language-model-scores",
        )


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    return words.cast(pa.binary()), offsets


def _encode_documents(
    rows: DataFrame, frequent: pa.Table, shortlist_size: int
) -> DataFrame:
    """Encode each text as token ids, with frequent-word totals and the words left to look up."""
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(frequent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_words = broadcast_vocab.value["word"]
        weights = np.log10(np.append(broadcast_vocab.value["count"], 0) + 1)
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                words, offsets = _split_lowercase_words(batch["text"][chunk])
                indices = lookup_indices(vocab_words, words, missing=len(vocab_words))
                is_rare = indices >= shortlist_size
                is_infrequent = indices == len(vocab_words)
                token_ids = np.where(
                    is_rare, _RARE_TOKEN, indices + _N_SPECIAL_TOKENS
                ).astype(TOKEN_TYPE)
                lengths = np.diff(offsets).astype(np.int64)
                infrequent_offsets = sizes_to_offsets(is_infrequent)[offsets]
                byte_offsets = sizes_to_offsets(lengths + 1) * TOKEN_TYPE.itemsize
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "held_out": batch["held_out"][chunk],
                        "tokens": from_byte_buffer(
                            np.insert(token_ids, offsets[1:], END_TOKEN), byte_offsets
                        ),
                        "n_tokens": lengths + 1,
                        "n_rare": np.diff(sizes_to_offsets(is_rare)[offsets]).astype(
                            np.int64
                        ),
                        "n_known": lengths - np.diff(infrequent_offsets),
                        "listed_weight": sum_segments(
                            weights[indices] * ~is_rare, offsets
                        ),
                        "rare_weight": sum_segments(
                            weights[indices] * is_rare, offsets
                        ),
                        "infrequent": pa.ListArray.from_arrays(
                            infrequent_offsets, words.filter(is_infrequent)
                        ),
                    }
                )

    return rows.mapInArrow(encode, _ENCODED_SCHEMA)


def _aggregate_infrequent_words(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each row's count and total weight of in-vocabulary words that were not broadcast."""
    return (
        encoded.select("row", F.explode("infrequent").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_infrequent"),
            F.sum(F.log10(F.col("count") + 1)).alias("infrequent_weight"),
        )
    )


def _train_distributed(
    texts: DataFrame, shape: ModelShape, parameters: np.ndarray, n_tasks: int
) -> np.ndarray:
    """Train for one epoch on independent tasks, averaging their parameters after each phase."""
    texts = texts.withColumns(
        {
            "phase": F.pmod(F.hash("tokens"), F.lit(len(LEARNING_RATES))),
            "draw": F.xxhash64("tokens"),
            "task": F.pmod(F.xxhash64("tokens"), F.lit(n_tasks)).cast("int"),
        }
    )
    for phase, learning_rate in enumerate(LEARNING_RATES):
        shards = texts.filter(F.col("phase") == phase).repartitionById(n_tasks, "task")
        parameters = _train_and_average(shards, shape, parameters, learning_rate)
    return parameters


def _train_and_average(
    shards: DataFrame,
    shape: ModelShape,
    initial_parameters: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        data, _ = to_byte_buffer(shard.sort_by("draw")["tokens"].combine_chunks())
        values = train(shape, initial_parameters, data.view(TOKEN_TYPE), learning_rate)
        indices = np.arange(len(values), dtype=np.int32)
        weights = np.full(len(values), len(data))
        return pa.table({"place": indices, "value": values, "weight": weights})

    weighted_mean = F.sum(F.col("value").cast("double") * F.col("weight")) / F.sum(
        "weight"
    )
    means = (
        shards.groupBy("task")
        .applyInArrow(train_shard, "place int, value float, weight long")
        .groupBy("place")
        .agg(weighted_mean.cast("float").alias("value"))
        .toArrow()
    )
    return (
        means.sort_by("place")["value"].to_numpy() if len(means) else initial_parameters
    )


def _gru_score(shape: ModelShape, parameters: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def log10_probability(texts: pa.Array) -> pa.Array:
        sums = []
        # Larger chunks batch more documents, so the longest one is less of a bottleneck.
        for chunk in iter_chunks(texts, 4 * CHUNK_BYTES):
            data, offsets = to_byte_buffer(texts[chunk])
            tokens = data.view(TOKEN_TYPE)
            offsets = offsets // TOKEN_TYPE.itemsize
            sums.append(
                sum_segments(
                    log_probabilities(shape, parameters, tokens, offsets), offsets
                )
            )
        return pa.array(np.concatenate(sums) / math.log(10))

    return log10_probability("tokens")
