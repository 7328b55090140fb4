"""Toxicity scoring by the likelihood ratio of a toxic and a non-toxic Kneser-Ney model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricing_lake.llm.arrays import (
    lookup_indices,
    iter_chunks,
    find_run_offsets,
    split_words,
    sum_segments,
)
from pricing_lake.llm.documents import (
    let,
    steps,
    text_or_empty,
    unpack_documents,
    document_struct,
    split_on_whitespace,
)

MAX_EXAMPLES = 200_000
MAX_TERMS = 1500
STEM_CHARS = 5
DISCOUNT = 0.75

# A term must be this many times as frequent in toxic examples, with a likelihood-ratio (G-test)
# statistic that is significant at p = 0.01.
MIN_LIFT = 10
MIN_TEST_STATISTIC = 6.63

# Extra rows to sample so that even a sample of size one is not undersized by chance.
_OVERSAMPLE_MARGIN = 100

# Symbol zero represents all out-of-vocabulary (OOV) words; terms are numbered from one.
_OOV_SYMBOL = 0
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—"


@dataclass(frozen=True)
class ToxicityModel:
    """A term vocabulary, per-bigram log-likelihood ratios and Platt scaling parameters."""

    terms: pa.Array
    log_ratios: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def log_ratio(self, text: Column) -> Column:
        """Return the toxic minus the non-toxic log likelihood, averaged per word.

        A text with no words is treated as a single OOV word.
        """
        terms, log_ratios = self.terms, self.log_ratios

        @F.arrow_udf("double")
        def mean_log_ratio_udf(texts: pa.Array) -> pa.Array:
            means = []
            for chunk in iter_chunks(texts):
                bigrams, bounds = _extract_bigrams(texts[chunk], terms)
                sums = sum_segments(log_ratios.take(bigrams), bounds)
                sizes = np.diff(bounds)
                means.append(
                    np.where(
                        sizes,
                        sums / sizes.clip(1),
                        log_ratios[_OOV_SYMBOL, _OOV_SYMBOL],
                    )
                )
            return pa.array(np.concatenate(means))

        return mean_log_ratio_udf(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``log_ratio`` and a ``score`` from 0 to 1, based only on each document's full text.

        The score is the probability of being toxic, assuming equal class priors. Null and empty
        texts score the same as a text with only OOV words.
        """
        scored = docs.select(
            document_struct(), self.log_ratio(text_or_empty()).alias("log_ratio")
        )
        log_odds = self.slope * F.col("log_ratio") + self.intercept
        return unpack_documents(
            scored, log_ratio=F.col("log_ratio"), score=1 / (1 + F.exp(-log_odds))
        )


def fit(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as ``toxic`` 1 or 0.

    At most ``max_examples`` labels are used, sampled by a hash of their id. Null labels and ids
    are ignored, and an id with both labels is toxic. Exact duplicates and most near-duplicates
    count once, so that repeating a text does not make its vocabulary look toxic. If either class
    has no examples, every text scores 0.5.

    Both class models are bigram models over the words and stems indicative of toxic examples.
    A word maps to its stem if that stem is a selected term, which covers unseen inflections. All
    other words share the OOV symbol, as their estimates would only add noise.
    """
    with steps(docs, "toxicity") as workspace:
        examples = workspace.store(_build_training_examples(docs, labels, max_examples))
        n_examples, n_toxic = examples.selectExpr("count(*)", "count_if(toxic)").first()
        if n_toxic in (0, n_examples):
            return ToxicityModel(pa.array([], pa.string()), np.zeros((1, 1)))
        terms = _select_discriminative_terms(examples, n_examples, n_toxic)
        nontoxic_log_probs, toxic_log_probs = np.log(
            kneser_ney(_count_bigrams(examples, terms))
        )
        model = ToxicityModel(
            terms, (toxic_log_probs - nontoxic_log_probs).astype(np.float32)
        )
        ratios = examples.select(model.log_ratio(F.col("text")), "toxic").toArrow()
    slope, intercept = _fit_platt_scaling(
        *(column.to_numpy() for column in ratios.columns)
    )
    return replace(model, slope=slope, intercept=intercept)


def kneser_ney(counts: np.ndarray, discount: float = DISCOUNT) -> np.ndarray:
    """Convert bigram counts to interpolated probabilities, both indexed (class, context, symbol).

    The OOV symbol is not modelled as a context: it backs off to the class's lower-order
    distribution, which counts every occurrence after OOV and each other context once. The mass
    discounted from the lower order goes to a distribution shared by the classes, based on the
    number of contexts a symbol has in any class. An expression that is rare in both classes
    therefore gets similar probabilities in both, and no probability is zero.
    """

    def interpolate(counts: np.ndarray, backoff: np.ndarray) -> np.ndarray:
        discounted = (counts - discount).clip(0) / counts.sum(2, keepdims=True).clip(1)
        return discounted + (1 - discounted.sum(2, keepdims=True)) * backoff

    shared_counts = counts.any(0).sum(0) + 1
    after_oov, after_terms = np.split(counts, [1], axis=1)
    continuations = after_oov + (after_terms > 0).sum(1, keepdims=True)
    lower_order = interpolate(continuations, shared_counts / shared_counts.sum())
    return np.hstack([lower_order, interpolate(after_terms, lower_order)])


def sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Return one ``toxic`` flag for each of the ``max_examples`` labelled ids that hash lowest.

    A plain top-k would send that many rows from every partition to one task. Since hashes are
    uniform, ids are first filtered by a threshold that keeps about twice the sample size.
    """
    deduplicated = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * max_examples + _OVERSAMPLE_MARGIN) / max(deduplicated.count(), 1)
    return (
        deduplicated.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(max_examples)
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    def compute_minhash(words: Column) -> Column:
        def hash_trigram(word: Column, index: Column) -> Column:
            return F.xxhash64(word, F.get(words, index + 1), F.get(words, index + 2))

        return F.array_min(F.transform(words, hash_trigram))

    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sample_labels(labels, max_examples)), "doc_id")
        .groupBy(
            "toxic",
            let(split_on_whitespace(F.col("text")), compute_minhash).alias("family"),
        )
        .agg(F.min("text").alias("text"))
        .select("toxic", "text")
    )


def _extract_terms(
    texts: pa.Array,
) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode texts.

    Return the normalized form and stem of each distinct word, each word's dictionary index, and
    the word offsets of each text.
    """
    words, bounds = split_words(texts)
    encoded = words.dictionary_encode()
    normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, STEM_CHARS), "-", ""
    )
    return normalized, stems, encoded.indices.to_numpy(), bounds


def _extract_bigrams(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat (previous symbol, symbol) index per word, and the word offsets of each text."""
    normalized, stems, indices, bounds = _extract_terms(texts)
    word_ids = lookup_indices(terms, normalized)
    stem_ids = lookup_indices(terms, stems)
    symbols = (np.where(stem_ids >= 0, stem_ids, word_ids) + 1)[indices]
    contexts = np.append(_OOV_SYMBOL, symbols)
    contexts[bounds] = _OOV_SYMBOL
    return contexts[:-1] * (len(terms) + 1) + symbols, bounds


def _select_discriminative_terms(
    examples: DataFrame, n_examples: int, n_toxic: int
) -> pa.Array:
    """Select the words and stems most significantly overrepresented in toxic examples."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                *forms, indices, bounds = _extract_terms(batch["text"][chunk])
                doc_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)
                for encoded in map(pc.dictionary_encode, forms):
                    n_terms = len(encoded.dictionary)
                    pairs = np.sort(
                        doc_indices * n_terms + encoded.indices.to_numpy()[indices]
                    )
                    pair_docs, term_ids = np.divmod(
                        pairs[find_run_offsets(pairs)[:-1]], n_terms
                    )
                    toxic_term_ids = term_ids[is_toxic[pair_docs]]
                    counts = [
                        np.bincount(ids, minlength=n_terms)
                        for ids in (term_ids, toxic_term_ids)
                    ]
                    yield pa.record_batch(
                        [encoded.dictionary, *counts], ["term", "n", "n_toxic"]
                    )

    n = F.col("n")
    toxic_count = F.col("n_toxic")
    toxic_rate = n_toxic / n_examples
    observed_and_expected = [
        (toxic_count, n * toxic_rate),
        (n - toxic_count, n * (1 - toxic_rate)),
        (n_toxic - toxic_count, (n_examples - n) * toxic_rate),
        (n_examples - n_toxic - n + toxic_count, (n_examples - n) * (1 - toxic_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in observed_and_expected
    )
    return (
        examples.mapInArrow(count_doc_frequencies, "term string, n long, n_toxic long")
        .groupBy("term")
        .agg(F.sum(n).alias("n"), F.sum(toxic_count).alias("n_toxic"))
        .filter(
            toxic_count / n_toxic
            > MIN_LIFT * (n - toxic_count) / (n_examples - n_toxic)
        )
        .filter(g_statistic >= MIN_TEST_STATISTIC)
        .orderBy(g_statistic.desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()["term"]
        .combine_chunks()
    )


def _count_bigrams(examples: DataFrame, terms: pa.Array) -> np.ndarray:
    """Count bigrams by class, context and symbol, in at most ``2 * (MAX_TERMS + 1) ** 2`` cells."""
    counts = np.zeros((2, len(terms) + 1, len(terms) + 1))
    cells_per_class = counts[0].size

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                bigrams, bounds = _extract_bigrams(batch["text"][chunk], terms)
                classes = batch["toxic"][chunk].to_numpy(zero_copy_only=False)
                cells = pa.array(
                    np.repeat(classes, np.diff(bounds)) * cells_per_class + bigrams
                )
                yield pa.record_batch(cells.value_counts().flatten(), ["cell", "n"])

    totals = (
        examples.mapInArrow(count_batches, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
    )
    counts.put(*(column.to_numpy() for column in totals.toArrow().columns))
    return counts


def _fit_platt_scaling(ratios: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of Platt (1999) scaling, with balanced class weights."""
    n_toxic = is_toxic.sum()
    n_nontoxic = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_nontoxic + 2))
    weights = np.where(is_toxic, 1 / n_toxic, 1 / n_nontoxic)
    features = np.column_stack([ratios, np.ones(len(ratios))])

    def loss(params: np.ndarray) -> float:
        log_odds = features @ params
        return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    params = np.zeros(2)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(0.5 * features @ params)
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        step = np.linalg.lstsq(hessian, features.T @ (weights * (probs - targets)))[0]
        params = min(
            (params - step_size * step for step_size in (0, 1, 0.25, 0.05)), key=loss
        )
    return float(params[0]), float(params[1])
