"""Queries that run each corpus operator on a directory's full tables and return compact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    lm_scoring,
    packing,
    pii,
    quality,
    settings,
    simhash,
    substring_dedup,
    toxicity,
)
from pricing_lake.llm.documents import read_documents, text_or_empty

TOXICITY_THRESHOLD = 0.7


def texts_without_repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated spans; return total and removed word counts and a hash of what remains."""
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s\s+|[\t-\r]", " "))
    return substring_dedup.remove_repeated_spans(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate cluster."""
    groups_df = simhash.group_near_duplicates(read_documents(spark, sf_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pseudonymized text with the number and types of PII values replaced."""
    pseudonymized_df = pii.pseudonymize(
        read_documents(spark, sf_dir), settings.pseudonym_key(spark)
    )
    n_replaced = F.size("pii_kinds").cast("long").alias("n_replaced")
    return pseudonymized_df.select("doc_id", "text", n_replaced, "pii_kinds")


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicates, ignoring whitespace."""
    return exact_dedup.group_exact_duplicates(read_documents(spark, sf_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence ID, offset and token ID checksum of every document piece."""
    tokenizer_path = settings.tokenizer_path(settings.PACKING_TOKENIZER)
    pieces = packing.tokenize_and_split(
        read_documents(spark, sf_dir), tokenizer_path, settings.END_ID
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return key statistics and rule results; ``base_failed`` flags short or repetitive texts."""
    base_rules = F.lit([quality.TOO_SHORT.name, quality.REPETITIVE.name])
    return quality.apply_rules(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        "broken_rules",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of IDs from training."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(1, n_folds=3)
    model = toxicity.fit(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def texts_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and report which lines were removed."""
    deduped_df = line_dedup.remove_repeated_lines(read_documents(spark, sf_dir))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return deduped_df.select("doc_id", "text", n_removed, "removed_lines")


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's token count, with hashes of its token IDs and their decoded bytes."""
    ranks_path = settings.tokenizer_path(settings.MULTILINGUAL_RANKS)
    encoded_df = bpe.encode(read_documents(spark, sf_dir), ranks_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        "ids",
    )
    decoded_df = bpe.decode(encoded_df, ranks_path)
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a seventh of IDs from training."""
    return lm_scoring.score_documents(
        read_documents(spark, sf_dir), _in_fold(2, n_folds=7)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the decimal ID's CRC-32 modulo ``n_folds`` is ``fold``; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
