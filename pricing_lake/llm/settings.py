"""Pseudonymization key and tokenizer settings for the built-in queries and corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Spark redacts settings with "secret" in their name wherever it lists its configuration.
PSEUDONYM_KEY_SETTING = "spark.pricing_lake.pseudonym.secret"
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2

# For demos only: this key is public, so anyone can reverse pseudonyms generated with it.
DEMONSTRATION_KEY = "demonstration"


def pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to the public demo key."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, DEMONSTRATION_KEY)


def tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by ``TOKENIZER_DIR``."""
    tokenizer_dir = os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not tokenizer_dir:
        raise RuntimeError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)
