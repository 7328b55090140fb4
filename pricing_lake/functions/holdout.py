"""Deterministic fold assignment based on a hash of each row's key.

Unlike ``randomSplit``, it does not depend on partitioning, row order or the other rows, so a
listing stays in the same split across retries, reruns and updates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 105547341
NUM_FOLDS = 4
TRAIN = "train"
VALIDATION = "validation"

# Description of :func:`split` that is logged as a run parameter.
SPLIT_RULE = (
    f"md5 of the key with seed {SPLIT_SEED}; fold 0 of {NUM_FOLDS} is validation"
)


def seeded_hash(key: str = "id", seed: int = SPLIT_SEED) -> Column:
    """Return the hex MD5 of ``<seed>:<key>``, which gives keys a reproducible random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def fold(key: str = "id", seed: int = SPLIT_SEED) -> Column:
    """Return the key's fold, 0 to 3, derived from the eighth hex digit of its hash."""
    return (
        F.conv(F.substring(seeded_hash(key, seed), 8, 1), 16, 10).cast("bigint")
        % NUM_FOLDS
    )


def side(is_validation: Column) -> Column:
    """Return 'validation' where the condition is true, else 'train'."""
    return F.when(is_validation, VALIDATION).otherwise(TRAIN)


def split(key: str = "id", seed: int = SPLIT_SEED) -> Column:
    """Return 'validation' for keys in fold 0 (about a quarter), else 'train'."""
    return side(fold(key, seed) == 0)
