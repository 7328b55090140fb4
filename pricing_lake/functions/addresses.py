"""Model URIs: ``models:/NAME/VERSION``, ``models:/NAME/STAGE`` and ``runs:/RUN_ID/model``."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the two URI schemes and for version numbers. Whitespace is not trimmed.
_REGISTRY_URI_PATTERN = r"\Amodels:/([^/]+)/([^/]+)\z"
_RUN_URI_PATTERN = r"\Aruns:/([^/]+)/model\z"
_VERSION_PATTERN = r"\A[0-9]+\z"


def run_model_uri(run_id: Column) -> Column:
    """Return the URI of the model saved by a run."""
    return F.concat(F.lit("runs:/"), run_id, F.lit("/model"))


def normalize_stage(stage: Column) -> Column:
    """Lowercase a stage name. Stage names are ASCII, so Unicode case mapping is not needed."""
    return F.translate(stage, string.ascii_uppercase, string.ascii_lowercase)


def version_key(name: Column, version: Column) -> Column:
    """Return the lookup key for a model version URI."""
    return F.concat(F.lit("version/"), name, F.lit("/"), version.cast("string"))


def stage_key(name: Column, stage: Column) -> Column:
    """Return the lookup key for a model stage URI."""
    return F.concat(F.lit("stage/"), name, F.lit("/"), normalize_stage(stage))


def run_key(run_id: Column) -> Column:
    """Return the lookup key for a run URI."""
    return F.concat(F.lit("run/"), run_id)


def model_uri_key(uri: Column) -> Column:
    """Normalize a model URI to its canonical lookup key, or null if the URI is malformed.

    Versions stay strings, with leading zeros stripped, so an oversized number simply fails to
    match instead of overflowing.
    """
    name = F.regexp_extract(uri, _REGISTRY_URI_PATTERN, 1)
    selector = F.regexp_extract(uri, _REGISTRY_URI_PATTERN, 2)
    version = F.regexp_replace(selector, r"\A0+(?=.)", "")
    return (
        F.when(
            uri.rlike(_RUN_URI_PATTERN),
            run_key(F.regexp_extract(uri, _RUN_URI_PATTERN, 1)),
        )
        .when(selector.rlike(_VERSION_PATTERN), version_key(name, version))
        .when(uri.rlike(_REGISTRY_URI_PATTERN), stage_key(name, selector))
    )
