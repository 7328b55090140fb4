"""Pipeline that cleans raw documents and packs them into training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the columns of ``docs`` and keep ``n_chars`` up to date.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricing_lake.llm import line_dedup, packing, pii, quality, settings, simhash
from pricing_lake.llm.documents import read_documents, steps
from pricing_lake.session import create_spark_session


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass all quality rules. Null and empty texts count as too short."""
    return quality.filter_by_rules(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines. All rows are kept, even if their text becomes empty."""
    return _restore_schema(
        docs, line_dedup.remove_repeated_lines(_wrap_documents(docs))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster. Duplicate rows and texts with no words also cluster."""
    return simhash.drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII with the session's key. All rows are kept, and null texts stay null."""
    return _restore_schema(
        docs, pii.pseudonymize(_wrap_documents(docs), settings.pseudonym_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position.

    A null or empty text produces only the end token.
    """
    tokenizer_path = settings.tokenizer_path(settings.PACKING_TOKENIZER)
    return packing.pack(
        packing.tokenize_and_split(docs, tokenizer_path, settings.END_ID)
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("pii_pseudonyms", pseudonymize),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing intermediates as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    with steps(docs, "corpus") as workspace:
        for stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        # Packing materializes its own chunks, so its result stays valid after workspace cleanup.
        return packing_stage(spark, docs, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output_path: str) -> None:
    """Write the result of ``run`` as a new Parquet table; an existing one is never overwritten.

    The session must set a secret key, since anyone could reverse pseudonyms made with the demo key.
    """
    if settings.pseudonym_key(spark) in ("", settings.DEMONSTRATION_KEY):
        raise ValueError(f"set {settings.PSEUDONYM_KEY_SETTING} to a secret key")
    run(spark, sf_dir).write.parquet(output_path)


def main() -> None:
    """Run ``write_sequences`` with the paths given on the command line."""
    parser = argparse.ArgumentParser(
        description="Clean documents and pack them into sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the packed pieces")
    args = parser.parse_args()
    write_sequences(create_spark_session(), args.tables, args.target)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row so output columns can't overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


def _restore_schema(docs: DataFrame, transformed_df: DataFrame) -> DataFrame:
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return transformed_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
