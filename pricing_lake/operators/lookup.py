"""Many-to-one left joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricing_lake.operators.ordering import with_running_max
from pricing_lake.operators.sizes import is_small
from pricing_lake.sources.scratch import materialize

ROWS_PER_SALT = 20_000
MAX_SALTS = 10_000
MAX_SALTED_KEYS = 10_000

# Maximum number of key hashes (8 bytes each) considered safe to broadcast.
MAX_FILTER_KEYS = 1_000_000
# A few megabytes of Parquet can hold millions of rows, so check the row count before broadcasting.
MAX_BROADCAST_ROWS = 200_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left join ``rows`` to a lookup ``table`` with a unique key, adding its non-key columns.

    ``on`` maps the join columns of ``rows`` to the key columns of ``table``. Rows with a null or
    unmatched key are kept, with nulls in the added columns.

    A small table is broadcast. Otherwise, row counts per key are computed once and used to choose
    which keys to salt and, if there are few distinct keys, to prefilter the table.
    """
    if is_small(table) and table.count() <= MAX_BROADCAST_ROWS:
        return _left_join(rows, table, on)
    counts_df = _key_counts(rows, list(on))
    return _salted_join(
        rows, prefilter_lookup_table(table, counts_df, on), on, counts_df, rows_per_salt
    )


def compute_per_distinct_key(
    rows: DataFrame, key: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the distinct keys and join the columns it adds back to ``rows``.

    The join is null-safe. Each key is processed once, regardless of how many rows share it.
    """
    key_struct = F.struct(*key)
    keyed_df = rows.withColumn("_packed", key_struct)
    counts_df = _key_counts(keyed_df, ["_packed"])
    results_df = (
        transform(counts_df.select("_packed.*"))
        .withColumn("_packed", key_struct)
        .drop(*key)
    )
    on = {"_packed": "_packed"}
    return _salted_join(keyed_df, results_df, on, counts_df, ROWS_PER_SALT).drop(
        "_packed"
    )


def prefilter_lookup_table(
    table: DataFrame, rows: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Filter ``table`` to the key hashes in ``rows``, unless there are too many to broadcast.

    A left join cannot broadcast its left side, so even a few rows would shuffle a large table.
    Prefiltering with a semi join avoids that, at the cost of counting the rows.
    """
    if rows.count() > MAX_FILTER_KEYS:
        return table
    left_key_hash, right_key_hash = _key_hashes(rows, on)
    key_hashes_df = F.broadcast(rows.select(left_key_hash.alias("_wanted")))
    return table.join(key_hashes_df, right_key_hash == F.col("_wanted"), "left_semi")


def as_of_lookup(
    rows: DataFrame,
    events_df: DataFrame,
    on: Mapping[str, str],
    at: str,
    event_order: Sequence[str],
    name: str,
) -> DataFrame:
    """As-of join each row to the latest event for its key at or before its timestamp ``at``.

    ``event_order`` lists the event time column followed by tie-breakers. The new struct column
    ``name`` holds those columns for the matched event, or null. Rows and events are unioned and
    sorted rather than joined pairwise, so a key's cost scales with the sum of its row and event
    counts, not their product.
    """
    timeline_df = rows.withColumn("_is_row", F.lit(True)).unionByName(
        events_df.dropna(subset=[*on.values(), event_order[0]]).select(
            *(F.col(event_key).alias(row_key) for row_key, event_key in on.items()),
            F.col(event_order[0]).alias(at),
            F.lit(False).alias("_is_row"),
            F.struct(*event_order).alias(name),
        ),
        allowMissingColumns=True,
    )
    forward_filled_df = with_running_max(timeline_df, name, list(on), [at, "_is_row"])
    return forward_filled_df.filter("_is_row").drop("_is_row")


def _key_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows per key, materialized so chained lookups do not rerun earlier joins per count."""
    return materialize(
        rows.groupBy(*key).agg(F.count("*").alias("_num_rows")), "key-counts"
    )


def _left_join(rows: DataFrame, table: DataFrame, on: Mapping[str, str]) -> DataFrame:
    key_aliases = {name: f"_key_{name}" for name in on.values()}
    join_conditions = [
        F.col(name) == F.col(key_aliases[key]) for name, key in on.items()
    ]
    return rows.join(
        table.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    counts_df: DataFrame,
    rows_per_salt: int,
) -> DataFrame:
    """Left join, salting keys (including null) that have more than ``rows_per_salt`` rows.

    A hot key's lookup row is replicated once per salt. The hot key list holds only a hash and a
    salt count for each of the top ``MAX_SALTED_KEYS`` keys, so it is safe to broadcast. All other
    keys join unsalted.
    """
    left_key_hash, right_key_hash = _key_hashes(rows, on)
    num_salts = F.least(F.ceil(F.col("_num_rows") / rows_per_salt), F.lit(MAX_SALTS))
    hot_keys_df = F.broadcast(
        counts_df.filter(F.col("_num_rows") > rows_per_salt)
        .select(left_key_hash.alias("_hot_key"), num_salts.alias("_salts"))
        # Deduplicate by hash, since keys that differ only in the position of nulls collide.
        .groupBy("_hot_key")
        .agg(F.max("_salts").alias("_salts"))
        .orderBy(F.desc("_salts"), "_hot_key")
        .limit(MAX_SALTED_KEYS)
    )
    salted_df = (
        rows.join(hot_keys_df, left_key_hash == F.col("_hot_key"), "left")
        .withColumn("_salt", F.coalesce(F.pmod(_row_hash(rows), "_salts"), F.lit(0)))
        .drop("_hot_key", "_salts")
    )
    replicated_df = (
        table.join(hot_keys_df, right_key_hash == F.col("_hot_key"), "left")
        .withColumn("_salt", F.expr("explode(sequence(0, nvl(_salts, 1) - 1))"))
        .drop("_hot_key", "_salts")
    )
    # Use a sort-merge join: column pruning can make Spark underestimate the table and broadcast it.
    return _left_join(
        salted_df, replicated_df.hint("merge"), {**on, "_salt": "_salt"}
    ).drop("_salt")


def _key_hashes(rows: DataFrame, on: Mapping[str, str]) -> tuple[Column, Column]:
    """Return the left and right join key hashes, aligning types so equal keys hash equally."""
    right_key_cols = [
        F.col(key).try_cast(rows.schema[name].dataType) for name, key in on.items()
    ]
    return F.xxhash64(*on), F.xxhash64(*right_key_cols)


def _row_hash(rows: DataFrame) -> Column:
    """Hash each row with its partition ID, so even exact duplicates can get different salts.

    Unlike a random number, the hash is stable across task retries.
    """
    hashable_cols = [
        f"`{name}`" for name, data_type in rows.dtypes if "map<" not in data_type
    ]
    return F.expr(f"hash(spark_partition_id(), {', '.join(hashable_cols)})")
