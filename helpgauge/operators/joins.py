"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.columns import hash_bucket
from helpgauge.operators.sizing import (
    fits_broadcast,
    is_small,
    slice_rows,
    materialize_unless_small,
)
from helpgauge.sources.folders import materialize

# Salt only this many of the most frequent keys; any other key has a negligible share of the rows.
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 2**14
SAMPLES_PER_SALT = 8
ROWS_PER_SALT = 256


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table that is usually, but not necessarily, small.

    If both inputs are small, Spark picks the join strategy. Otherwise the lookup table is measured
    and broadcast if it fits. If it does not, a shuffle join is used with the skewed keys salted.

    Args:
        facts: The large side. Rows should be distinct, because the salt is a hash of the row.
        lookup: At most a few rows per key, and no more rows than its source data.
        key: The join key columns.
        how: `inner`, `left`, `semi` or `anti`.
    """
    if is_small(facts) and is_small(lookup):
        return facts.join(lookup, list(key), how)
    lookup = materialize_unless_small(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(key), how)
    return _salted_join(facts, lookup, _sample_skewed_keys(facts, key), list(key), how)


def join_counted(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table of any size, salting skewed keys based on precomputed counts.

    Args:
        facts: The large side. Rows should be distinct, because the salt is a hash of the row.
        lookup: One row per key.
        key: The join key columns.
        how: `inner`, `left`, `semi` or `anti`.
        counts: A materialized table with the number of fact rows per key in `n_rows`. Defaults
            to `lookup`.
    """
    skewed_keys = (
        (lookup if counts is None else counts)
        .filter(F.col("n_rows") > ROWS_PER_SALT)
        .select(*key, F.ceil(F.col("n_rows") / ROWS_PER_SALT).alias("_salts"))
        .orderBy(F.desc("_salts"), *key)
        .limit(MAX_SALTED_KEYS)
    )
    return _salted_join(facts, lookup, skewed_keys, list(key), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `key` using null-safe equality, keeping the key columns of `left`."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _sample_skewed_keys(facts: DataFrame, key: Sequence[str]) -> DataFrame:
    fraction = min(SAMPLES_PER_SALT / slice_rows(facts.sparkSession), 1.0)
    return materialize(
        facts.select(*key)
        .sample(fraction, seed=0)
        .groupBy(*key)
        .agg(F.ceil(F.count("*") / SAMPLES_PER_SALT).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    skewed_keys: DataFrame,
    key: list[str],
    how: str,
) -> DataFrame:
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(MAX_SALTS))
    salted_facts = facts.join(F.broadcast(skewed_keys), key, "left").select(
        *facts.columns, hash_bucket(facts.columns, num_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(F.broadcast(skewed_keys), key, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_facts.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")
