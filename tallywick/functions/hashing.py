"""Deterministic hashes for user bucketing and seeded random sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark's xxhash64 starts from seed 42 and seeds each argument with the running hash. This value
# hashes to 0, so the next argument is hashed with the standard seed 0.
_SEED_RESET_VALUE = -365884300664092260


def hash_bucket(id_col: str, num_buckets: int) -> Column:
    """Return the unsigned XXH64 (seed 0) of an integer's little-endian bytes mod ``num_buckets``.

    This matches other XXH64 implementations, so a user's bucket can be verified outside Spark.
    """
    signed_hash = f"xxhash64({_SEED_RESET_VALUE}L, {id_col})"
    unsigned_mod = f"pmod({signed_hash}, {num_buckets}) + IF({signed_hash} < 0, {2**64 % num_buckets}, 0)"
    return expr(f"int(({unsigned_mod}) % {num_buckets})")


def seeded_random_key(seed: int, *columns: str) -> Column:
    """Return a non-negative pseudo-random number determined by ``seed`` and the column values.

    Unlike ``rand``, it is stable across task retries and changes in input partitioning.
    """
    return expr(f"shiftrightunsigned(xxhash64({seed:d}L, {', '.join(columns)}), 1)")
