"""Deterministic pseudorandom values derived from row keys.

``rand(seed)`` depends on partitioning and can change when a task is retried. A hash of the row's
key is stable in both cases. ``namespace`` salts the hash to keep different uses independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def seeded_hash(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic 64-bit hash. Taking a group's minimum samples one row uniformly."""
    return xxhash64(lit(f"{namespace}/{seed}"), *key_cols)


def uniform(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform sample from [0, 1)."""
    hash_value = seeded_hash(namespace, seed, *key_cols)
    return shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
