"""Reproducible pseudo-random numbers derived from row keys.

``rand()``, ``randomSplit`` and ``sampleBy`` depend on partitioning, so every
random choice in the library (splits, folds, A/B arms, oversampling) is a salted
MD5 of the row key instead: the same key always gets the same number, on any
cluster and in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32  # h() is a 32-bit unsigned integer


def key_hash(salt: str, key: Column | str) -> Column:
    """First 8 hex digits of ``md5(salt || ':' || key)`` as a non-negative long."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def unit_interval(salt: str, key: Column | str) -> Column:
    """A number in [0, 1) derived from the key hash."""
    return key_hash(salt, key) / F.lit(float(HASH_RANGE))
