"""Deterministic key hashing for sampling. Uses MD5 so that other tools can reproduce results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def md5_digest(key: str, seed: int | None = None) -> Column:
    """Return the hex MD5 digest of the key, or of ``seed:key`` when a seed is given."""
    text = F.col(key).cast("string")
    return F.md5(text if seed is None else F.concat(F.lit(f"{seed}:"), text))


def draw(key: str, seed: int | None = None) -> Column:
    """Hash a key to an integer in ``[0, HASH_RANGE)`` using the digest's first eight hex digits."""
    return F.conv(F.substring(md5_digest(key, seed), 1, 8), 16, 10).cast("bigint")


def assign_fold(key: str, num_folds: int) -> Column:
    """Return the zero-based cross-validation fold for a key."""
    return (draw(key) % num_folds).cast("int")
