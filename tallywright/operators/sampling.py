"""Seeded sampling without replacement, based on key hashes and independent of row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.functions.hashing import HASH_RANGE, md5_digest, draw
from tallywright.operators.windows import Windowed

# Oversample so that the first attempt is very unlikely to return too few rows.
_OVERSAMPLE_FRACTION = 0.2
_OVERSAMPLE_ROWS = 100


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample approximately ``fraction`` of the keys and return all of their rows."""
    return df.where(draw(key, seed) < fraction * HASH_RANGE)


def sample_fixed_size(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, ranked in ``draw_no``.

    ``key`` must be unique. A fractional sample contains exactly the lowest hashes, so only a
    sample just large enough to cover ``size`` has to be shuffled and ranked.
    """
    fraction = (size * (1 + _OVERSAMPLE_FRACTION) + _OVERSAMPLE_ROWS) / max(
        df.count(), 1
    )
    while True:
        candidates = Windowed.over(sample_fraction(df, key, fraction, seed))
        if fraction >= 1 or candidates.frame.count() >= size:
            break
        fraction *= 2
    ranked_df = candidates.with_rank("draw_no", [md5_digest(key, seed), key]).frame
    return ranked_df.where(F.col("draw_no") <= size)
