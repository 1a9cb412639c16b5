"""Column expressions for statistically sized, repeatable audit samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# z-score for 95% confidence.
Z_95 = 1.96


def cochran_n0(confidence_z: float = Z_95, margin: float = 0.08, p: float = 0.5) -> float:
    """Sample size for an infinite population (Cochran, 1977)."""
    return confidence_z**2 * p * (1 - p) / margin**2


def sample_size(row_count: Column, confidence_z: float = Z_95, margin: float = 0.08) -> Column:
    """Cochran's sample size with the finite-population correction, rounded to
    the nearest integer (halves up); 0 for an empty table."""
    n0 = cochran_n0(confidence_z, margin)
    n = F.lit(n0) / (F.lit(1.0) + (F.lit(n0) - F.lit(1.0)) / row_count.cast("double"))
    return F.when(row_count > 0, F.round(n, 0).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def key_hash32(key: Column, seed: int = 1) -> Column:
    """An unsigned 32-bit hash of ``seed:key``: the first eight hex digits of
    its MD5. Depends only on the key, never on partitioning or order."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_sample_predicate(key: Column, fraction: float, seed: int = 1) -> Column:
    """True for rows whose key hash falls below ``fraction * 2**32``."""
    return key_hash32(key, seed) < F.lit(float(fraction) * 4294967296.0)
