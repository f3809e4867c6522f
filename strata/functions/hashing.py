"""Deterministic hash buckets that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, seed: int | str = 42, buckets: int = 100) -> Column:
    """(first 8 hex digits of md5('<seed>:<key>') as an integer) mod ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def unit_hash(key: Column, seed: int | str) -> Column:
    """A uniform number in [0, 1) from md5('<seed>:<key>'), the same on every run and layout."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))
