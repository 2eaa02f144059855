"""Seeded pseudo-random keys that do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key(key: Column, seed: int, salt: str) -> Column:
    """A 60-bit integer from ``md5(salt || seed || ':' || key)``.

    Sorting by it (then by the key) is a seeded shuffle; different salts give
    independent shuffles of the same keys.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
