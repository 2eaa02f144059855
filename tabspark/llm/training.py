"""What the small numpy classifiers of this package share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """True for the quarter of all documents that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows, or all if there are fewer, chosen by a hash of their key."""
    total = rows.select(key).count()
    return rows.where(F.pmod(F.xxhash64(F.lit(17), key), F.lit(max(total, 1))) < limit)


class Adam:
    """Gradient steps on named arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self._weights, self._rate, self._steps = weights, rate, 0
        self._mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self._square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self._steps += 1
        scale = self._rate * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for k, g in gradients.items():
            self._mean[k] += 0.1 * (g - self._mean[k])
            self._square[k] += 0.001 * (g * g - self._square[k])
            self._weights[k] -= scale * self._mean[k] / (np.sqrt(self._square[k]) + 1e-8)
