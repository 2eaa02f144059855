"""Seeded holdout split and stratified folds that ignore row order and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.functions.hashing import seeded_key
from tabspark.operators.positions import with_group_ranks, with_positions

_BITS = 16  # leading bits of the 60-bit hash that rows are counted by


def holdout_split(df: DataFrame, key: str, seed: int = 123, fraction: float = 0.1, name: str = "in_holdout") -> DataFrame:
    """Mark exactly ceil(fraction * n) rows, chosen by a seeded shuffle of ``key``.

    Counts of hash ranges tell in which one the last marked row lies, so rows are compared with it and not sorted.
    Only where null or repeated keys leave open which rows come first are all rows placed.
    """
    hashed = df.withColumn("_h", seeded_key(F.col(key), seed, "holdout:"))
    part = F.shiftright("_h", 60 - _BITS)
    counts = {r.part: r.n for r in hashed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    size = math.ceil(fraction * sum(counts.values()) - 1e-9)
    if size <= 0:
        return df.withColumn(name, F.lit(False))
    if None not in counts:
        before = 0
        for at in sorted(counts):
            if before + counts[at] >= size:
                break
            before += counts[at]
        ends = hashed.where(part == at).select("_h", F.col(key).alias("_k")).orderBy("_h", "_k").offset(size - before - 1).limit(2).collect()
        if len(set(ends)) == len(ends):
            last, key_of_last = ends[0]
            marked = (F.col("_h") < last) | ((F.col("_h") == last) & (F.col(key) <= F.lit(key_of_last)))
            return hashed.withColumn(name, marked).drop("_h")
    placed = with_positions(hashed, ["_h", key], "_pos")
    return placed.withColumn(name, F.col("_pos") <= size).drop("_h", "_pos")


def stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int = 123, name: str = "fold") -> DataFrame:
    """Fold numbers 0..k-1: within each label value, fold sizes differ by at most one."""
    ranked = with_group_ranks(df.withColumn("_h", seeded_key(F.col(key), seed, f"fold{k}:")), [label], ["_h", key], "_r")
    return ranked.withColumn(name, ((F.col("_r") - 1) % k).cast("int")).drop("_h", "_r")
