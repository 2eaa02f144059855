"""Labelled intervals closed on the right: ``(e[i-1], e[i]]`` gets ``labels[i]``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fare bins: Cheap <= 50 < Normal <= 100 < Expensive.
FARE_EDGES = (50.0, 100.0)
FARE_LABELS = ("Cheap", "Normal", "Expensive")
# Age bins: Kid <= 7 < Teen <= 16 < Adult <= 60 < Elder.
AGE_EDGES = (7.0, 16.0, 60.0)
AGE_LABELS = ("Kid", "Teen", "Adult", "Elder")


def right_closed_bins(x: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed interval holding ``x``; null for null or NaN.

    ``labels`` has one more entry than ``edges``: the last one is for values
    above the last edge.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels needs one entry more than edges")
    expr = F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(x <= F.lit(float(edge)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def fare_bin(fare: Column) -> Column:
    return right_closed_bins(fare, FARE_EDGES, FARE_LABELS)


def age_bin(age: Column) -> Column:
    return right_closed_bins(age, AGE_EDGES, AGE_LABELS)
