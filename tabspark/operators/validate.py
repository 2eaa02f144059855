"""Rule checks that split a table into passing rows and quarantined rows with reasons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Array of the names of the rules whose failure condition holds, in name order."""
    names = sorted(rules)
    flags = F.array(*[F.when(F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in names])
    return F.filter(flags, lambda x: x.isNotNull())


def split_by_rules(df: DataFrame, rules: Mapping[str, Column], reasons: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, rows breaking some rule with ``reasons``)."""
    marked = df.withColumn(reasons, broken_rules(rules))
    clean = marked.where(F.size(reasons) == 0).drop(reasons)
    failed = marked.where(F.size(reasons) > 0)
    return clean, failed


def passenger_rules() -> dict[str, Column]:
    """Failure conditions of the study's value rules, named by reason."""
    c = F.col
    return {
        "label": c("survived").isNull() | ~c("survived").isin(0, 1),
        "pclass": c("pclass").isNull() | ~c("pclass").isin(1, 2, 3),
        "sex": ~F.coalesce(c("sex").isin("male", "female"), F.lit(False)),
        "age": F.isnan("age") | (c("age") < 0),
        "fare": F.isnan("fare") | (c("fare") < 0),
        "embarked": c("embarked").isNotNull() & ~c("embarked").isin("S", "C", "Q"),
        "name": c("name").isNull(),
    }
