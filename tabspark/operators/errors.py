"""Where a two-class model errs: counts, ratios and rank quality per group of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabspark.operators.positions import with_group_ranks

GROUP = ["group_column", "group_value"]


def group_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` once per group they belong to: ``all``, and their value of each column as text."""
    named = [F.struct(F.lit(c).alias("group_column"), F.col(c).cast("string").alias("group_value")) for c in columns]
    everyone = F.struct(F.lit("all").alias("group_column"), F.lit(None).cast("string").alias("group_value"))
    return rows.withColumn("_group", F.explode(F.array(everyone, *named))).select("*", "_group.*").drop("_group")


def error_report(scored: DataFrame, levels: DataFrame, columns: Sequence[str], label: str, prediction: str, chance: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and AUC of every group that ``levels`` knows.

    ``scored`` holds a 0/1 label, a 0/1 prediction and the chance of class 1 beside ``columns``; ``levels`` holds
    ``columns`` for all rows whose values deserve a line.  Rows of one group and chance are counted together
    before anything is ordered, so a group's ranks take as many rows as the model has different
    answers.  A ratio over 0 is null.
    """
    def count(truth: int, said: int):
        return F.count_if((F.col(label) == truth) & (F.col(prediction) == said))

    per_chance = group_levels(scored.select(*columns, label, prediction, chance), columns).groupBy(*GROUP, chance).agg(
        count(1, 1).alias("tp"), count(0, 1).alias("fp"), count(1, 0).alias("fn"), count(0, 0).alias("tn"))
    lower = Window.partitionBy(*GROUP).orderBy(chance).rowsBetween(Window.unboundedPreceding, -1)
    negatives = F.col("fp") + F.col("tn")
    beaten = (F.col("tp") + F.col("fn")) * (F.coalesce(F.sum(negatives).over(lower), F.lit(0)) + negatives / 2)
    found = per_chance.withColumn("beaten", beaten).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn", "beaten")])
    lines = group_levels(levels.select(*columns), columns).select(*GROUP).distinct().alias("l")
    same = (F.col("l.group_column") == F.col("f.group_column")) & F.col("l.group_value").eqNullSafe(F.col("f.group_value"))
    tp, fp, fn, tn = (F.coalesce(F.col(c), F.lit(0)) for c in ("tp", "fp", "fn", "tn"))
    return lines.join(found.alias("f"), same, "left").select(
        "l.group_column", "l.group_value", (tp + fp + fn + tn).alias("n"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"), F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"), F.try_divide("beaten", (tp + fn) * (fp + tn)).alias("auc"))


def shuffled_once(rows: DataFrame, key: str, columns: Sequence[str], seed_keys: Mapping[str, Column]) -> DataFrame:
    """``rows`` once per column, named in ``shuffled``, with that column's values dealt anew among all rows.

    ``seed_keys`` gives each column the expression that orders its donors; the row at place i takes the value of
    the i-th donor.
    """
    order = F.array(*[F.struct(F.lit(c).alias("shuffled"), seed_keys[c].alias("_donor_key")) for c in columns])
    each = rows.select(key, F.explode(order).alias("_o")).select(key, "_o.*")
    takers = with_group_ranks(each.select(key, "shuffled"), ["shuffled"], [key], "_place")
    donors = with_group_ranks(each, ["shuffled"], ["_donor_key", key], "_place").select("shuffled", "_place", F.col(key).alias("_donor"))
    values = rows.select(F.col(key).alias("_donor"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    dealt = rows.join(takers.join(donors, ["shuffled", "_place"]), key).join(values, "_donor")
    changed = {c: F.when(F.col("shuffled") == c, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns}
    return dealt.withColumns(changed).select(*rows.columns, "shuffled")
