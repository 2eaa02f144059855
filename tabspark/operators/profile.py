"""Profiles of a table: shape, token frequencies, shares, missing values, histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.missing import is_missing


def table_shape(df: DataFrame, key: str) -> DataFrame:
    """Number of columns and of rows with a non-null ``key``."""
    return df.agg(F.lit(len(df.columns)).cast("int").alias("n_columns"), F.count(key).alias("n_rows"))


def token_counts(df: DataFrame, token: Column, name: str) -> DataFrame:
    """Frequency of a derived token; rows where it is null are skipped."""
    return df.select(token.alias(name)).where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def positive_share(df: DataFrame, label: str, positive=1) -> DataFrame:
    """Labelled rows, positive rows, and the positive percentage."""
    return df.agg(
        F.count(label).alias("n_labelled"),
        F.count_if(F.col(label) == positive).alias("n_positive"),
    ).withColumn("positive_pct", F.when(F.col("n_labelled") > 0, 100.0 * F.col("n_positive") / F.col("n_labelled")))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (null, or NaN in floating columns); columns with none are left out."""
    cols = list(columns or df.columns)
    kinds = {f.name: isinstance(f.dataType, (T.DoubleType, T.FloatType)) for f in df.schema.fields}
    wide = df.agg(*[F.count_if(is_missing(F.col(c), kinds[c])).alias(c) for c in cols])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in cols]))
    return wide.select(pairs.alias("p")).select("p.*").where(F.col("n_missing") > 0)


def label_histogram(df: DataFrame, columns: Sequence[str], label: str, bins: int = 10,
                    positive=1, groups=("survived", "other")) -> DataFrame:
    """Equal-width bins of each column, counted separately for positive rows and the rest.

    Bins share the range [min, max] of the column (widened by 0.5 each side
    when constant); each is closed on the left, the last one also on the
    right.  Empty bins appear with n = 0.
    """
    pos_name, other_name = groups
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("p"),
        F.when(F.col(label) == positive, F.lit(pos_name)).otherwise(F.lit(other_name)).alias("grp"),
    ).select("p.column_name", "p.v", "grp").where(F.col("v").isNotNull() & ~F.isnan("v"))
    ranges = (
        long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
        .select(
            "column_name",
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        )
        .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    )
    # One row per column: a proven small side.
    counted = (
        long.join(F.broadcast(ranges), "column_name")
        .select("column_name", "grp",
                F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins)).alias("bin"))
        .groupBy("column_name", "bin", "grp").agg(F.count(F.lit(1)).alias("n"))
    )
    grid = ranges.select(
        "column_name", "lo", "w",
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
    ).select("*", F.explode(F.array(F.lit(pos_name), F.lit(other_name))).alias("grp"))
    return (
        grid.join(counted, ["column_name", "bin", "grp"], "left")
        .select(
            "column_name", "bin", "grp",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        )
    )


def contingency_counts(df: DataFrame, a: str, b: str, max_levels: int = 10000) -> DataFrame:
    """Two-way counts over rows where both are non-null, absent cells as zero.

    The grid of seen levels is built from the level list of ``b`` (collected,
    and checked against ``max_levels``) exploded beside each level of ``a``.
    """
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = rows.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    levels_b = [r[0] for r in cells.select(b).distinct().limit(max_levels + 1).collect()]
    if len(levels_b) > max_levels:
        raise ValueError(f"{b} has more than {max_levels} levels")
    if not levels_b:
        return cells
    b_type = rows.schema[b].dataType
    grid = cells.select(a).distinct().select(
        a, F.explode(F.array(*[F.lit(v).cast(b_type) for v in levels_b])).alias(b))
    return grid.join(cells, [a, b], "left").select(a, b, F.coalesce("n", F.lit(0)).alias("n"))


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null values of each column, as text."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns]))
    return df.select(pairs.alias("p")).select("p.*").where(F.col("level").isNotNull()).distinct()


def preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``key``."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values of each column."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("n_distinct_approx")) for c in columns]))
    return wide.select(pairs.alias("p")).select("p.*")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probabilities=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each column with null and NaN dropped (rank error ~ n/accuracy)."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("p")
    ).select("p.*").where(F.col("v").isNotNull() & ~F.isnan("v"))
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    per = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", qs, accuracy).alias("values"))
    return per.select(
        "column_name",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z"), "n",
    ).select("column_name", F.col("z.q").alias("q"), "n", F.col("z.value").alias("value"))


def group_rates(df: DataFrame, groups: Sequence[str], label: str, positive=1) -> DataFrame:
    """Rows, positive rows and positive rate per group (nulls form their own group)."""
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == positive).alias("n_survived"),
    ).withColumn("survival_rate", F.col("n_survived") / F.col("n"))
