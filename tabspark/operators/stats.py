"""Statistical tests as grouped aggregations.

Every test reads its input once: column pairs are exploded beside each row and
one grouped aggregate (combined map-side) builds all contingency cells or
group moments, so the shuffle carries cells, never rows.  P-values are
computed in the JVM on the aggregated rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabspark.functions.distributions import chi2_upper, f_upper, normal_quantile, normal_upper
from tabspark.functions.missing import nan_to_null
from tabspark.operators.positions import with_positions


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


# ---------------------------------------------------------------- chi-square

def chi_square_cells(cells: DataFrame, keys: Sequence[str], a: str = "a", b: str = "b", n: str = "n",
                     yates: bool = True) -> DataFrame:
    """Pearson's chi-square per table from its non-empty cells.

    ``cells`` has one row per table key, level ``a``, level ``b`` and count
    ``n``.  Yates' continuity correction applies to 2x2 tables when ``yates``
    is set.  Returns per key: n, levels (rows), col_levels, chi2, dof,
    p_value, v_squared (chi2 / (n (min(r, c) - 1))) and cramers_v.
    """
    keys = list(keys)
    # Margins come from windows over the (small) cell table, so the input is aggregated once.
    by_key, by_a, by_b = (Window.partitionBy(*keys), Window.partitionBy(*keys, a), Window.partitionBy(*keys, b))
    first_a = (F.row_number().over(by_a.orderBy(b)) == 1).cast("int")
    first_b = (F.row_number().over(by_b.orderBy(a)) == 1).cast("int")
    joined = (cells.select(*keys, a, b, n, F.sum(n).over(by_a).alias("_r"), F.sum(n).over(by_b).alias("_c"),
                           F.sum(n).over(by_key).alias("_n"), first_a.alias("_fa"), first_b.alias("_fb"))
              .withColumn("_ra", F.sum("_fa").over(by_key)).withColumn("_cb", F.sum("_fb").over(by_key)))
    o, r, c, t = _d(n), _d("_r"), _d("_c"), _d("_n")
    per = joined.groupBy(*keys).agg(
        F.first("_n").alias("n"), F.first("_ra").cast("int").alias("levels"), F.first("_cb").cast("int").alias("col_levels"),
        F.sum(o * o / (r * c)).alias("_s"),
        F.max(F.abs(o * t - r * c)).alias("_det"),
        F.max(r * (t - r) * c * (t - c)).alias("_margins"),
    )
    tn = _d("n")
    two_by_two = (F.col("levels") == 2) & (F.col("col_levels") == 2)
    pearson = tn * (F.col("_s") - 1.0)
    corrected = tn * F.pow(F.greatest(F.col("_det") - tn / 2.0, F.lit(0.0)), 2) / F.col("_margins")
    defined = (F.col("levels") > 1) & (F.col("col_levels") > 1)
    chi2 = F.when(defined, F.when(two_by_two, corrected).otherwise(F.greatest(pearson, F.lit(0.0))) if yates else F.greatest(pearson, F.lit(0.0)))
    k = F.least("levels", "col_levels")
    out = per.select(
        *keys, "n", "levels", "col_levels", chi2.alias("chi2"),
        F.when(defined, (F.col("levels") - 1) * (F.col("col_levels") - 1)).cast("int").alias("dof"),
    )
    out = out.withColumn("p_value", chi2_upper(F.col("chi2"), F.col("dof")))
    out = out.withColumn("v_squared", F.when(k > 1, F.col("chi2") / (tn * (k - 1))))
    return out.withColumn("cramers_v", F.sqrt("v_squared"))


def association_with_target(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Chi-square and Cramer's V of each feature against ``target``.

    Rows with a null on either side drop out per feature; levels compare as
    exact text of the typed value.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("a")) for f in features]))
    long = df.select(pairs.alias("p"), F.col(target).cast("string").alias("b")).select("p.*", "b")
    cells = long.where(F.col("a").isNotNull() & F.col("b").isNotNull()).groupBy("feature", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    found = chi_square_cells(cells, ["feature"]).select(
        "feature", "n", "levels", "chi2", "dof", "p_value", "v_squared", "cramers_v")
    return _every(df, ["feature"], [(f,) for f in features], found, ["n", "levels"])


def _every(df: DataFrame, keys: list[str], wanted: list[tuple], found: DataFrame, counts: list[str]) -> DataFrame:
    """One row per wanted key: a column or pair without usable rows has zero counts and null statistics."""
    table = df.sparkSession.createDataFrame(wanted, ", ".join(f"{k} string" for k in keys))
    kinds = dict(found.dtypes)
    return F.broadcast(table).join(found, keys, "left").withColumns(
        {c: F.coalesce(c, F.lit(0).cast(kinds[c])) for c in counts}).select(found.columns)


def association_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Chi-square and Cramer's V for every ordered pair of columns, diagonal included.

    Rows with the same levels in all columns are counted first, so only distinct combinations
    are repeated for the pairs; each unordered pair is counted once and mirrored.
    """
    cols = list(columns)
    level = {c: F.col(f"_level{i}") for i, c in enumerate(cols)}
    combinations = df.groupBy(*[F.col(c).cast("string").alias(f"_level{i}") for i, c in enumerate(cols)]).agg(F.count(F.lit(1)).alias("_times"))
    structs = [
        F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), level[x].alias("a"), level[y].alias("b"))
        for i, x in enumerate(cols) for y in cols[i:]
    ]
    long = combinations.select(F.explode(F.array(*structs)).alias("p"), "_times").select("p.*", "_times")
    cells = long.where(F.col("a").isNotNull() & F.col("b").isNotNull()).groupBy("col_a", "col_b", "a", "b").agg(F.sum("_times").alias("n"))
    half = chi_square_cells(cells, ["col_a", "col_b"]).select("col_a", "col_b", "n", "chi2", "v_squared", "cramers_v")
    mirror = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "n", "chi2", "v_squared", "cramers_v")
    return _every(df, ["col_a", "col_b"], [(a, b) for a in cols for b in cols], half.unionByName(mirror), ["n"])


# --------------------------------------------------------------------- ANOVA

def anova(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """One-way ANOVA of every numeric column across every categorical column.

    Rows with a null (or NaN) measure or a null category drop out per pair.
    One exploded aggregate gives the count, mean and population variance of
    every measure in every group; a second one combines the groups.
    """
    cats = F.explode(F.array(*[F.struct(F.lit(c).alias("cat_column"), F.col(c).cast("string").alias("level")) for c in categorical]))
    long = df.select(cats.alias("p"), *[nan_to_null(F.col(m).cast("double")).alias(m) for m in numeric]).select("p.*", *numeric)
    long = long.where(F.col("level").isNotNull())
    groups = long.groupBy("cat_column", "level").agg(*[
        F.struct(F.count(m).alias("n"), F.avg(m).alias("mean"), F.var_pop(m).alias("var")).alias(m) for m in numeric])
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("num_column"), F.col(m).alias("s")) for m in numeric]))
    g = groups.select("cat_column", "level", measures.alias("p")).select(
        "cat_column", "level", "p.num_column", F.col("p.s.n").alias("nj"), F.col("p.s.mean").alias("mj"), F.col("p.s.var").alias("vj"),
    ).where(F.col("nj") > 0)
    grand = g.groupBy("cat_column", "num_column").agg(
        F.sum("nj").alias("n"), F.count(F.lit(1)).alias("groups"), (F.sum(_d("nj") * F.col("mj")) / F.sum("nj")).alias("grand"))
    per = g.join(grand, ["cat_column", "num_column"]).groupBy("cat_column", "num_column").agg(
        F.first("n").alias("n"), F.first("groups").cast("int").alias("groups"),
        F.sum(_d("nj") * F.pow(F.col("mj") - F.col("grand"), 2)).alias("ssb"),
        F.sum(_d("nj") * F.col("vj")).alias("ssw"),
    )
    k, n = F.col("groups"), F.col("n")
    ok = (k >= 2) & (n > k)
    f = F.when(ok & (F.col("ssw") > 0), (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    out = per.select(
        "cat_column", "num_column", "n", "groups",
        (k - 1).cast("int").alias("dof_between"), (n - k).cast("bigint").alias("dof_within"), f.alias("f"))
    out = out.withColumn("p_value", f_upper(F.col("f"), _d("dof_between"), _d("dof_within")))
    return _every(df, ["cat_column", "num_column"], [(c, m) for c in categorical for m in numeric], out, ["n", "groups"])


# --------------------------------------------------------------- correlation

def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, each pair on rows where both are known.

    One aggregate of ``regr_*`` moments (which skip rows with a null on
    either side); r is null when fewer than two rows remain or a side is
    constant on them.
    """
    cols = list(columns)
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i:]]
    aggs = []
    for i, (x, y) in enumerate(pairs):
        aggs += [F.regr_count(F.col(y), F.col(x)).alias(f"n{i}"), F.regr_sxx(F.col(y), F.col(x)).alias(f"sxx{i}"),
                 F.regr_syy(F.col(y), F.col(x)).alias(f"syy{i}"), F.regr_sxy(F.col(y), F.col(x)).alias(f"sxy{i}")]
    wide = clean.agg(*aggs)
    rows = []
    for i, (x, y) in enumerate(pairs):
        n, sxx, syy, sxy = (F.col(f"{p}{i}") for p in ("n", "sxx", "syy", "sxy"))
        ok = (n >= 2) & (sxx > 0) & (syy > 0)
        r = F.when(ok, F.lit(1.0) if x == y else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
        rows.append(F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), n.cast("bigint").alias("n"), r.alias("r")))
        if x != y:
            rows.append(F.struct(F.lit(y).alias("col_a"), F.lit(x).alias("col_b"), n.cast("bigint").alias("n"), r.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


# -------------------------------------------------------------- Shapiro-Wilk

def _poly(x: Column, coefs: Sequence[float]) -> Column:
    out = F.lit(0.0)
    for power, c in enumerate(coefs):
        out = out + F.lit(c) * F.pow(x, power)
    return out


def shapiro_wilk(df: DataFrame, column: str, key: str, alpha: float = 0.05, reliable_max: int = 5000) -> DataFrame:
    """Shapiro-Wilk W with Royston's (1995) coefficients and p-value.

    Null and NaN values are dropped, ties stay.  Values are placed by a
    distributed sort (ties broken by ``key``, so a repeated value is still
    spread over tasks); one aggregate then collects the weighted sums.
    Returns one row: column_name, n, w, p_value, p_reliable, is_normal.
    """
    vals = df.select(nan_to_null(F.col(column).cast("double")).alias("x"), F.col(key).alias("_key")).where(F.col("x").isNotNull())
    placed = with_positions(vals, ["x", "_key"], "i")
    count = placed.count()
    scored = placed.select(
        "x", "i", F.lit(count).alias("n"), normal_quantile((_d("i") - 0.375) / (count + 0.25)).alias("m"))
    i, n, x, m = F.col("i"), F.col("n"), F.col("x"), F.col("m")
    sums = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(m * m).alias("S"), F.sum(m * x).alias("smx"),
        F.sum(F.when(i == 1, x)).alias("x1"), F.sum(F.when(i == 2, x)).alias("x2"),
        F.sum(F.when(i == n - 1, x)).alias("xn1"), F.sum(F.when(i == n, x)).alias("xn"),
        F.sum(F.when(i == 1, m)).alias("m1"), F.sum(F.when(i == 2, m)).alias("m2"),
        F.sum(F.when(i == n - 1, m)).alias("mn1"), F.sum(F.when(i == n, m)).alias("mn"),
        F.var_pop(x).alias("var"), F.min(x).alias("lo"), F.max(x).alias("hi"),
    )
    n = _d("n")
    u = 1.0 / F.sqrt(n)
    big = F.col("n") > 5
    an = F.col("mn") / F.sqrt("S") + _poly(u, (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056))
    an1 = F.col("mn1") / F.sqrt("S") + _poly(u, (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633))
    phi = F.when(big, (F.col("S") - 2 * F.col("mn") ** 2 - 2 * F.col("mn1") ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)) \
        .otherwise((F.col("S") - 2 * F.col("mn") ** 2) / (1 - 2 * an ** 2))
    middle = F.col("smx") - F.col("m1") * F.col("x1") - F.col("mn") * F.col("xn") \
        - F.when(big, F.col("m2") * F.col("x2") + F.col("mn1") * F.col("xn1")).otherwise(0.0)
    ax = an * (F.col("xn") - F.col("x1")) + F.when(big, an1 * (F.col("xn1") - F.col("x2"))).otherwise(0.0) + middle / F.sqrt(phi)
    ax3 = math.sqrt(0.5) * (F.col("xn") - F.col("x1"))
    sst = n * F.col("var")
    defined = (F.col("n") >= 3) & (F.col("hi") > F.col("lo")) & (sst > 0)
    w = F.when(defined, F.least(F.lit(1.0), F.when(F.col("n") == 3, ax3 ** 2 / sst).otherwise(ax ** 2 / sst)))
    stage = sums.select("n", w.alias("w"))
    wc, nn = F.col("w"), _d("n")
    ln_n = F.log(nn)
    mu_big = _poly(ln_n, (-1.5861, -0.31082, -0.083751, 0.0038915))
    sigma_big = F.exp(_poly(ln_n, (-0.4803, -0.082676, 0.0030302)))
    y_big = F.log(1.0 - wc)
    gamma = _poly(nn, (-2.273, 0.459))
    y_small = -F.log(gamma - F.log(1.0 - wc))
    mu_small = _poly(nn, (0.544, -0.39978, 0.025054, -0.0006714))
    sigma_small = F.exp(_poly(nn, (1.3822, -0.77857, 0.062767, -0.0020322)))
    p3 = F.greatest(F.lit(0.0), (6.0 / math.pi) * (F.asin(F.sqrt(wc)) - math.asin(math.sqrt(0.75))))
    p = F.when(wc.isNull(), F.lit(None).cast("double")).when(F.col("n") == 3, p3).when(wc >= 1.0, F.lit(1.0)) \
        .when(F.col("n") >= 12, normal_upper((y_big - mu_big) / sigma_big)) \
        .otherwise(normal_upper((y_small - mu_small) / sigma_small))
    return stage.select(
        F.lit(column).alias("column_name"), F.col("n").cast("bigint").alias("n"), "w", p.alias("p_value"),
    ).select(
        "column_name", "n", "w", "p_value",
        ((F.col("n") >= 3) & (F.col("n") <= reliable_max)).alias("p_reliable"),
        F.when(F.col("p_value").isNotNull(), F.col("p_value") >= alpha).alias("is_normal"),
    )
