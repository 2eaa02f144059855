"""Association jobs: normality, ANOVA, chi-square, Cramer's V and correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.text import title_feature
from tabspark.operators import stats
from tabspark.plans.prepare import CATEGORICAL, KEY, LABEL, NUMERIC, distinct_passengers, labelled_passengers, prepared_tables
from tabspark.plans.review import DISTINCT_PASSENGERS_SQL, TITLE_FEATURE_SQL

ALPHA = 0.03
LABEL_FEATURES = ("pclass", "sex", "sibsp", "parch", "cabin", "embarked", "title", "fare_binned", "age_binned")


def shapiro_wilk_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of fare over distinct passengers, verdict at 0.03."""
    return stats.shapiro_wilk(distinct_passengers(spark, data_dir), "fare", KEY, ALPHA)


def shapiro_wilk_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of known ages over distinct passengers, verdict at 0.03."""
    return stats.shapiro_wilk(distinct_passengers(spark, data_dir), "age", KEY, ALPHA)


def anova_fare_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of fare across ticket classes."""
    return stats.anova(distinct_passengers(spark, data_dir), ["pclass"], ["fare"])


def _anova_sql(source: str, cats, nums) -> str:
    parts = []
    for c in cats:
        for m in nums:
            parts.append(f"""SELECT '{c}' AS cat_column, '{m}' AS num_column, CAST({c} AS VARCHAR) AS level, CAST({m} AS DOUBLE) AS v
  FROM {source} WHERE {c} IS NOT NULL AND {m} IS NOT NULL AND NOT isnan(CAST({m} AS DOUBLE))""")
    long = "\nUNION ALL ".join(parts)
    return f"""WITH l AS ({long}),
g AS (SELECT cat_column, num_column, level, count(*) AS nj, avg(v) AS mj, var_pop(v) AS vj FROM l GROUP BY ALL),
t AS (SELECT cat_column, num_column, sum(nj) AS n, count(*) AS k, sum(nj * mj) / sum(nj) AS gm FROM g GROUP BY ALL),
s AS (SELECT g.cat_column, g.num_column, any_value(n) AS n, any_value(k) AS k, sum(nj * (mj - gm) ^ 2) AS ssb, sum(nj * vj) AS ssw
      FROM g JOIN t USING (cat_column, num_column) GROUP BY ALL)
SELECT cat_column, num_column, CAST(n AS BIGINT) AS n, CAST(k AS INTEGER) AS groups, CAST(k - 1 AS INTEGER) AS dof_between,
       CAST(n - k AS BIGINT) AS dof_within,
       CASE WHEN k >= 2 AND n > k AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f
FROM s"""


ANOVA_FARE_BY_CLASS_SQL = _anova_sql(DISTINCT_PASSENGERS_SQL, ["pclass"], ["fare"])


def anova_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of every numeric column across every categorical column of the train part."""
    train, _, _ = prepared_tables(spark, data_dir)
    return stats.anova(train, list(CATEGORICAL), list(NUMERIC))


def chi_square_cabin_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of having a cabin against survival, with Yates' correction on 2x2."""
    rows = labelled_passengers(spark, data_dir).select(
        F.col("cabin").isNotNull().alias("has_cabin"), LABEL)
    cells = rows.groupBy("has_cabin", LABEL).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("has_cabin").alias("feature"), F.col("has_cabin").cast("string").alias("a"),
        F.col(LABEL).cast("string").alias("b"), "n")
    test = stats.chi_square_cells(cells, ["feature"])
    counts = rows.agg(
        F.count_if(F.col("has_cabin") & (F.col(LABEL) == 1)).alias("n_cabin_survived"),
        F.count_if(F.col("has_cabin") & (F.col(LABEL) == 0)).alias("n_cabin_died"),
        F.count_if(~F.col("has_cabin") & (F.col(LABEL) == 1)).alias("n_nocabin_survived"),
        F.count_if(~F.col("has_cabin") & (F.col(LABEL) == 0)).alias("n_nocabin_died"),
    ).withColumn("feature", F.lit("has_cabin"))
    return counts.join(test, "feature", "left").select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "n_cabin_survived", "n_cabin_died", "n_nocabin_survived",
        "n_nocabin_died", "chi2", "dof", "p_value")


def cramers_v_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square and Cramer's V of every categorical column against survival."""
    train, _, _ = prepared_tables(spark, data_dir)
    return stats.association_with_target(train, list(LABEL_FEATURES), LABEL)


def cramers_v_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramer's V between every ordered pair of categorical columns."""
    train, _, _ = prepared_tables(spark, data_dir)
    return stats.association_matrix(train, list(CATEGORICAL))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of passenger_id, age and fare, pairwise complete."""
    return stats.correlation_matrix(distinct_passengers(spark, data_dir), list(NUMERIC))


CORRELATION_MATRIX_SQL = f"""WITH d AS (SELECT CAST(passenger_id AS DOUBLE) AS passenger_id, CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
  CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM {DISTINCT_PASSENGERS_SQL}),
p AS (
  {" UNION ALL ".join(f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n, regr_sxx({b}, {a}) AS sxx, regr_syy({b}, {a}) AS syy, regr_sxy({b}, {a}) AS sxy FROM d" for a in NUMERIC for b in NUMERIC)})
SELECT col_a, col_b, CAST(n AS BIGINT) AS n,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN (CASE WHEN col_a = col_b THEN 1.0 ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END) END AS r
FROM p"""


def entry_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attributes go with survival: chi-square and Cramer's V of sex, title and class."""
    rows = labelled_passengers(spark, data_dir).withColumn(
        "title", title_feature(F.col("name")))
    return stats.association_with_target(rows, ["sex", "title", "pclass"], LABEL)


def _chi_sql(source: str, features, target: str) -> str:
    long = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS a, CAST({target} AS VARCHAR) AS b FROM {source} WHERE {f} IS NOT NULL AND {target} IS NOT NULL"
        for f in features)
    return f"""WITH l AS ({long}),
c AS (SELECT feature, a, b, count(*) AS o FROM l GROUP BY ALL),
r AS (SELECT feature, a, sum(o) AS r FROM c GROUP BY ALL),
k AS (SELECT feature, b, sum(o) AS k FROM c GROUP BY ALL),
t AS (SELECT feature, sum(o) AS n, count(DISTINCT a) AS ra, count(DISTINCT b) AS cb FROM c GROUP BY ALL),
s AS (SELECT feature, any_value(n) AS n, any_value(ra) AS ra, any_value(cb) AS cb,
        sum(CAST(o AS DOUBLE) * o / (CAST(r AS DOUBLE) * k)) AS s, max(abs(CAST(o AS DOUBLE) * n - CAST(r AS DOUBLE) * k)) AS det,
        max(CAST(r AS DOUBLE) * (n - r) * k * (n - k)) AS margins
      FROM c JOIN r USING (feature, a) JOIN k USING (feature, b) JOIN t USING (feature) GROUP BY feature),
x AS (SELECT feature, n, ra, cb,
        CASE WHEN ra > 1 AND cb > 1 THEN CASE WHEN ra = 2 AND cb = 2 THEN n * greatest(det - n / 2.0, 0) ^ 2 / margins
             ELSE greatest(n * (s - 1), 0) END END AS chi2 FROM s)
SELECT feature, CAST(n AS BIGINT) AS n, CAST(ra AS INTEGER) AS levels, chi2,
       CAST(CASE WHEN ra > 1 AND cb > 1 THEN (ra - 1) * (cb - 1) END AS INTEGER) AS dof,
       CASE WHEN least(ra, cb) > 1 THEN chi2 / (n * (least(ra, cb) - 1)) END AS v_squared,
       sqrt(CASE WHEN least(ra, cb) > 1 THEN chi2 / (n * (least(ra, cb) - 1)) END) AS cramers_v
FROM x"""


ENTRY_ASSOCIATION_SQL = _chi_sql(
    f"(SELECT sex, {TITLE_FEATURE_SQL} AS title, pclass, survived FROM {DISTINCT_PASSENGERS_SQL} WHERE survived IS NOT NULL)",
    ["sex", "title", "pclass"], "survived")
