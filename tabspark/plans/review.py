"""Review of the labelled table: shape, token counts, shares, missing values, histograms.

Each job takes a Spark session and the folder holding the study's tables.
Where SQL states the result exactly, the DuckDB statement beside the job
computes the same rows over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.missing import nan_to_null
from tabspark.functions.text import deck_letter, ticket_prefix, title_feature, title_token
from tabspark.operators import profile
from tabspark.plans.prepare import KEY, LABEL, labelled_passengers
from tabspark.session import run_folder
from tabspark.sources import tables
from tabspark.sources.tables import save_table

TITLE_SQL = r"CASE WHEN regexp_matches(name, ', ([\p{L}\p{N}_]*)\.') THEN regexp_extract(name, ', ([\p{L}\p{N}_]*)\.', 1) END"
DECK_SQL = "CASE WHEN cabin IS NULL THEN 'None' WHEN regexp_matches(cabin, '[A-Z]') THEN regexp_extract(cabin, '[A-Z]', 0) END"
PREFIX_SQL = "CASE WHEN contains(ticket, ' ') THEN split_part(ticket, ' ', 1) ELSE 'none' END"
TITLE_FEATURE_SQL = f"CASE WHEN ({TITLE_SQL}) IN ('Mr','Mrs','Miss','Master','Rev','Dr') THEN ({TITLE_SQL}) ELSE 'Other' END"
DISTINCT_PASSENGERS_SQL = "(SELECT DISTINCT * FROM passengers)"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of columns and of rows with a passenger key, copies counted."""
    return profile.table_shape(tables.passengers(spark, data_dir), KEY)


TABLE_SHAPE_SQL = "SELECT CAST(12 AS INTEGER) AS n_columns, count(passenger_id) AS n_rows FROM passengers"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows with the smallest passenger key, as stored."""
    return profile.preview(tables.passengers(spark, data_dir), KEY, 10)


PREVIEW_ROWS_SQL = "SELECT * FROM passengers ORDER BY passenger_id LIMIT 10"


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each honorific occurs; names without one are skipped."""
    return profile.token_counts(tables.passengers(spark, data_dir), title_token(F.col("name")), "title")


TITLE_COUNTS_SQL = f"SELECT title, count(*) AS n FROM (SELECT {TITLE_SQL} AS title FROM passengers) WHERE title IS NOT NULL GROUP BY title"


def cabin_deck_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per deck letter, and 'None' for those without a cabin."""
    return profile.token_counts(tables.passengers(spark, data_dir), deck_letter(F.col("cabin")), "deck")


CABIN_DECK_COUNTS_SQL = f"SELECT deck, count(*) AS n FROM (SELECT {DECK_SQL} AS deck FROM passengers) WHERE deck IS NOT NULL GROUP BY deck"


def ticket_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ticket prefix; a bare number or a null ticket counts as 'none'."""
    return profile.token_counts(tables.passengers(spark, data_dir), ticket_prefix(F.col("ticket")), "prefix")


TICKET_PREFIX_COUNTS_SQL = f"SELECT prefix, count(*) AS n FROM (SELECT {PREFIX_SQL} AS prefix FROM passengers) GROUP BY prefix"


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled rows that survived, as a percentage."""
    return profile.positive_share(tables.passengers(spark, data_dir), LABEL)


CLASS_BALANCE_SQL = """SELECT count(survived) AS n_labelled, count(*) FILTER (WHERE survived = 1) AS n_positive,
  CASE WHEN count(survived) > 0 THEN 100.0 * count(*) FILTER (WHERE survived = 1) / count(survived) END AS positive_pct
FROM passengers"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN for age and fare) of each column that has any."""
    return profile.null_counts(tables.passengers(spark, data_dir))


NULL_COUNTS_SQL = """SELECT column_name, n_missing FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE passenger_id IS NULL) AS passenger_id,
                  count(*) FILTER (WHERE survived IS NULL) AS survived,
                  count(*) FILTER (WHERE pclass IS NULL) AS pclass,
                  count(*) FILTER (WHERE name IS NULL) AS name,
                  count(*) FILTER (WHERE sex IS NULL) AS sex,
                  count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS age,
                  count(*) FILTER (WHERE sibsp IS NULL) AS sibsp,
                  count(*) FILTER (WHERE parch IS NULL) AS parch,
                  count(*) FILTER (WHERE ticket IS NULL) AS ticket,
                  count(*) FILTER (WHERE fare IS NULL OR isnan(fare)) AS fare,
                  count(*) FILTER (WHERE cabin IS NULL) AS cabin,
                  count(*) FILTER (WHERE embarked IS NULL) AS embarked
           FROM passengers)
  ON COLUMNS(*) INTO NAME column_name VALUE n_missing) WHERE n_missing > 0"""


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of age and fare, counted for survivors and the rest."""
    return profile.label_histogram(tables.passengers(spark, data_dir), ["age", "fare"], LABEL)


LABEL_HISTOGRAM_SQL = """WITH v AS (
  SELECT 'age' AS column_name, age AS v, CASE WHEN survived = 1 THEN 'survived' ELSE 'other' END AS grp FROM passengers WHERE age IS NOT NULL AND NOT isnan(age)
  UNION ALL
  SELECT 'fare', fare, CASE WHEN survived = 1 THEN 'survived' ELSE 'other' END FROM passengers WHERE fare IS NOT NULL AND NOT isnan(fare)
), r AS (
  SELECT column_name, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v GROUP BY column_name
), c AS (
  SELECT v.column_name, grp, least(CAST(floor((v - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) AS bin, count(*) AS n
  FROM v JOIN r USING (column_name) GROUP BY ALL
), g AS (
  SELECT column_name, lo, hi, CAST(b AS INTEGER) AS bin, grp FROM r, range(1, 11) t(b), (VALUES ('survived'), ('other')) s(grp)
)
SELECT g.column_name, g.bin, g.grp, lo + (g.bin - 1) * ((hi - lo) / 10) AS lower, lo + g.bin * ((hi - lo) / 10) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin AND g.grp = c.grp"""


def class_survival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way counts of ticket class by survival, unseen combinations as zero."""
    return profile.contingency_counts(tables.passengers(spark, data_dir), "pclass", LABEL)


CLASS_SURVIVAL_COUNTS_SQL = """WITH r AS (SELECT pclass, survived FROM passengers WHERE pclass IS NOT NULL AND survived IS NOT NULL)
SELECT p.pclass, s.survived, count(r.pclass) AS n
FROM (SELECT DISTINCT pclass FROM r) p CROSS JOIN (SELECT DISTINCT survived FROM r) s
LEFT JOIN r ON r.pclass = p.pclass AND r.survived = s.survived GROUP BY p.pclass, s.survived"""


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of the low-cardinality categorical columns, as text."""
    return profile.distinct_levels(tables.passengers(spark, data_dir), ["pclass", "sex", "sibsp", "parch", "embarked", "survived"])


DISTINCT_LEVELS_SQL = """SELECT DISTINCT column_name, level FROM (
  UNPIVOT (SELECT CAST(pclass AS VARCHAR) AS pclass, sex, CAST(sibsp AS VARCHAR) AS sibsp, CAST(parch AS VARCHAR) AS parch,
                  embarked, CAST(survived AS VARCHAR) AS survived FROM passengers)
  ON COLUMNS(*) INTO NAME column_name VALUE level) WHERE level IS NOT NULL"""


def level_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of the text columns, to size the encoder."""
    return profile.approx_distinct(tables.passengers(spark, data_dir), ["name", "sex", "ticket", "cabin", "embarked"])


def numeric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of age and fare."""
    return profile.approx_quantiles(tables.passengers(spark, data_dir), ["age", "fare"])


def survival_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per ticket class and sex among labelled passengers."""
    rows = labelled_passengers(spark, data_dir)
    return profile.group_rates(rows, ["pclass", "sex"], LABEL)


SURVIVAL_BY_CLASS_SEX_SQL = f"""SELECT pclass, sex, count(*) AS n, count(*) FILTER (WHERE survived = 1) AS n_survived,
  count(*) FILTER (WHERE survived = 1) / count(*) AS survival_rate
FROM {DISTINCT_PASSENGERS_SQL} WHERE survived IS NOT NULL GROUP BY pclass, sex"""


def survival_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per title of the title feature among labelled passengers."""
    rows = labelled_passengers(spark, data_dir).withColumn("title", title_feature(F.col("name")))
    return profile.group_rates(rows, ["title"], LABEL)


SURVIVAL_BY_TITLE_SQL = f"""SELECT title, count(*) AS n, count(*) FILTER (WHERE survived = 1) AS n_survived,
  count(*) FILTER (WHERE survived = 1) / count(*) AS survival_rate
FROM (SELECT {TITLE_FEATURE_SQL} AS title, survived FROM {DISTINCT_PASSENGERS_SQL} WHERE survived IS NOT NULL) GROUP BY title"""


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of 'women survive' against the labels."""
    rows = labelled_passengers(spark, data_dir)
    pred = F.when(F.col("sex") == "female", 1).otherwise(0)
    return rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(pred == F.col(LABEL)).alias("n_correct")).withColumn(
        "accuracy", F.when(F.col("n") > 0, F.col("n_correct") / F.col("n")))


RULE_ACCURACY_SQL = f"""SELECT count(*) AS n, count(*) FILTER (WHERE (CASE WHEN sex = 'female' THEN 1 ELSE 0 END) = survived) AS n_correct,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (CASE WHEN sex = 'female' THEN 1 ELSE 0 END) = survived) / count(*) END AS accuracy
FROM {DISTINCT_PASSENGERS_SQL} WHERE survived IS NOT NULL"""


def rows_with_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored labelled row whose age is known."""
    p = tables.passengers(spark, data_dir)
    return p.where(nan_to_null(F.col("age")).isNotNull())


ROWS_WITH_AGE_SQL = "SELECT * FROM passengers WHERE age IS NOT NULL AND NOT isnan(age)"


def review_report(df: DataFrame) -> DataFrame:
    """The review as (section, item, value) rows over one labelled table."""
    shape = profile.table_shape(df, KEY).select(
        F.explode(F.array(
            F.struct(F.lit("columns").alias("item"), F.col("n_columns").cast("double").alias("value")),
            F.struct(F.lit("rows").alias("item"), F.col("n_rows").cast("double").alias("value")))).alias("p")
    ).select(F.lit("shape").alias("section"), "p.item", "p.value")

    def counts(section, token, name):
        return profile.token_counts(df, token, name).select(
            F.lit(section).alias("section"), F.col(name).alias("item"), F.col("n").cast("double").alias("value"))

    label = profile.positive_share(df, LABEL).select(
        F.lit("label").alias("section"), F.lit("positive_pct").alias("item"), F.col("positive_pct").alias("value"))
    nulls = profile.null_counts(df).select(
        F.lit("nulls").alias("section"), F.col("column_name").alias("item"), F.col("n_missing").cast("double").alias("value"))
    return (shape.unionByName(counts("title", title_token(F.col("name")), "title"))
            .unionByName(counts("cabin", deck_letter(F.col("cabin")), "deck"))
            .unionByName(counts("ticket", ticket_prefix(F.col("ticket")), "prefix"))
            .unionByName(label).unionByName(nulls))


def data_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile report of the labelled table; the ten-row preview is written beside it."""
    p = tables.passengers(spark, data_dir)
    folder = run_folder(spark, "data_review")
    save_table(profile.preview(p, KEY, 10), f"{folder}/preview")
    return save_table(review_report(p), f"{folder}/report")


DATA_REVIEW_SQL = f"""SELECT 'shape' AS section, 'columns' AS item, 12.0 AS value
UNION ALL SELECT 'shape', 'rows', CAST(count(passenger_id) AS DOUBLE) FROM passengers
UNION ALL SELECT 'title', title, CAST(n AS DOUBLE) FROM ({TITLE_COUNTS_SQL})
UNION ALL SELECT 'cabin', deck, CAST(n AS DOUBLE) FROM ({CABIN_DECK_COUNTS_SQL})
UNION ALL SELECT 'ticket', prefix, CAST(n AS DOUBLE) FROM ({TICKET_PREFIX_COUNTS_SQL})
UNION ALL SELECT 'label', 'positive_pct', positive_pct FROM ({CLASS_BALANCE_SQL})
UNION ALL SELECT 'nulls', column_name, CAST(n_missing AS DOUBLE) FROM ({NULL_COUNTS_SQL})"""
