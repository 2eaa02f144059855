"""Feature jobs: derived columns, de-duplication, validation, imputation, encoding, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.bins import age_bin, fare_bin
from tabspark.functions.text import title_feature, title_token
from tabspark.operators import profile
from tabspark.operators.dedupe import collapse_copies
from tabspark.operators.encode import IndicatorEncoder, IndicatorEncoderModel
from tabspark.operators.impute import MEAN, MODE, FillImputer, FillImputerModel
from tabspark.operators.roles import role_table
from tabspark.operators.sampling import holdout_split as seeded_holdout
from tabspark.operators.sampling import stratified_folds as seeded_folds
from tabspark.operators.validate import passenger_rules, split_by_rules
from tabspark.plans.prepare import (BASELINES, KEY, LABEL, LEVEL_ORDER, MODEL_FEATURES, distinct_passengers,
                                    labelled_passengers, labelled_rows, prepared_tables)
from tabspark.plans.review import DISTINCT_PASSENGERS_SQL, TITLE_FEATURE_SQL, TITLE_SQL
from tabspark.session import run_folder
from tabspark.sources import tables
from tabspark.sources.tables import save_table

SEED = 123


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's honorific token, rare ones included."""
    return distinct_passengers(spark, data_dir).select(KEY, title_token(F.col("name")).alias("title"))


EXTRACT_TITLE_SQL = f"SELECT passenger_id, {TITLE_SQL} AS title FROM {DISTINCT_PASSENGERS_SQL}"


def title_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title feature: common honorifics kept, everything else 'Other'."""
    return distinct_passengers(spark, data_dir).select(KEY, title_feature(F.col("name")).alias("title"))


TITLE_FEATURE_JOB_SQL = f"SELECT passenger_id, {TITLE_FEATURE_SQL} AS title FROM {DISTINCT_PASSENGERS_SQL}"


def cabin_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each passenger had a cabin at all."""
    return distinct_passengers(spark, data_dir).select(KEY, F.col("cabin").isNotNull().alias("has_cabin"))


CABIN_FLAG_SQL = f"SELECT passenger_id, cabin IS NOT NULL AS has_cabin FROM {DISTINCT_PASSENGERS_SQL}"


def fare_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare labelled Cheap, Normal or Expensive (right-closed)."""
    return distinct_passengers(spark, data_dir).select(KEY, "fare", fare_bin(F.col("fare")).alias("fare_binned"))


FARE_BIN_SQL = ("CASE WHEN fare IS NULL OR isnan(fare) THEN NULL WHEN fare <= 50 THEN 'Cheap' "
                "WHEN fare <= 100 THEN 'Normal' ELSE 'Expensive' END")
AGE_BIN_SQL = ("CASE WHEN age IS NULL OR isnan(age) THEN NULL WHEN age <= 7 THEN 'Kid' WHEN age <= 16 THEN 'Teen' "
               "WHEN age <= 60 THEN 'Adult' ELSE 'Elder' END")
FARE_BINS_SQL = f"SELECT passenger_id, fare, {FARE_BIN_SQL} AS fare_binned FROM {DISTINCT_PASSENGERS_SQL}"


def age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age labelled Kid, Teen, Adult or Elder (right-closed)."""
    return distinct_passengers(spark, data_dir).select(KEY, "age", age_bin(F.col("age")).alias("age_binned"))


AGE_BINS_SQL = f"SELECT passenger_id, age, {AGE_BIN_SQL} AS age_binned FROM {DISTINCT_PASSENGERS_SQL}"


def dedupe_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per passenger with the number of stored copies; the result is written."""
    out = collapse_copies(tables.passengers(spark, data_dir), KEY, "n_copies")
    return save_table(out, f"{run_folder(spark, 'dedupe_passengers')}/passengers")


DEDUPE_PASSENGERS_SQL = "SELECT *, CAST(count(*) AS INTEGER) AS n_copies FROM passengers GROUP BY ALL"


def validate_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers breaking a value rule, with the rules broken; clean and failing rows are written."""
    clean, failed = split_by_rules(distinct_passengers(spark, data_dir), passenger_rules())
    folder = run_folder(spark, "validate_passengers")
    save_table(clean, f"{folder}/clean")
    return save_table(failed, f"{folder}/quarantine").select(KEY, "reasons")


VALIDATE_PASSENGERS_SQL = f"""SELECT passenger_id, reasons FROM (
  SELECT passenger_id, list_filter([
    CASE WHEN isnan(age) OR age < 0 THEN 'age' END,
    CASE WHEN embarked IS NOT NULL AND embarked NOT IN ('S', 'C', 'Q') THEN 'embarked' END,
    CASE WHEN isnan(fare) OR fare < 0 THEN 'fare' END,
    CASE WHEN survived IS NULL OR survived NOT IN (0, 1) THEN 'label' END,
    CASE WHEN name IS NULL THEN 'name' END,
    CASE WHEN pclass IS NULL OR pclass NOT IN (1, 2, 3) THEN 'pclass' END,
    CASE WHEN sex IS NULL OR sex NOT IN ('male', 'female') THEN 'sex' END], lambda x: x IS NOT NULL) AS reasons
  FROM {DISTINCT_PASSENGERS_SQL}) WHERE len(reasons) > 0"""


def _fill_model(spark: SparkSession, data_dir: str):
    train = distinct_passengers(spark, data_dir).withColumn("age_binned", age_bin(F.col("age")))
    return FillImputer({"age": MEAN, "fare": MEAN, "embarked": MODE, "age_binned": MODE}).fit(train)


def fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted imputation state learned from the labelled table only."""
    return _fill_model(spark, data_dir).fill_table(spark)


FILL_VALUES_SQL = f"""WITH d AS (SELECT *, {AGE_BIN_SQL} AS age_binned FROM {DISTINCT_PASSENGERS_SQL}),
mean_age AS (SELECT 'age' AS column_name, 'mean' AS strategy, avg(age) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text, count(age) AS n_used FROM d WHERE NOT isnan(age)),
mean_fare AS (SELECT 'fare', 'mean', avg(fare), NULL, count(fare) FROM d WHERE NOT isnan(fare)),
mode_port AS (SELECT 'embarked', 'mode', NULL, (SELECT embarked FROM d WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1), count(embarked) FROM d),
mode_age AS (SELECT 'age_binned', 'mode', NULL, (SELECT age_binned FROM d WHERE age_binned IS NOT NULL GROUP BY age_binned ORDER BY count(*) DESC, age_binned LIMIT 1), count(age_binned) FROM d)
SELECT * FROM mean_age UNION ALL SELECT * FROM mean_fare UNION ALL SELECT * FROM mode_port UNION ALL SELECT * FROM mode_age"""


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and fare of both tables with null or NaN replaced by the labelled table's mean."""
    model = _fill_model(spark, data_dir)
    fills = {c: v for c, v in model.getFills().items() if c in ("age", "fare")}
    mean_only = FillImputerModel(fills)
    train = distinct_passengers(spark, data_dir).select(F.lit("train").alias("source"), KEY, "age", "fare")
    score = tables.manifest(spark, data_dir).select(F.lit("score").alias("source"), KEY, "age", "fare")
    return mean_only.transform(train.unionByName(score))


IMPUTE_MEAN_SQL = f"""WITH d AS {DISTINCT_PASSENGERS_SQL},
m AS (SELECT (SELECT avg(age) FROM d WHERE NOT isnan(age)) AS ma, (SELECT avg(fare) FROM d WHERE NOT isnan(fare)) AS mf)
SELECT 'train' AS source, passenger_id, CASE WHEN age IS NULL OR isnan(age) THEN ma ELSE age END AS age,
       CASE WHEN fare IS NULL OR isnan(fare) THEN mf ELSE fare END AS fare FROM d, m
UNION ALL
SELECT 'score', passenger_id, CASE WHEN age IS NULL OR isnan(age) THEN ma ELSE age END,
       CASE WHEN fare IS NULL OR isnan(fare) THEN mf ELSE fare END FROM manifest, m"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port and age bin of both tables with nulls replaced by the labelled table's mode."""
    train, score, _ = prepared_tables(spark, data_dir)
    return (train.select(F.lit("train").alias("source"), KEY, "embarked", "age_binned")
            .unionByName(score.select(F.lit("score").alias("source"), KEY, "embarked", "age_binned")))


IMPUTE_MODE_SQL = f"""WITH d AS (SELECT *, {AGE_BIN_SQL} AS age_binned FROM {DISTINCT_PASSENGERS_SQL}),
s AS (SELECT *, {AGE_BIN_SQL} AS age_binned FROM manifest),
f AS (SELECT (SELECT embarked FROM d WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1) AS fe,
             (SELECT age_binned FROM d WHERE age_binned IS NOT NULL GROUP BY age_binned ORDER BY count(*) DESC, age_binned LIMIT 1) AS fa)
SELECT 'train' AS source, passenger_id, coalesce(embarked, fe) AS embarked, coalesce(age_binned, fa) AS age_binned FROM d, f
UNION ALL SELECT 'score', passenger_id, coalesce(embarked, fe), coalesce(age_binned, fa) FROM s, f"""


def preprocess_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows of both tables; parts and the by-label bin counts are written."""
    train, score, _ = prepared_tables(spark, data_dir)
    folder = run_folder(spark, "preprocess_tables")
    t = save_table(train, f"{folder}/train")
    s = save_table(score, f"{folder}/score")
    save_table(profile.label_histogram(tables.passengers(spark, data_dir), ["age", "fare"], LABEL), f"{folder}/bin_counts")
    return (t.select(F.lit("train").alias("source"), "*").unionByName(s.select(F.lit("score").alias("source"), "*")))


PREPARED_SELECT_SQL = f"""passenger_id, survived, pclass, sex, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sibsp, parch,
  CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin IS NOT NULL AS cabin, coalesce(embarked, fe) AS embarked,
  {TITLE_FEATURE_SQL} AS title, {FARE_BIN_SQL} AS fare_binned, coalesce({AGE_BIN_SQL}, fa) AS age_binned"""
PREPROCESS_TABLES_SQL = f"""WITH d AS {DISTINCT_PASSENGERS_SQL},
f AS (SELECT (SELECT embarked FROM d WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1) AS fe,
             (SELECT b FROM (SELECT {AGE_BIN_SQL} AS b FROM d) WHERE b IS NOT NULL GROUP BY b ORDER BY count(*) DESC, b LIMIT 1) AS fa)
SELECT 'train' AS source, {PREPARED_SELECT_SQL} FROM d, f
UNION ALL
SELECT 'score' AS source, {PREPARED_SELECT_SQL.replace('passenger_id, survived,', 'passenger_id, CAST(NULL AS INTEGER) AS survived,')} FROM manifest, f"""


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each model-ready column, read from the prepared table's schema."""
    train, _, _ = prepared_tables(spark, data_dir)
    return role_table(spark, train, LABEL)


def model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready training rows narrowed to the key, the eight features and the label."""
    train, _, _ = prepared_tables(spark, data_dir)
    return train.select(KEY, *MODEL_FEATURES, LABEL)


def indicator_encoder(drop_baselines: bool = True) -> IndicatorEncoder:
    return IndicatorEncoder(list(MODEL_FEATURES), "features", LEVEL_ORDER, BASELINES, drop_baselines)


def _encoder(spark: SparkSession, data_dir: str, drop: bool) -> tuple[IndicatorEncoderModel, DataFrame]:
    train, score, _ = prepared_tables(spark, data_dir)
    return indicator_encoder(drop).fit(labelled_rows(train)), score


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels the indicator encoder learns, with column names and baseline flags."""
    model, _ = _encoder(spark, data_dir, True)
    return model.level_table(spark)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows as 0/1 indicators for every learned level."""
    model, score = _encoder(spark, data_dir, False)
    return model.long_rows(score, KEY)


def one_hot_baseline_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows as 0/1 indicators without the baseline levels."""
    model, score = _encoder(spark, data_dir, True)
    return model.long_rows(score, KEY)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 90/10 split of the labelled passengers."""
    return seeded_holdout(labelled_passengers(spark, data_dir).select(KEY), KEY, SEED).select(KEY, "in_holdout")


HOLDOUT_SPLIT_SQL = """WITH d AS (SELECT DISTINCT passenger_id FROM passengers WHERE survived IS NOT NULL),
h AS (SELECT passenger_id, CAST(('0x' || substr(md5('holdout:123:' || CAST(passenger_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h FROM d),
r AS (SELECT passenger_id, row_number() OVER (ORDER BY h, passenger_id) AS pos, count(*) OVER () AS n FROM h)
SELECT passenger_id, pos <= ceil(0.1 * n) AS in_holdout FROM r"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified folds for ten- and five-fold cross-validation."""
    rows = labelled_passengers(spark, data_dir).select(KEY, LABEL)
    ten = seeded_folds(rows, KEY, LABEL, 10, SEED).select(F.lit(10).alias("k"), KEY, "fold")
    five = seeded_folds(rows, KEY, LABEL, 5, SEED).select(F.lit(5).alias("k"), KEY, "fold")
    return ten.unionByName(five)


STRATIFIED_FOLDS_SQL = """WITH d AS (SELECT DISTINCT passenger_id, survived FROM passengers WHERE survived IS NOT NULL),
f AS (SELECT k, passenger_id, survived,
             CAST(('0x' || substr(md5('fold' || CAST(k AS VARCHAR) || ':123:' || CAST(passenger_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h
      FROM d, (VALUES (10), (5)) t(k))
SELECT CAST(k AS INTEGER) AS k, passenger_id,
       CAST((row_number() OVER (PARTITION BY k, survived ORDER BY h, passenger_id) - 1) % k AS INTEGER) AS fold
FROM f"""
