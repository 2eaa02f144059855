"""Model-ready rows of the survival study, fitted on the labelled table only.

The preparation is a ``pyspark.ml`` Pipeline: a stateless feature step
(title, cabin flag, fare and age bins, NaN to null, text columns dropped)
followed by a mode imputer for the port and the age bin.  It is fitted on the
de-duplicated labelled table and applied unchanged to any scoring table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.bins import AGE_LABELS, FARE_LABELS, age_bin, fare_bin
from tabspark.functions.missing import nan_to_null
from tabspark.functions.text import title_feature
from tabspark.operators.dedupe import collapse_copies
from tabspark.operators.impute import MODE, FillImputer
from tabspark.operators.roles import as_categorical
from tabspark.plans import memo
from tabspark.sources import tables

KEY, LABEL = "passenger_id", "survived"
PREPARED_COLUMNS = ("passenger_id", "survived", "pclass", "sex", "age", "sibsp", "parch", "fare",
                    "cabin", "embarked", "title", "fare_binned", "age_binned")
CATEGORICAL = ("survived", "pclass", "sex", "sibsp", "parch", "cabin", "embarked", "title", "fare_binned", "age_binned")
NUMERIC = ("passenger_id", "age", "fare")
# The eight model features, in the study's order, and their baseline levels.
MODEL_FEATURES = ("pclass", "cabin", "title", "fare_binned", "age_binned", "embarked", "sibsp", "parch")
BASELINES = {"pclass": "1", "cabin": "false", "title": "Other", "fare_binned": "Cheap",
             "age_binned": "Elder", "embarked": "Q", "sibsp": "5", "parch": "1"}
LEVEL_ORDER = {"fare_binned": list(FARE_LABELS), "age_binned": list(AGE_LABELS)}


class StudyFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Derive the study's features from a passenger record (no fitted state)."""

    def _transform(self, df: DataFrame) -> DataFrame:
        survived = F.col(LABEL) if LABEL in df.columns else F.lit(None).cast("int")
        out = df.select(
            F.col(KEY), survived.alias(LABEL), "pclass", "sex",
            nan_to_null(F.col("age")).alias("age"), "sibsp", "parch", nan_to_null(F.col("fare")).alias("fare"),
            F.col("cabin").isNotNull().alias("cabin"), "embarked",
            title_feature(F.col("name")).alias("title"),
            fare_bin(F.col("fare")).alias("fare_binned"), age_bin(F.col("age")).alias("age_binned"),
        )
        return as_categorical(out, CATEGORICAL)


def preparation() -> Pipeline:
    return Pipeline(stages=[StudyFeatures(), FillImputer({"embarked": MODE, "age_binned": MODE})])


def distinct_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table with stored copies collapsed to one row per passenger."""
    return collapse_copies(tables.passengers(spark, data_dir), KEY)


def labelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passengers with a label; the label filter runs before the collapse and reaches the scan."""
    return collapse_copies(tables.passengers(spark, data_dir).where(F.col(LABEL).isNotNull()), KEY)


def prepared_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, PipelineModel]:
    """(train part, score part, fitted preparation).

    The labelled table is read once: its features are derived first, so that names, tickets and cabins are never
    shuffled, and stored, so that what is learned from them later starts from short rows.
    """
    derive, impute = preparation().getStages()
    derived = memo.stored(spark, "study_features", data_dir, lambda: collapse_copies(derive.transform(tables.passengers(spark, data_dir)), KEY))
    derived = as_categorical(derived, CATEGORICAL)
    fills = impute.fit(derived)
    model = PipelineModel([derive, fills])
    train = fills.transform(derived).select(*PREPARED_COLUMNS)
    score = model.transform(tables.manifest(spark, data_dir)).select(*PREPARED_COLUMNS)
    return train, score, model


def labelled_rows(train: DataFrame) -> DataFrame:
    return train.where(F.col(LABEL).isNotNull())
