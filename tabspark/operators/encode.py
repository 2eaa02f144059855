"""Indicator (one-hot) encoding with named columns and optional baselines.

``IndicatorEncoder`` learns the distinct non-null levels of each feature in
one distributed ``distinct``; only the level lists (checked against
``maxLevels``) reach the driver.  The fitted model emits one 0/1 column per
kept level as a vector, and keeps the lineage column -> feature so grouped
importances never have to cut names apart.  Null and unseen values encode as
all zeros, the same as the baseline level.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


class _EncoderParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "features to encode, in order", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column of indicators", TypeConverters.toString)
    levelOrder = Param(Params._dummy(), "levelOrder", "JSON object: feature -> ordered level texts", TypeConverters.toString)
    baselines = Param(Params._dummy(), "baselines", "JSON object: feature -> baseline level text", TypeConverters.toString)
    dropBaselines = Param(Params._dummy(), "dropBaselines", "leave baseline levels out", TypeConverters.toBoolean)
    maxLevels = Param(Params._dummy(), "maxLevels", "largest number of levels a feature may have", TypeConverters.toInt)

    def _defaults(self):
        self._setDefault(outputCol="features", levelOrder="{}", baselines="{}", dropBaselines=True, maxLevels=1000)


class IndicatorEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols: Sequence[str] | None = None, outputCol: str = "features",
                 levelOrder: dict | None = None, baselines: dict | None = None,
                 dropBaselines: bool = True, maxLevels: int = 1000):
        super().__init__()
        self._defaults()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
        self._set(outputCol=outputCol, levelOrder=json.dumps(levelOrder or {}), baselines=json.dumps(baselines or {}),
                  dropBaselines=dropBaselines, maxLevels=maxLevels)

    def _fit(self, df: DataFrame) -> "IndicatorEncoderModel":
        features = self.getOrDefault(self.inputCols)
        cap = self.getOrDefault(self.maxLevels)
        order = json.loads(self.getOrDefault(self.levelOrder))
        baselines = json.loads(self.getOrDefault(self.baselines))
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features]))
        found = (df.select(pairs.alias("p")).select("p.*").where(F.col("level").isNotNull()).distinct()
                 .limit(cap * len(features) + 1).collect())
        by_feature: dict[str, list[str]] = {f: [] for f in features}
        for r in found:
            by_feature[r["feature"]].append(r["level"])
        levels = []
        for f in features:
            texts = by_feature[f]
            if len(texts) > cap:
                raise ValueError(f"feature {f} has more than {cap} levels")
            dtype = df.schema[f].dataType
            if isinstance(dtype, T.BooleanType):
                values = sorted(t == "true" for t in texts)
            elif isinstance(dtype, T.IntegralType):
                values = sorted(int(t) for t in texts)
            elif isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
                values = sorted(float(t) for t in texts)
            else:
                values = sorted(texts)
            if f in order:
                rank = {t: i for i, t in enumerate(order[f])}
                values = sorted(values, key=lambda v: (rank.get(_text(v), len(rank)), _text(v)))
            if f in baselines and baselines[f] not in [_text(v) for v in values]:
                raise ValueError(f"baseline {baselines[f]!r} of {f} does not occur in the training rows")
            for pos, v in enumerate(values, start=1):
                levels.append({"feature": f, "level": _text(v), "value": v, "position": pos,
                               "column_name": f"{f}_{_text(v)}", "is_baseline": baselines.get(f) == _text(v)})
        model = IndicatorEncoderModel(levels)
        return self._copyValues(model)


class IndicatorEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    levels = Param(Params._dummy(), "levels", "JSON list of learned levels", TypeConverters.toString)

    def __init__(self, levels: list | None = None):
        super().__init__()
        self._defaults()
        self._setDefault(levels="[]", inputCols=[])
        if levels is not None:
            self._set(levels=json.dumps(levels))

    def getLevels(self) -> list[dict]:
        return json.loads(self.getOrDefault(self.levels))

    def encoded_levels(self) -> list[dict]:
        drop = self.getOrDefault(self.dropBaselines)
        return [lv for lv in self.getLevels() if not (drop and lv["is_baseline"])]

    def lineage(self) -> list[tuple[str, str]]:
        """(column_name, feature) of each vector slot, in order."""
        return [(lv["column_name"], lv["feature"]) for lv in self.encoded_levels()]

    def indicators(self) -> list:
        return [F.col(lv["feature"]).eqNullSafe(F.lit(lv["value"])).cast("int") for lv in self.encoded_levels()]

    def indicator_array(self):
        """The encoded indicators as one array<int> column, in lineage order."""
        ind = self.indicators()
        return F.array(*ind) if ind else F.array().cast("array<int>")

    def _transform(self, df: DataFrame) -> DataFrame:
        out = self.getOrDefault(self.outputCol)
        ind = self.indicators()
        vec = array_to_vector(F.array(*[i.cast("double") for i in ind])) if ind else array_to_vector(F.array().cast("array<double>"))
        return df.withColumn(out, vec)

    def long_rows(self, df: DataFrame, key: str) -> DataFrame:
        """One row per input key and encoded column: key, column_name, value."""
        structs = [F.struct(F.lit(lv["column_name"]).alias("column_name"), i.alias("value"))
                   for lv, i in zip(self.encoded_levels(), self.indicators())]
        return df.select(key, F.explode(F.array(*structs)).alias("p")).select(key, "p.column_name", "p.value")

    def level_table(self, spark: SparkSession) -> DataFrame:
        rows = [(lv["feature"], lv["level"], lv["position"], lv["column_name"], lv["is_baseline"]) for lv in self.getLevels()]
        return spark.createDataFrame(rows, "feature string, level string, position int, column_name string, is_baseline boolean")
