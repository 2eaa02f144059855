"""Imputation learned on one table and applied to any other.

``FillImputer`` is a ``pyspark.ml`` Estimator: one aggregate over the training
table learns the mean of each numeric column (null and NaN ignored) and the
most frequent value of each other column (ties to the smallest value).  The
fitted ``FillImputerModel`` holds only those values, so scoring tables never
change them.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.missing import nan_to_null

MEAN, MODE = "mean", "mode"


def _floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


class _ImputerParams(Params):
    strategies = Param(Params._dummy(), "strategies", "JSON object: column -> 'mean' or 'mode'", TypeConverters.toString)

    def getStrategies(self) -> dict:
        return json.loads(self.getOrDefault(self.strategies))


class FillImputer(Estimator, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill nulls (and NaN in floating columns) with training means or modes."""

    def __init__(self, strategies: dict | None = None):
        super().__init__()
        self._setDefault(strategies="{}")
        if strategies is not None:
            self._set(strategies=json.dumps(strategies))

    def _fit(self, df: DataFrame) -> "FillImputerModel":
        plan = self.getStrategies()
        aggs = []
        for c, how in plan.items():
            v = nan_to_null(F.col(c)) if _floating(df, c) else F.col(c)
            if how == MEAN:
                aggs += [F.avg(v.cast("double")).alias(f"{c}__fill"), F.count(v).alias(f"{c}__n")]
            elif how == MODE:
                aggs += [F.mode(v, True).alias(f"{c}__fill"), F.count(v).alias(f"{c}__n")]
            else:
                raise ValueError(f"unknown strategy {how!r} for {c}")
        row = df.agg(*aggs).first() if aggs else None
        fills = {c: {"strategy": how, "value": row[f"{c}__fill"], "n_used": row[f"{c}__n"]} for c, how in plan.items()}
        model = FillImputerModel(fills)
        return self._copyValues(model)


class FillImputerModel(Model, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    fills = Param(Params._dummy(), "fills", "JSON object: column -> {strategy, value, n_used}", TypeConverters.toString)

    def __init__(self, fills: dict | None = None):
        super().__init__()
        self._setDefault(fills="{}", strategies="{}")
        if fills is not None:
            self._set(fills=json.dumps(fills))

    def getFills(self) -> dict:
        return json.loads(self.getOrDefault(self.fills))

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.getFills()
        out = []
        for c in df.columns:
            if c not in fills:
                out.append(F.col(c))
                continue
            spec = fills[c]
            dtype = df.schema[c].dataType
            v = nan_to_null(F.col(c)) if _floating(df, c) else F.col(c)
            if spec["strategy"] == MEAN:
                out.append(F.coalesce(v.cast("double"), F.lit(spec["value"]).cast("double")).alias(c))
            else:
                out.append(F.coalesce(v, F.lit(spec["value"]).cast(dtype)).alias(c))
        return df.select(*out)

    def fill_table(self, spark: SparkSession) -> DataFrame:
        """The fitted state as rows: column_name, strategy, fill_number, fill_text, n_used."""
        rows = []
        for c, spec in self.getFills().items():
            num = float(spec["value"]) if spec["strategy"] == MEAN and spec["value"] is not None else None
            text = None if spec["strategy"] == MEAN or spec["value"] is None else str(spec["value"])
            rows.append((c, spec["strategy"], num, text, int(spec["n_used"])))
        return spark.createDataFrame(rows, "column_name string, strategy string, fill_number double, fill_text string, n_used bigint")
