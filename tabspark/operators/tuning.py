"""Tuning of any ``pyspark.ml`` classifier over any grid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame

from tabspark.operators.sampling import stratified_folds


def tune_classifier(rows: DataFrame, classifier: Estimator, grid: Mapping[str, Sequence], key: str, folds: int = 5,
                    seed: int = 123, parallelism: int = 8) -> CrossValidatorModel:
    """Cross-validate every combination of ``grid`` (parameter name to values) and refit the best on all ``rows``.

    Folds are stratified by the classifier's label column and depend on ``key`` and ``seed`` only.  The result's
    ``avgMetrics`` are the mean accuracies in the order of ``getEstimatorParamMaps()``; of equal ones the first wins.
    """
    label = classifier.getLabelCol()
    combinations = ParamGridBuilder()
    for name, values in grid.items():
        param = classifier.getParam(name)
        combinations.addGrid(param, [param.typeConverter(v) for v in values])
    accuracy = MulticlassClassificationEvaluator(labelCol=label, predictionCol=classifier.getPredictionCol(), metricName="accuracy")
    search = CrossValidator(estimator=classifier, estimatorParamMaps=combinations.build(), evaluator=accuracy, numFolds=folds,
                            foldCol="fold", parallelism=parallelism)
    return search.fit(stratified_folds(rows, key, label, folds, seed))
