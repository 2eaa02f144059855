"""Forests whose bootstrap samples can be drawn again, for accuracy on out-of-bag rows.

How often a row is drawn for a tree follows from a hash of its key and the tree,
a Poisson variate with mean 1 as in any distributed bootstrap.  So no sample is
stored: the rows that a tree has not seen are known wherever the hash is
evaluated.  Rows with equal features are drawn one by one and then learned from
as one weighted profile.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate
from operator import add, and_

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.operators.trees import ForestSpec, engine_depth, parallel_map

_TREES_A_FILE = 25
_MOST_DRAWS = 17  # more have a chance below 2^-53, the step of the uniform variate


def times_drawn(key: Column, tree: Column, seed: int) -> Column:
    """How often the row with this ``key`` is in the bootstrap sample of ``tree``."""
    uniform = F.shiftrightunsigned(F.xxhash64(key, tree.cast("int"), F.lit(seed)), 11) * F.lit(2.0**-53)
    at_most = accumulate(math.exp(-1) / math.factorial(times) for times in range(_MOST_DRAWS))
    return reduce(add, [(uniform >= chance).cast("int") for chance in at_most])


def _fit_tree(sample: DataFrame, spec: ForestSpec, tree: int, label: str):
    """One tree of a forest, grown on a weighted sample with the square root of the feature count tried per split."""
    return RandomForestClassifier(
        labelCol=label, weightCol="times", numTrees=1, bootstrap=False, maxDepth=engine_depth(spec.max_depth), featureSubsetStrategy="sqrt",
        impurity="gini", maxBins=32, minInstancesPerNode=1, seed=spec.seed + tree).fit(sample)


def out_of_bag(rows: DataFrame, encoder, key: str, label: str, spec: ForestSpec, folder: str) -> DataFrame:
    """Return ``key, label, trees_out, chance`` for every row of ``rows``.

    ``trees_out`` counts the trees whose sample lacks the row, and ``chance`` is the
    mean probability of class 1 over them, null if there is none.  ``encoder`` is a fitted
    encoder of the feature columns, ``key`` is unique, ``label`` is 0 or 1.  Each tree's scores are
    written below ``folder``; they grow with the distinct profiles, not with the rows.
    A tree whose sample is empty, as few rows allow, predicts nothing.
    """
    features = encoder.getOrDefault(encoder.inputCols)
    counted = rows.select(*features, label, key, F.explode(F.sequence(F.lit(0), F.lit(spec.n_trees - 1))).alias("tree"))
    counted = counted.groupBy(*features, label, "tree").agg(F.sum(times_drawn(F.col(key), F.col("tree"), spec.seed)).alias("times"))
    samples = counted.groupBy(*features, label).agg(F.array_sort(F.collect_list(F.struct("tree", "times"))).getField("times").alias("drawn"))
    encoder.transform(samples).select(*features, label, "features", "drawn").write.parquet(f"{folder}/samples")
    samples = rows.sparkSession.read.parquet(f"{folder}/samples").coalesce(1).sortWithinPartitions(*features, label).persist()
    profiles = samples.dropDuplicates(features).select(*features, "features").coalesce(1).persist()

    sizes = samples.select(F.posexplode("drawn").alias("tree", "times")).groupBy("tree").agg(F.sum("times").alias("size"))
    grown = sorted(r.tree for r in sizes.where("size > 0").select("tree").collect())

    def fit(tree: int):
        sample = samples.select("features", label, F.col("drawn")[tree].cast("double").alias("times")).where("times > 0")
        return _fit_tree(sample, spec, tree, label)

    # a sample with one class only has no probability of class 1
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)).alias("chance")
    scored = [model.transform(profiles).select(*features, chance, F.lit(tree).alias("tree")) for tree, model in zip(grown, parallel_map(fit, grown))]
    parts = [reduce(DataFrame.union, scored[i:i + _TREES_A_FILE]) for i in range(0, len(scored), _TREES_A_FILE)]
    parallel_map(lambda i: parts[i].coalesce(1).write.parquet(f"{folder}/scores/part={i}"), range(len(parts)))
    schema = profiles.select(*features, F.lit(0.0).alias("chance"), F.lit(0).alias("tree")).schema
    trees = F.map_from_entries(F.collect_list(F.struct("tree", "chance"))).alias("chances")
    spark = rows.sparkSession
    scores = spark.read.schema(schema).parquet(f"{folder}/scores") if grown else spark.createDataFrame([], schema)
    scores = scores.groupBy(*[F.col(f).alias(f"of_{f}") for f in features]).agg(trees)
    samples.unpersist()
    profiles.unpersist()

    same = reduce(and_, [F.col(f).eqNullSafe(F.col(f"of_{f}")) for f in features])
    out = F.filter(F.sequence(F.lit(0), F.lit(spec.n_trees - 1)), lambda t: times_drawn(F.col(key), t, spec.seed) == 0)
    scored = rows.join(scores, same, "left").select(key, label, "chances", out.alias("out"))
    found = F.filter(F.transform("out", lambda t: F.col("chances")[t]), lambda c: c.isNotNull())
    total = F.aggregate("found", F.lit(0.0), lambda a, c: a + c)
    return scored.withColumn("found", found).select(
        key, label, F.size("out").alias("trees_out"), F.when(F.size("found") > 0, total / F.size("found")).alias("chance"))


def out_of_bag_accuracy(scored: DataFrame, label: str, n_trees: int) -> DataFrame:
    """``n, n_scored, oob_share, oob_accuracy`` of the rows of ``out_of_bag``; equal chances count as class 0."""
    right = F.when(F.col("chance").isNotNull(), ((F.col("chance") > 0.5) == (F.col(label) == 1)).cast("double"))
    return scored.agg(F.count(F.lit(1)).alias("n"), F.count("chance").alias("n_scored"), F.avg(F.col("trees_out") / n_trees).alias("oob_share"), F.avg(right).alias("oob_accuracy"))
