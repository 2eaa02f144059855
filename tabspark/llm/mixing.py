"""Mixing sources of text to target weights by Efraimidis-Spirakis sampling.

Every document gets an exponential key, scaled down by its quality weight: the documents
with the smallest keys are a weighted sample without replacement.  A source whose target exceeds
its size is taken whole as often as it fits; what is left of the target is filled in key order.

Keys come from hashes of the documents, so a rerun takes the same words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabspark.llm.staging import broadcast_if_small, staged
from tabspark.operators.positions import with_positions

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2.0
SEED = 123
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size)``: ``share`` of all sizes, divided by weight.

    Weights go to the sources in code-point order, null last, and repeat.  No target exceeds ``most``
    times its source's size; what a source cannot take goes to the others by their weights.
    """
    ranked = with_positions(sources, [F.asc_nulls_last("source")])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = staged(ranked.select("source", "source_size", weight.alias("_weight"), (most * F.col("source_size")).alias("_most")), "sources")
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    unit, full = 0.0, -1
    while True:  # every pass fills at least one more source, or is the last
        over = F.col("_weight") * unit > F.col("_most")
        n, taken, free = ranked.agg(F.count_if(over), F.sum(F.when(over, F.col("_most"))), F.sum(F.when(~over, F.col("_weight")))).first()
        if n == full or not free:
            break
        full, unit = n, (total - (taken or 0.0)) / free
    return ranked.select("source", "source_size", F.least(F.col("_weight") * unit, "_most").alias("target"))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST, seed: int = SEED) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, taken`` for every row of ``docs(doc_id, text, source)``.

    ``taken`` counts the words that the mix takes of a document: all of them once per complete pass over its
    source, and once more if its key is among the smallest.  The last document taken gives only the words
    that its source's target still needs, so a source misses its target by less than a word.  ``quality(doc_id, weight)``
    makes documents likelier to be taken; without a weight above 0 they have 1, and of several the largest counts.  Null sources are a source; null texts have no words.  Rows that
    repeat a ``doc_id`` are documents of their own.  Other columns are ignored.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    weight = F.lit(1.0)
    if quality is not None:
        # joined to the sizes, so that no text is shuffled
        sized = sized.join(quality.where("weight > 0").groupBy("doc_id").agg(F.max("weight").alias("weight")), "doc_id", "left")
        weight = F.coalesce(F.col("weight").cast("double"), weight)
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = sized.select("doc_id", "source", "size", (-F.log(chance) / weight).alias("key"))
    sized = staged(sized, "sized")
    targets = staged(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")

    ranged = staged(sized.orderBy("source", "key", "doc_id", "size").withColumn("part", F.spark_partition_id()), "ranged")
    # one row per source and partition of the sorted rows: a large source spans many partitions, a small one shares its own
    parts = ranged.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    parts = parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"), before.alias("_before"))
    known = targets.select(F.col("source").alias("_named"), "source_size", "target")
    parts = staged(parts.join(known, F.col("_source").eqNullSafe(F.col("_named"))).drop("_named"), "parts")

    inside = F.sum("size").over(Window.partitionBy("part", "source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    placed = ranged.withColumn("_inside", F.coalesce(inside, F.lit(0)))
    placed = placed.join(broadcast_if_small(parts, F.lit(64) + F.coalesce(F.length("_source"), F.lit(0))), (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round(F.col("target") - passes * F.col("source_size")).cast("long") - F.col("_before") - F.col("_inside")
    taken = passes * F.col("size") + F.greatest(F.least(left, "size"), F.lit(0))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
