"""How the expected number of survivors moved from day to day as the manifest changed."""

from __future__ import annotations

import datetime

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.operators import trees
from tabspark.operators.changes import change_history, unique_events
from tabspark.operators.trees import ForestSpec
from tabspark.plans import modeling
from tabspark.plans.features import SEED, indicator_encoder
from tabspark.plans.prepare import KEY, prepared_tables
from tabspark.session import run_folder
from tabspark.sources import tables
from tabspark.sources.tables import RECORD_COLUMNS, save_table


def utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def daily_totals(versions: DataFrame, first: datetime.date, last: datetime.date, group: str, chance: str) -> DataFrame:
    """Records present at the end of each day from ``first`` to ``last``, and the sum of their ``chance``, by ``group``.

    A version counts from the day it opens to the day before it closes.  Each adds one step up and
    one down, so the work does not grow with the number of days it lasts.
    """
    amount = F.col(chance).cast("decimal(28,15)")  # exact sums: what goes up comes down to nothing
    up = versions.select(F.coalesce(utc_day(F.col("valid_from")), F.lit(first)).alias("day"), group, F.lit(1).alias("n"), amount.alias("sum"))
    down = versions.where("valid_to is not null").select(utc_day(F.col("valid_to")).alias("day"), group, F.lit(-1).alias("n"), (-amount).alias("sum"))
    steps = up.unionByName(down).groupBy("day", group).agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    every = steps.select(F.col(group).alias("_group")).distinct().withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    changes = every.join(steps.withColumnRenamed("day", "_day"), (F.col("day") == F.col("_day")) & F.col("_group").eqNullSafe(F.col(group)), "left")
    so_far = Window.partitionBy("_group").orderBy("day")
    totals = changes.select("day", F.col("_group").alias(group), F.sum("n").over(so_far).alias("n"), F.sum("sum").over(so_far).cast("double").alias("total"))
    return totals.where("n > 0")


def survivor_forecast_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected survivors per ticket class at the end of every day of the change feed."""
    rows = modeling.study_rows(spark, data_dir)
    encoder = indicator_encoder(True).fit(rows)
    model = trees.fit_forest(modeling.weighted(rows, encoder), ForestSpec(100, 10, SEED), modeling.TARGET, modeling.WEIGHT)
    events = unique_events(tables.manifest_updates(spark, data_dir))
    history = change_history(tables.manifest(spark, data_dir), events, KEY, list(RECORD_COLUMNS))
    # versions that open and close on one day are never seen at the end of a day
    seen = history.where(~F.col("is_deleted") & ~F.coalesce(utc_day(F.col("valid_from")) == utc_day(F.col("valid_to")), F.lit(False)))
    versions = save_table(seen.withColumn("valid", F.struct("valid_from", "valid_to")), f"{run_folder(spark, 'forecast')}/versions")
    _, _, prepared = prepared_tables(spark, data_dir)
    records = versions.withColumn(KEY, F.monotonically_increasing_id())
    scored = model.transform(encoder.transform(prepared.transform(records))).select(KEY, "pclass", vector_to_array(F.col("probability"))[1].alias("chance"))
    spans = records.select(KEY, "valid_from", "valid_to")
    first, last = events.agg(utc_day(F.min("changed_at")), utc_day(F.max("changed_at"))).first()
    found = daily_totals(scored.join(spans, KEY), first, last, "pclass", "chance")  # without events there are no days
    return found.withColumnRenamed("total", "expected_survivors")
