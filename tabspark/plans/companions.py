"""Who travelled together: families, parties on one ticket, and how the companions fared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators.groups import join_group_totals
from tabspark.plans.prepare import KEY, LABEL, distinct_passengers
from tabspark.session import run_folder
from tabspark.sources import tables
from tabspark.sources.tables import save_table

COLUMNS = (KEY, LABEL, "ticket", "sibsp", "parch")


def companions(train: DataFrame, score: DataFrame, folder: str) -> DataFrame:
    """Family and ticket-party features of labelled and scoring passengers, one row each.

    A party is everyone with exactly the same ticket; without a ticket a passenger
    travels alone.  A passenger's own label is taken out of the party's totals, so it
    never tells on itself.  The party totals are stored under ``folder``.
    """
    people = train.select(F.lit("train").alias("source"), *COLUMNS).unionByName(
        score.select(F.lit("score").alias("source"), KEY, F.lit(None).cast("int").alias(LABEL), *COLUMNS[2:]))
    parties = people.where("ticket is not null").groupBy("ticket").agg(
        F.count(F.lit(1)).alias("members"), F.count(LABEL).alias("labelled"), F.count_if(F.col(LABEL) == 1).alias("survivors"))
    joined = join_group_totals(people, save_table(parties, f"{folder}/parties"), "ticket", "members")
    labelled = F.coalesce(F.col("labelled") - F.col(LABEL).isNotNull().cast("long"), F.lit(0))
    survived = F.coalesce(F.col("survivors") - F.coalesce((F.col(LABEL) == 1).cast("long"), F.lit(0)), F.lit(0))
    return joined.select(
        "source", KEY, (F.col("sibsp").cast("long") + F.col("parch") + 1).alias("family_size"), F.coalesce("members", F.lit(1)).alias("party_size"),
        labelled.alias("companions_labelled"), survived.alias("companions_survived"), F.try_divide(survived.cast("double"), labelled).alias("companion_rate"))


def companion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family size, party size and the companions' survival, for the labelled table and the manifest."""
    return companions(distinct_passengers(spark, data_dir), tables.manifest(spark, data_dir), run_folder(spark, "companion_features"))


COMPANION_FEATURES_SQL = """WITH people AS (
  SELECT 'train' AS source, passenger_id, any_value(survived) AS survived, any_value(ticket) AS ticket, any_value(sibsp) AS sibsp, any_value(parch) AS parch
  FROM passengers GROUP BY passenger_id
  UNION ALL SELECT 'score', passenger_id, NULL, ticket, sibsp, parch FROM manifest),
party AS (SELECT ticket, count(*) AS members, count(survived) AS labelled, count(*) FILTER (survived = 1) AS survivors FROM people WHERE ticket IS NOT NULL GROUP BY ticket),
own AS (SELECT p.*, coalesce(members, 1) AS members, coalesce(labelled, 0) - CASE WHEN ticket IS NOT NULL AND survived IS NOT NULL THEN 1 ELSE 0 END AS labelled,
  coalesce(survivors, 0) - CASE WHEN ticket IS NOT NULL AND survived = 1 THEN 1 ELSE 0 END AS survivors FROM people p LEFT JOIN party USING (ticket))
SELECT source, passenger_id, CAST(sibsp AS BIGINT) + parch + 1 AS family_size, CAST(members AS BIGINT) AS party_size, CAST(labelled AS BIGINT) AS companions_labelled,
  CAST(survivors AS BIGINT) AS companions_survived, CASE WHEN labelled > 0 THEN survivors / labelled END AS companion_rate FROM own"""
