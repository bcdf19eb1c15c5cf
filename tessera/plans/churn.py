"""Churn-propensity job: train on the labelled customers of a folder of
tables and score every customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import churn
from tessera.plans.cards import transactions
from tessera.sources.readers import load_table
from tessera.sources.storage import cut_lineage


def churn_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    features = churn.churn_features(load_table(spark, folder, "bank_customers"), transactions(spark, folder))
    features = cut_lineage(features)
    model = churn.train(features)
    return churn.score(model, features)
