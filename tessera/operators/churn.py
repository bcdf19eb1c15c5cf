"""Churn-propensity model: predicts the customer's churn-prone flag from the
profile and from transaction behaviour, with Spark ML.

Features are built per customer with hash aggregates (the transaction side
is aggregated per customer before it meets the customer table, so a
customer holding a large share of transactions is collapsed map-side).
Customers are split into training and hold-out sets by a hash of their id,
so the split does not depend on partitioning. The model is a logistic
regression over scaled numeric features and one-hot channel and branch;
training is Spark's distributed optimiser, and scoring is a per-row
transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.timefmt import as_timestamp
from tessera.operators.transactions import DEFAULT_AS_OF

NUMERIC = (
    "monthly_income",
    "tenure_years",
    "satisfaction_index",
    "service_contacts",
    "txn_count",
    "spend_total",
    "chargeback_count",
    "active_days",
    "distinct_merchants",
    "days_since_last",
)
CATEGORICAL = ("preferred_channel", "branch")
HOLDOUT_SHARE = 0.2


def churn_features(customers: DataFrame, txns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer id: profile (versions of a customer are merged:
    greatest income and tenure, mean satisfaction and contacts, first channel
    and branch), the label (true if any version is flagged, null when no
    version has a flag) and transaction behaviour up to the analysis date
    ``as_of`` (days since the last transaction are counted from it)."""
    profile = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("monthly_income").alias("monthly_income"),
        F.max("tenure_years").cast("double").alias("tenure_years"),
        F.avg("satisfaction_index").alias("satisfaction_index"),
        F.avg("service_contacts").alias("service_contacts"),
        F.min("preferred_channel").alias("preferred_channel"),
        F.min("branch").alias("branch"),
        F.max(F.col("churn_prone").cast("int")).alias("label"),
    )
    behaviour = txns.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("txn_count"),
        F.sum(F.when(F.col("txn_type") == "gasto", F.col("amount"))).alias("spend_total"),
        F.count_if(F.col("txn_type") == "estorno").cast("double").alias("chargeback_count"),
        F.count_distinct(F.to_date("event_time")).cast("double").alias("active_days"),
        F.count_distinct("merchant_name").cast("double").alias("distinct_merchants"),
        F.datediff(F.lit(as_timestamp(as_of).date()), F.max("event_time")).cast("double").alias("days_since_last"),
    )
    joined = profile.join(behaviour, "customer_id", "left")
    filled = joined.fillna(0.0, subset=["txn_count", "spend_total", "chargeback_count", "active_days", "distinct_merchants"])
    in_holdout = (F.pmod(F.xxhash64("customer_id"), F.lit(1000)) < int(HOLDOUT_SHARE * 1000))
    return filled.withColumn(
        "split",
        F.when(F.col("label").isNull(), F.lit("unlabelled")).when(in_holdout, F.lit("holdout")).otherwise(F.lit("train")),
    )


def churn_pipeline() -> Pipeline:
    imputed = [f"{c}_imputed" for c in NUMERIC]
    stages = [
        Imputer(inputCols=list(NUMERIC), outputCols=imputed, strategy="median"),
        *[StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep") for c in CATEGORICAL],
        OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORICAL], outputCols=[f"{c}_onehot" for c in CATEGORICAL],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=imputed, outputCol="numeric", handleInvalid="keep"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled"),
        VectorAssembler(inputCols=["numeric_scaled", *[f"{c}_onehot" for c in CATEGORICAL]], outputCol="features"),
        LogisticRegression(labelCol="label_double", featuresCol="features", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages)


def train(features: DataFrame) -> PipelineModel:
    training = features.where(F.col("split") == "train").withColumn("label_double", F.col("label").cast("double"))
    return churn_pipeline().fit(training)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every customer with its churn score (probability of the flag)."""
    scored = model.transform(features.withColumn("label_double", F.col("label").cast("double")))
    return scored.select(
        "customer_id",
        (F.col("label") == 1).alias("churn_prone"),
        vector_to_array("probability").getItem(1).alias("churn_score"),
        (F.col("prediction") == 1.0).alias("predicted_churn"),
        "split",
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the hold-out customers."""
    held = scored.where(F.col("split") == "holdout").select(
        F.col("churn_score").alias("rawPrediction"), F.col("churn_prone").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)
