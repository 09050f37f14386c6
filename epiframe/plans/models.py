"""Learned models: patient death risk and regional profile clusters (Spark ML, JVM-side)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.plans.patients import current_conditions
from epiframe.plans.regions import AVERAGE_COLUMNS, region_daily_averages

# Recorded conditions used as yes/no features of the risk model.
RISK_FLAGS = ["intubated", "pneumonia", "pregnant", "diabetes", "copd", "asthma", "other_disease",
              "cardiovascular", "obesity", "renal", "tobacco", "icu", "contact_other_case"]


def risk_features(patient_records: DataFrame) -> DataFrame:
    """Current records with sex '1' or '2' and age 0-119, with numeric features and the label.

    Features: age, age squared (risk grows faster than linearly with age), female, and one 0/1
    column per condition.  ``held_out`` marks records whose id, read as hex, is divisible by 5.
    """
    rows = current_conditions(patient_records, RISK_FLAGS)
    age = F.col("age").cast("double")
    cols = [F.col("record_id"), age.alias("age"), (age * age / F.lit(100.0)).alias("age_sq"),
            F.col("female").cast("double").alias("female")]
    cols += [F.col(f).cast("double").alias(f"has_{f}") for f in RISK_FLAGS]
    cols += [F.col("died").cast("double").alias("died"),
             ((F.conv(F.col("record_id"), 16, 10).cast("decimal(38,0)") % 5) == 0).alias("held_out")]
    return rows.select(*cols)


FEATURE_COLUMNS = ["age", "age_sq", "female"] + [f"has_{f}" for f in RISK_FLAGS]


def fit_risk_model(features: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Logistic regression of death on the features, trained without the held-out records.

    With ``model_path`` the fitted pipeline is saved, so scoring can be re-run without training.
    """
    train = features.where(~F.col("held_out"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="died", maxIter=50, regParam=0.0),
    ])
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(record_id, death_probability)`` for every record."""
    scored = model.transform(features)
    return scored.select("record_id", vector_to_array(F.col("probability"))[1].alias("death_probability"))


def held_out_quality(scored: DataFrame, features: DataFrame) -> DataFrame:
    """AUC, mean predicted probability and observed death rate on the held-out records."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    held = scored.join(features.where(F.col("held_out")).select("record_id", "died"), "record_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="death_probability", labelCol="died",
                                        metricName="areaUnderROC").evaluate(held)
    stats = held.agg(F.avg("death_probability").alias("mean_probability"), F.avg("died").alias("death_rate"))
    return stats.withColumn("auc", F.lit(auc))


def region_profile_clusters(region_bulletins: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Cluster regions by their six standardised daily averages with k-means.

    Iterates until no centre moves (tolerance 0), i.e. until assignments stop changing, with a
    generous iteration cap.  Returns the region, its cluster and its averages.
    """
    averages = region_daily_averages(region_bulletins).na.fill(0.0, AVERAGE_COLUMNS)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=AVERAGE_COLUMNS, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, tol=0.0, maxIter=100),
    ])
    model = pipeline.fit(averages)
    return model.transform(averages).select("region", F.col("cluster").cast("int").alias("cluster"),
                                            *AVERAGE_COLUMNS)
