"""Model reports: death-risk scores and regional profile clusters."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from epiframe.plans import models
from epiframe.session import new_work_folder
from epiframe.sources.tables import PATIENT_RECORDS, REGION_BULLETINS, read_table


def mortality_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on current records except the held-out ones, save the model, reload it and score all."""
    features = models.risk_features(read_table(spark, tables_dir, PATIENT_RECORDS))
    features_path = f"{new_work_folder(spark, 'risk-features')}"
    features.write.mode("errorifexists").parquet(features_path)
    features = spark.read.parquet(features_path)
    model_path = f"{new_work_folder(spark, 'risk-model')}"
    models.fit_risk_model(features, model_path)
    return models.score_risk(PipelineModel.load(model_path), features)


def region_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.region_profile_clusters(read_table(spark, tables_dir, REGION_BULLETINS))
