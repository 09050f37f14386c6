"""Survival of hospital patients with follow-ups that end early."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.expressions import NO_DEATH_SENTINEL, iso_date, sex_label
from epiframe.operators.dedup import latest_by_key


def product_limit(followed: DataFrame, group: str, day: str, died: str) -> DataFrame:
    """Per group and day with deaths: ``at_risk``, ``deaths`` and ``survival`` (the product-limit estimate).

    ``followed`` has a row per record with the number of days it was followed and whether it died then.  Rows are first counted per group
    and day, so the running sums cover one row per day, however many records there are.
    """
    daily = followed.groupBy(group, day).agg(F.count(F.lit(1)).alias("_left"), F.count_if(F.col(died)).alias("deaths"))
    onwards = Window.partitionBy(group).orderBy(F.col(day).desc()).rowsBetween(Window.unboundedPreceding, 0)
    until = Window.partitionBy(group).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("at_risk", F.sum("_left").over(onwards)).where("deaths > 0")
            .withColumn("survival", F.product(1 - F.col("deaths") / F.col("at_risk")).over(until))
            .select(group, day, "at_risk", "deaths", "survival"))


def hospital_survival_curve(patient_records: DataFrame) -> DataFrame:
    """Share of hospital patients alive by days since admission and sex.

    Uses the current state of each record.  Patients without a recorded death were followed until their last publication;
    records whose death date is missing or before admission are left out.
    """
    current = latest_by_key(patient_records.select("record_id", "updated_at", "patient_type", "entry_date", "date_died", "sex"), ["record_id"], "updated_at")
    died = iso_date("date_died")
    until = F.coalesce(died, F.when(F.col("date_died") == NO_DEATH_SENTINEL, F.to_date("updated_at")))
    followed = current.where(F.col("patient_type") == "2").select(
        sex_label("sex", "unknown").alias("sex"), F.date_diff(until, iso_date("entry_date")).alias("day"), died.isNotNull().alias("died"))
    return product_limit(followed.where("day >= 0"), "sex", "day", "died")


HOSPITAL_SURVIVAL_CURVE_SQL = f"""
WITH c AS (SELECT * FROM patient_records QUALIFY ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1),
d AS (
  SELECT CASE sex WHEN '1' THEN 'male' WHEN '2' THEN 'female' ELSE 'unknown' END AS sex, date_died, updated_at, patient_type,
         CASE WHEN regexp_full_match(entry_date, '\\d{{4}}-\\d\\d-\\d\\d') THEN TRY_CAST(entry_date AS DATE) END AS entered,
         CASE WHEN regexp_full_match(date_died, '\\d{{4}}-\\d\\d-\\d\\d') THEN TRY_CAST(date_died AS DATE) END AS died FROM c),
f AS (
  SELECT sex, died IS NOT NULL AS died,
         COALESCE(died, CASE WHEN date_died = '{NO_DEATH_SENTINEL}' THEN CAST(updated_at AS DATE) END) - entered AS day
  FROM d WHERE patient_type = '2'),
e AS (SELECT sex, day, COUNT(*) FILTER (WHERE died) AS deaths FROM f WHERE day >= 0 GROUP BY ALL HAVING deaths > 0),
r AS (SELECT e.*, (SELECT COUNT(*) FROM f WHERE f.sex = e.sex AND f.day >= e.day) AS at_risk FROM e)
SELECT sex, CAST(day AS INTEGER) AS day, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY sex ORDER BY day) AS survival FROM r
"""
