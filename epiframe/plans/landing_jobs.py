"""End-to-end jobs from raw landing lines: validate and quarantine, compute, write result text,
publish result cells.

Each job computes its result once and writes it as Parquet under the job's output folder; text
part files and cells are then derived from that written result, so the lineage is cut and nothing
is computed twice.  Output folder layout: ``result/`` (Parquet), ``text/`` (part files),
``quarantine/`` (bad lines with reasons).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.cells.ops import to_cells
from epiframe.cells.store import CellStore
from epiframe.functions.expressions import deceased, sex_label
from epiframe.operators.aggregates import argmax_by_key, flag_prevalence_columns, rate_per_period, sum_by_key
from epiframe.plans.patients import PROFILE_COLUMNS, PROFILE_FLAGS
from epiframe.plans.regions import AVERAGE_COLUMNS
from epiframe.sources.landing import BAD, classify_lines, layout_headers, project_fields, valid_rows
from epiframe.sources.layouts import COUNTRY_SAMPLES, LAYOUTS, PATIENTS, PROVINCE_CASES, REGION_DAILY, SUPPLIES, Layout
from epiframe.sources.text_results import keyed_lines, tuple_lines, write_lines

REGIONS_PER_DAY = 21


def _materialise(spark: SparkSession, result: DataFrame, out_dir: str) -> DataFrame:
    path = f"{out_dir}/result"
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _quarantine(bad: DataFrame, out_dir: str) -> None:
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")


def supplier_leaders(rows: DataFrame) -> DataFrame:
    """Per category, the supplier with the most units; '' and 0 if nobody supplied any."""
    totals = sum_by_key(rows.select("category", "supplier", "quantity"), ["category", "supplier"], ["quantity"])
    return argmax_by_key(totals, "category", "supplier", "quantity")


def province_series(rows: DataFrame) -> DataFrame:
    """Cumulative counts of all provinces, one row per line."""
    return rows.select("province", F.to_date(F.substring_index("reported_at", "T", 1)).alias("report_date"), "total_cases")


def region_averages(rows: DataFrame, regions_per_day: int = REGIONS_PER_DAY) -> DataFrame:
    """Six daily averages per region; days = valid lines div ``regions_per_day``.

    Deaths and recovered come from the region's last line by file name then line number.
    """
    flows = {"avg_hospitalized": "hospitalized", "avg_intensive_care": "intensive_care",
             "avg_home_isolation": "home_isolation", "avg_new_positives": "new_positives"}
    counters = {"avg_deaths": "deaths", "avg_recovered": "recovered"}
    return rate_per_period(rows.withColumn("_pos", F.struct("file_name", "line_no")), "region", flows, counters, "_pos",
                           regions_per_day).select("region", *AVERAGE_COLUMNS)


def mortality_profile(rows: DataFrame) -> DataFrame:
    """Mean age and share with each condition among the deceased, by sex; pregnancy only for females."""
    cohort = rows.where(deceased("date_died") & F.col("sex").isin("1", "2")).withColumn("sex", sex_label("sex"))
    aggs = [F.avg(F.col("age").cast("double")).alias("avg_age")]
    aggs += flag_prevalence_columns(PROFILE_FLAGS, F.count(F.lit(1)))
    return (cohort.groupBy("sex").agg(*aggs)
            .withColumn("pct_pregnant", F.when(F.col("sex") == "female", F.col("pct_pregnant"))))


def country_means(rows: DataFrame) -> DataFrame:
    return rows.groupBy("country").agg(F.avg("percentage").alias("mean_percentage"))


def category_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("category").agg(F.sum("amount").alias("total_amount"))


def supplier_leaders_job(lines: DataFrame, out_dir: str, store: CellStore | None = None) -> DataFrame:
    """Per category, the supplier with the most units among valid supply lines.

    Writes ``category<TAB>/supplier/quantity`` text and publishes qualifiers supplier and quantity
    under family result with a new version.
    """
    spark = lines.sparkSession
    rows, bad = valid_rows(lines, SUPPLIES)
    _quarantine(bad, out_dir)
    result = _materialise(spark, supplier_leaders(rows), out_dir)
    write_lines(keyed_lines(result, "category", ["supplier", "quantity"]), f"{out_dir}/text")
    if store is not None:
        store.put(to_cells(result, "category", ["supplier", "quantity"]))
    return result.orderBy("category")


def province_series_job(lines: DataFrame, province: str, out_dir: str, store: CellStore | None = None) -> DataFrame:
    """One province's cumulative counts from valid province lines, in date then count order.

    Writes ``province<TAB>/date/cases`` text and publishes one cell per date under the province
    row key; for a repeated date the last row in output order (the larger count) is published.
    """
    spark = lines.sparkSession
    rows, bad = valid_rows(lines, PROVINCE_CASES.with_dates(1))
    _quarantine(bad, out_dir)
    result = _materialise(spark, province_series(rows.where(F.col("province") == F.lit(province))), out_dir)
    write_lines(keyed_lines(result, "province", ["report_date", "total_cases"]), f"{out_dir}/text")
    if store is not None:
        per_date = (result.groupBy("province", F.col("report_date").cast("string").alias("qualifier"))
                    .agg(F.max("total_cases").cast("string").alias("value")))
        store.put(per_date.select(F.col("province").alias("row_key"), F.lit("result").alias("family"),
                                  "qualifier", "value"))
    return result.orderBy("report_date", "total_cases")


def busiest_province(lines: DataFrame) -> str | None:
    """The province code with the most valid lines (the smallest code among ties)."""
    rows, _ = valid_rows(lines, PROVINCE_CASES.with_dates(1))
    top = (rows.groupBy("province").agg(F.count(F.lit(1)).alias("n")).where(F.col("province").isNotNull())
           .orderBy(F.col("n").desc(), F.col("province")).limit(1).collect())
    return top[0]["province"] if top else None


def region_averages_job(lines: DataFrame, out_dir: str, store: CellStore | None = None,
                        regions_per_day: int = REGIONS_PER_DAY) -> DataFrame:
    """Six daily averages per region from valid bulletin lines (headers dropped wherever they occur).

    days = valid lines div ``regions_per_day``; deaths and recovered come from the region's last
    line by file name then line number.  Writes ``(region,[v1, ..., v6])`` and publishes six cells.
    """
    spark = lines.sparkSession
    rows, bad = valid_rows(lines, REGION_DAILY, keep=("line_id", "file_name", "line_no"))
    _quarantine(bad, out_dir)
    result = _materialise(spark, region_averages(rows, regions_per_day), out_dir)
    write_lines(tuple_lines(result, "region", AVERAGE_COLUMNS), f"{out_dir}/text")
    if store is not None:
        store.put(to_cells(result, "region", AVERAGE_COLUMNS))
    return result.orderBy("region")


def mortality_profile_job(lines: DataFrame, out_dir: str, store: CellStore | None = None) -> DataFrame:
    """The deceased profile by sex from valid patient lines (headers dropped wherever they occur).

    Writes ``(sex,[values])`` (pregnancy only for females) and publishes one cell per metric.
    """
    spark = lines.sparkSession
    rows, bad = valid_rows(lines, PATIENTS)
    _quarantine(bad, out_dir)
    result = _materialise(spark, mortality_profile(rows), out_dir)
    write_lines(tuple_lines(result, "sex", PROFILE_COLUMNS), f"{out_dir}/text")
    if store is not None:
        store.put(to_cells(result, "sex", PROFILE_COLUMNS))
    return result


def country_mean_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Unweighted mean percentage per exact country from valid sample lines; ``(country,mean)`` text."""
    spark = lines.sparkSession
    rows, bad = valid_rows(lines, COUNTRY_SAMPLES)
    _quarantine(bad, out_dir)
    result = _materialise(spark, country_means(rows), out_dir)
    write_lines(tuple_lines(result, "country", ["mean_percentage"]), f"{out_dir}/text")
    return result


def category_spend_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Total amount per exact category from valid supply lines; ``(category,total)`` text."""
    spark = lines.sparkSession
    rows, bad = valid_rows(lines, SUPPLIES)
    _quarantine(bad, out_dir)
    result = _materialise(spark, category_totals(rows), out_dir)
    write_lines(tuple_lines(result, "category", ["total_amount"]), f"{out_dir}/text")
    return result


def _results(df: DataFrame, report: str, key: str, numbers: Sequence[str], labels: Sequence[str] = ()) -> DataFrame:
    """A report's result in long form: ``report, key, metric, label, value``; NULL results give no row."""
    entries = [F.struct(F.lit(c).alias("metric"), F.col(c).alias("label"), F.lit(None).cast("double").alias("value")) for c in labels]
    entries += [F.struct(F.lit(c).alias("metric"), F.lit(None).cast("string").alias("label"), F.col(c).cast("double").alias("value")) for c in numbers]
    return (df.select(F.lit(report).alias("report"), F.col(key).alias("key"), F.explode(F.array(*entries)).alias("r"))
            .select("report", "key", "r.*").where("label IS NOT NULL OR value IS NOT NULL"))


def all_reports_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """All six reports over one classification of the lines, as one long table.

    The header texts are written first: a small table, which the join with the lines can broadcast by its size.  The lines are
    then classified once and written by layout and outcome under ``lines/``, where the reports read only the valid lines of
    their layout and ``quarantine/`` takes the bad ones with their reason, file and line number.
    The series has one value per province and date, the largest if a date is repeated.
    """
    spark = lines.sparkSession
    layout_headers(lines).write.mode("errorifexists").parquet(f"{out_dir}/headers")
    layouts = LAYOUTS | {PROVINCE_CASES.name: PROVINCE_CASES.with_dates(1)}
    (classify_lines(lines, spark.read.parquet(f"{out_dir}/headers"), layouts)
     .write.mode("errorifexists").partitionBy("source", "outcome").parquet(f"{out_dir}/lines"))
    classified = spark.read.parquet(f"{out_dir}/lines")
    _quarantine(classified.where(F.col("outcome") == BAD).select("line_id", "source", "file_name", "line_no", "reason", "line"), out_dir)

    def rows(layout: Layout) -> DataFrame:
        return project_fields(classified, layout, ("file_name", "line_no"))

    series = (province_series(rows(PROVINCE_CASES)).groupBy("province", "report_date").agg(F.max("total_cases").cast("double").alias("value"))
              .select(F.lit("province_series_job").alias("report"), F.col("province").alias("key"), F.col("report_date").cast("string").alias("metric"),
                      F.lit(None).cast("string").alias("label"), "value"))
    results = [
        _results(supplier_leaders(rows(SUPPLIES)), "supplier_leaders_job", "category", ["quantity"], ["supplier"]), series,
        _results(region_averages(rows(REGION_DAILY)), "region_averages_job", "region", AVERAGE_COLUMNS),
        _results(mortality_profile(rows(PATIENTS)), "mortality_profile_job", "sex", PROFILE_COLUMNS),
        _results(country_means(rows(COUNTRY_SAMPLES)), "country_mean_job", "country", ["mean_percentage"]),
        _results(category_totals(rows(SUPPLIES)), "category_spend_job", "category", ["total_amount"])]
    return reduce(DataFrame.unionByName, results)


def _valid_sql(source: str, extra: str = "") -> str:
    from epiframe.sources.landing import _classified_sql
    return f"SELECT * FROM ({_classified_sql()}) WHERE source = '{source}' AND outcome = 'good' {extra}"


SUPPLIER_LEADERS_JOB_SQL = f"""
WITH v AS ({_valid_sql('supplies')}),
t AS (SELECT f[6] AS category, f[1] AS supplier, SUM(CAST(f[18] AS BIGINT)) AS q FROM v GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY q DESC, supplier) AS rn FROM t)
SELECT category, CASE WHEN q > 0 THEN supplier ELSE '' END AS supplier, CAST(GREATEST(q, 0) AS BIGINT) AS quantity
FROM r WHERE rn = 1 ORDER BY category
"""

CATEGORY_SPEND_JOB_SQL = f"""
SELECT f[6] AS category, SUM(CAST(f[20] AS DOUBLE)) AS total_amount
FROM ({_valid_sql('supplies')}) GROUP BY 1
"""

COUNTRY_MEAN_JOB_SQL = f"""
SELECT f[1] AS country, AVG(CAST(f[6] AS DOUBLE)) AS mean_percentage
FROM ({_valid_sql('country_samples')}) GROUP BY 1
"""

PROVINCE_SERIES_JOB_SQL = f"""
SELECT f[8] AS province, CAST(split_part(f[2], 'T', 1) AS DATE) AS report_date, CAST(f[11] AS BIGINT) AS total_cases
FROM ({_valid_sql('province_cases')})
WHERE regexp_full_match(split_part(f[2], 'T', 1), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND TRY_CAST(split_part(f[2], 'T', 1) AS DATE) IS NOT NULL AND f[8] = (
    SELECT f[8] FROM ({_valid_sql('province_cases')})
    WHERE f[8] IS NOT NULL AND regexp_full_match(split_part(f[2], 'T', 1), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND TRY_CAST(split_part(f[2], 'T', 1) AS DATE) IS NOT NULL
    GROUP BY f[8] ORDER BY COUNT(*) DESC, f[8] LIMIT 1)
ORDER BY report_date, total_cases
"""

REGION_AVERAGES_JOB_SQL = f"""
WITH v AS ({_valid_sql('region_daily')}),
n AS (SELECT COUNT(*) // {REGIONS_PER_DAY} AS days FROM v),
s AS (
  SELECT f[5] AS region, SUM(CAST(f[8] AS BIGINT)) AS h, SUM(CAST(f[9] AS BIGINT)) AS ic,
         SUM(CAST(f[11] AS BIGINT)) AS hi, SUM(CAST(f[13] AS BIGINT)) AS np,
         arg_max(CAST(f[15] AS BIGINT), (file_name, line_no)) AS d, arg_max(CAST(f[14] AS BIGINT), (file_name, line_no)) AS r
  FROM v GROUP BY 1)
SELECT region,
       CASE WHEN days > 0 THEN CAST(h AS DOUBLE) / days END AS avg_hospitalized,
       CASE WHEN days > 0 THEN CAST(ic AS DOUBLE) / days END AS avg_intensive_care,
       CASE WHEN days > 0 THEN CAST(hi AS DOUBLE) / days END AS avg_home_isolation,
       CASE WHEN days > 0 THEN CAST(np AS DOUBLE) / days END AS avg_new_positives,
       CASE WHEN days > 0 THEN CAST(d AS DOUBLE) / days END AS avg_deaths,
       CASE WHEN days > 0 THEN CAST(r AS DOUBLE) / days END AS avg_recovered
FROM s, n ORDER BY region
"""

_PATIENT_FLAG_POSITIONS = {"intubated": 6, "pneumonia": 7, "pregnant": 9, "diabetes": 10, "copd": 11, "asthma": 12,
                           "other_disease": 13, "cardiovascular": 14, "obesity": 15, "renal": 16, "tobacco": 17}

MORTALITY_PROFILE_JOB_SQL = f"""
WITH v AS ({_valid_sql('patients')}),
d AS (SELECT CASE f[2] WHEN '1' THEN 'male' ELSE 'female' END AS sex, * FROM v
      WHERE f[6] <> '9999-99-99' AND f[2] IN ('1', '2'))
SELECT sex, AVG(CAST(f[9] AS DOUBLE)) AS avg_age,
       {', '.join(f"(CAST(COUNT(*) FILTER (WHERE f[{p + 1}] = '1') AS DOUBLE) / COUNT(*)) * 100 AS pct_{n}"
                  for n, p in _PATIENT_FLAG_POSITIONS.items() if n != 'pregnant')},
       CASE WHEN sex = 'female' THEN (CAST(COUNT(*) FILTER (WHERE f[10] = '1') AS DOUBLE) / COUNT(*)) * 100 END
         AS pct_pregnant
FROM d GROUP BY sex
"""


def _all_reports_sql() -> str:
    series = PROVINCE_SERIES_JOB_SQL.split("AND f[8] = (")[0]
    long = [f"SELECT 'province_series_job' AS report, province AS key, CAST(report_date AS VARCHAR) AS metric, NULL AS label, "
            f"CAST(MAX(total_cases) AS DOUBLE) AS value FROM ({series}) GROUP BY ALL",
            f"SELECT 'supplier_leaders_job', category, 'supplier', supplier, NULL FROM ({SUPPLIER_LEADERS_JOB_SQL})"]
    numbers = [("supplier_leaders_job", "category", ["quantity"], SUPPLIER_LEADERS_JOB_SQL), ("region_averages_job", "region", AVERAGE_COLUMNS, REGION_AVERAGES_JOB_SQL),
               ("mortality_profile_job", "sex", PROFILE_COLUMNS, MORTALITY_PROFILE_JOB_SQL), ("country_mean_job", "country", ["mean_percentage"], COUNTRY_MEAN_JOB_SQL),
               ("category_spend_job", "category", ["total_amount"], CATEGORY_SPEND_JOB_SQL)]
    long += [f"SELECT '{report}', {key}, '{c}', NULL, {c} FROM ({sql}) WHERE {c} IS NOT NULL" for report, key, columns, sql in numbers for c in columns]
    return " UNION ALL ".join(long)


ALL_REPORTS_JOB_SQL = _all_reports_sql()
