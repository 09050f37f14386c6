"""Province case reports: one province's series, current totals, daily increments, revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.expressions import date_before_t
from epiframe.operators.series import day_values, differences, downward_revisions
from epiframe.operators.transforms import filter_by_key

# A real province code that is also a common spelling of "missing"; it must never become NULL.
DEFAULT_PROVINCE = "NA"


def province_case_series(province_reports: DataFrame, province: str = DEFAULT_PROVINCE) -> DataFrame:
    """One province's cumulative counts, one row per report, ordered by date then count.

    The code is matched exactly (a lower-case variant does not match); repeats, same-day re-issues
    and downward revisions are all kept.  The equality reaches the Parquet scan as a pushed filter.
    """
    rows = filter_by_key(province_reports, "province_abbrev", province)
    return (rows.select(F.col("province_abbrev").alias("province"),
                        date_before_t("reported_at").alias("report_date"),
                        F.col("total_cases").cast("bigint").alias("total_cases"))
            .orderBy("report_date", "total_cases"))


PROVINCE_CASE_SERIES_SQL = f"""
SELECT province_abbrev AS province, CAST(split_part(reported_at, 'T', 1) AS DATE) AS report_date,
       total_cases
FROM province_reports WHERE province_abbrev = '{DEFAULT_PROVINCE}'
ORDER BY report_date, total_cases
"""


def latest_province_totals(province_reports: DataFrame) -> DataFrame:
    """Each province's latest report time (as text, which orders by time) and its count."""
    rows = province_reports.where(F.col("province_abbrev").isNotNull())
    latest = F.max(F.struct(F.col("reported_at"), F.col("total_cases").cast("bigint").alias("total_cases")))
    return (rows.groupBy(F.col("province_abbrev").alias("province")).agg(latest.alias("_l"))
            .select("province", F.col("_l.reported_at").alias("last_reported_at"),
                    F.col("_l.total_cases").alias("total_cases")))


LATEST_PROVINCE_TOTALS_SQL = """
SELECT province, last_reported_at, total_cases FROM (
  SELECT province_abbrev AS province, reported_at AS last_reported_at, total_cases,
         ROW_NUMBER() OVER (PARTITION BY province_abbrev ORDER BY reported_at DESC, total_cases DESC) AS rn
  FROM province_reports WHERE province_abbrev IS NOT NULL) WHERE rn = 1
"""


def province_day_totals(province_reports: DataFrame) -> DataFrame:
    """Per province and report date, the total of the day's latest report (largest if tied)."""
    rows = (province_reports.where(F.col("province_abbrev").isNotNull())
            .select(F.col("province_abbrev").alias("province"), "reported_at",
                    date_before_t("reported_at").alias("report_date"),
                    F.col("total_cases").cast("bigint").alias("total_cases")))
    return day_values(rows, ["province"], "report_date", "reported_at", ["total_cases"])


def province_daily_new_cases(province_reports: DataFrame) -> DataFrame:
    """Daily new cases per province from its cumulative series; revisions show as negatives."""
    days = province_day_totals(province_reports)
    return differences(days, ["province"], "report_date", "total_cases", "new_cases").select(
        "province", "report_date", "total_cases", "new_cases")


_DAY_TOTALS_SQL = """
  SELECT province, report_date, total_cases FROM (
    SELECT province_abbrev AS province, CAST(split_part(reported_at, 'T', 1) AS DATE) AS report_date,
           total_cases,
           ROW_NUMBER() OVER (PARTITION BY province_abbrev, split_part(reported_at, 'T', 1)
                              ORDER BY reported_at DESC, total_cases DESC) AS rn
    FROM province_reports WHERE province_abbrev IS NOT NULL) WHERE rn = 1
"""

PROVINCE_DAILY_NEW_CASES_SQL = f"""
WITH d AS ({_DAY_TOTALS_SQL})
SELECT province, report_date, total_cases,
       total_cases - COALESCE(LAG(total_cases) OVER (PARTITION BY province ORDER BY report_date), 0)
         AS new_cases
FROM d
"""


def cumulative_revisions(province_reports: DataFrame, region_bulletins: DataFrame) -> DataFrame:
    """Days on which a cumulative counter is below the series' previous day.

    Series: each province's daily total, and each region's deaths and recovered by bulletin time.
    """
    prov = downward_revisions(province_day_totals(province_reports), ["province"], "report_date", "total_cases")
    prov = prov.select(F.lit("province").alias("kind"), F.col("province").alias("name"),
                       F.lit("total_cases").alias("counter"), F.col("report_date").alias("day"),
                       "previous_value", "value")
    frames = [prov]
    for counter in ("deaths", "recovered"):
        series = region_bulletins.select(F.col("region_name").alias("name"), "reported_at",
                                         F.col(counter).cast("bigint").alias(counter))
        rev = downward_revisions(series, ["name"], "reported_at", counter)
        frames.append(rev.select(F.lit("region").alias("kind"), "name", F.lit(counter).alias("counter"),
                                 F.col("reported_at").cast("date").alias("day"), "previous_value", "value"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


CUMULATIVE_REVISIONS_SQL = f"""
WITH d AS ({_DAY_TOTALS_SQL}),
p AS (
  SELECT 'province' AS kind, province AS name, 'total_cases' AS counter, report_date AS day,
         LAG(total_cases) OVER (PARTITION BY province ORDER BY report_date) AS previous_value,
         total_cases AS value FROM d),
rd AS (
  SELECT 'region' AS kind, region_name AS name, 'deaths' AS counter, CAST(reported_at AS DATE) AS day,
         LAG(deaths) OVER (PARTITION BY region_name ORDER BY reported_at) AS previous_value,
         deaths AS value FROM region_bulletins),
rr AS (
  SELECT 'region' AS kind, region_name AS name, 'recovered' AS counter, CAST(reported_at AS DATE) AS day,
         LAG(recovered) OVER (PARTITION BY region_name ORDER BY reported_at) AS previous_value,
         recovered AS value FROM region_bulletins)
SELECT * FROM p WHERE value < previous_value
UNION ALL SELECT * FROM rd WHERE value < previous_value
UNION ALL SELECT * FROM rr WHERE value < previous_value
"""
