"""Regional bulletin reports: daily averages, latest counters, panel completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.expressions import date_before_t
from epiframe.operators.aggregates import count_periods as count_periods_op
from epiframe.operators.aggregates import rate_per_period
from epiframe.operators.series import day_values, panel_gaps
from epiframe.operators.transforms import stack_metrics

REGIONS_PER_DAY = 21

# Daily flows, summed over the panel: output name -> bulletin column.
FLOWS = {
    "avg_hospitalized": "hospitalized_with_symptoms",
    "avg_intensive_care": "intensive_care",
    "avg_home_isolation": "home_isolation",
    "avg_new_positives": "new_positives",
}
# Cumulative counters, taken at their latest bulletin: output name -> bulletin column.
COUNTERS = {"avg_deaths": "deaths", "avg_recovered": "recovered"}

AVERAGE_COLUMNS = list(FLOWS) + list(COUNTERS)
# The six metrics in their declared order, as (metric name, column of region_daily_averages).
METRIC_ORDER = [("hospitalized", "avg_hospitalized"), ("intensive_care", "avg_intensive_care"),
                ("home_isolation", "avg_home_isolation"), ("new_positives", "avg_new_positives"),
                ("deaths", "avg_deaths"), ("recovered", "avg_recovered")]


def region_daily_averages(region_bulletins: DataFrame, regions_per_day: int = REGIONS_PER_DAY) -> DataFrame:
    """Six daily averages per region, each divided by one table-wide day count.

    days = (all rows) div ``regions_per_day``, not corrected for missing days.  Flows are summed;
    deaths and recovered come from the region's latest bulletin (larger value if two tie), never the
    maximum.  days = 0 gives NULL.  One scan and one aggregate; sorted by region.
    """
    rows = region_bulletins.select(F.col("region_name").alias("region"), "reported_at",
                                   *[F.col(c).cast("bigint").alias(c) for c in {**FLOWS, **COUNTERS}.values()])
    return (rate_per_period(rows, "region", FLOWS, COUNTERS, "reported_at", regions_per_day)
            .select("region", *AVERAGE_COLUMNS).orderBy("region"))


REGION_DAILY_AVERAGES_SQL = f"""
WITH n AS (SELECT COUNT(*) // {REGIONS_PER_DAY} AS days FROM region_bulletins),
last AS (
  SELECT region_name, deaths, recovered FROM (
    SELECT region_name, deaths, recovered,
           ROW_NUMBER() OVER (PARTITION BY region_name ORDER BY reported_at DESC, deaths DESC) AS rn
    FROM region_bulletins) WHERE rn = 1),
last_r AS (
  SELECT region_name, recovered FROM (
    SELECT region_name, recovered,
           ROW_NUMBER() OVER (PARTITION BY region_name ORDER BY reported_at DESC, recovered DESC) AS rn
    FROM region_bulletins) WHERE rn = 1),
s AS (
  SELECT region_name, SUM(hospitalized_with_symptoms) AS h, SUM(intensive_care) AS ic,
         SUM(home_isolation) AS hi, SUM(new_positives) AS np
  FROM region_bulletins GROUP BY region_name)
SELECT s.region_name AS region,
       CASE WHEN days > 0 THEN CAST(h AS DOUBLE) / days END AS avg_hospitalized,
       CASE WHEN days > 0 THEN CAST(ic AS DOUBLE) / days END AS avg_intensive_care,
       CASE WHEN days > 0 THEN CAST(hi AS DOUBLE) / days END AS avg_home_isolation,
       CASE WHEN days > 0 THEN CAST(np AS DOUBLE) / days END AS avg_new_positives,
       CASE WHEN days > 0 THEN CAST(last.deaths AS DOUBLE) / days END AS avg_deaths,
       CASE WHEN days > 0 THEN CAST(last_r.recovered AS DOUBLE) / days END AS avg_recovered
FROM s JOIN last USING (region_name) JOIN last_r USING (region_name), n
ORDER BY region
"""


def count_periods(region_bulletins: DataFrame, regions_per_day: int = REGIONS_PER_DAY) -> DataFrame:
    """Row count of the panel and the number of reporting days it implies."""
    return count_periods_op(region_bulletins, regions_per_day)


COUNT_PERIODS_SQL = f"""
SELECT COUNT(*) AS row_count, COUNT(*) // {REGIONS_PER_DAY} AS days FROM region_bulletins
"""


def latest_region_counters(region_bulletins: DataFrame) -> DataFrame:
    """Per region code: name, latest bulletin time and the deaths and recovered it reports."""
    latest_d = F.max(F.struct("reported_at", "deaths")).getField("deaths")
    latest_r = F.max(F.struct("reported_at", "recovered")).getField("recovered")
    name = F.max(F.struct("reported_at", "region_name")).getField("region_name")
    return (region_bulletins.groupBy("region_code")
            .agg(name.alias("region_name"), F.max("reported_at").alias("last_reported_at"),
                 latest_d.cast("bigint").alias("deaths"), latest_r.cast("bigint").alias("recovered")))


LATEST_REGION_COUNTERS_SQL = """
SELECT region_code, arg_max(region_name, reported_at) AS region_name, MAX(reported_at) AS last_reported_at,
       arg_max(deaths, (reported_at, deaths)) AS deaths,
       arg_max(recovered, (reported_at, recovered)) AS recovered
FROM region_bulletins GROUP BY region_code
"""


def stack_region_metrics(region_bulletins: DataFrame, regions_per_day: int = REGIONS_PER_DAY) -> DataFrame:
    """The six regional averages in long form: (region, position 1-6, metric, value)."""
    return stack_metrics(region_daily_averages(region_bulletins, regions_per_day), "region", METRIC_ORDER)


def region_panel_gaps(region_bulletins: DataFrame) -> DataFrame:
    """Region-days without a bulletin between the table's first and last bulletin dates."""
    days = region_bulletins.select("region_code", F.col("reported_at").cast("date").alias("day"))
    return panel_gaps(days, "region_code", "day")


REGION_PANEL_GAPS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM (
    SELECT UNNEST(generate_series(MIN(CAST(reported_at AS DATE)), MAX(CAST(reported_at AS DATE)),
                                  INTERVAL 1 DAY)) AS d FROM region_bulletins)),
regions AS (SELECT DISTINCT region_code FROM region_bulletins)
SELECT region_code, day FROM regions, days
EXCEPT
SELECT region_code, CAST(reported_at AS DATE) FROM region_bulletins
"""


STACK_REGION_METRICS_SQL = "\nUNION ALL\n".join(
    f"SELECT region, CAST({i + 1} AS INTEGER) AS position, '{metric}' AS metric, {col} AS value "
    f"FROM ({REGION_DAILY_AVERAGES_SQL.replace('ORDER BY region', '')})"
    for i, (metric, col) in enumerate(METRIC_ORDER))


def region_rolling_pressure(region_bulletins: DataFrame, days: int = 7) -> DataFrame:
    """Per region and bulletin day: intensive-care occupancy, new positives, their rolling means over
    the region's last ``days`` bulletins, and the share of hospitalised patients in intensive care.

    The rolling frame is a window partitioned by region (one row per region and day) ordered by
    bulletin time, so each region's series is processed in one task of bounded size.
    """
    w = Window.partitionBy("region_code").orderBy("reported_at").rowsBetween(-(days - 1), 0)
    return region_bulletins.select(
        "region_code", "region_name", F.col("reported_at").cast("date").alias("day"),
        F.col("intensive_care").cast("bigint").alias("intensive_care"),
        F.col("new_positives").cast("bigint").alias("new_positives"),
        F.avg(F.col("intensive_care").cast("double")).over(w).alias("intensive_care_avg7"),
        F.avg(F.col("new_positives").cast("double")).over(w).alias("new_positives_avg7"),
        F.when(F.col("total_hospitalized") > 0,
               F.col("intensive_care").cast("double") / F.col("total_hospitalized").cast("double") * 100.0)
        .alias("icu_share_pct"))


REGION_ROLLING_PRESSURE_SQL = """
SELECT region_code, region_name, CAST(reported_at AS DATE) AS day, intensive_care, new_positives,
       AVG(CAST(intensive_care AS DOUBLE)) OVER w AS intensive_care_avg7,
       AVG(CAST(new_positives AS DOUBLE)) OVER w AS new_positives_avg7,
       CASE WHEN total_hospitalized > 0
            THEN CAST(intensive_care AS DOUBLE) / CAST(total_hospitalized AS DOUBLE) * 100.0 END AS icu_share_pct
FROM region_bulletins
WINDOW w AS (PARTITION BY region_code ORDER BY reported_at ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def province_region_reconciliation(province_reports: DataFrame, region_bulletins: DataFrame) -> DataFrame:
    """Per region and day: the provinces' case counts added up, the region's own total, and their difference.

    Both sides count with their latest report of the day (the largest if tied), and cases not yet assigned to a province count
    like one.  Days that only one side reports stay, with NULL for the other.
    """
    provinces = day_values(province_reports.withColumn("day", date_before_t("reported_at")).where("day IS NOT NULL"),
                           ["region_code", "province_code"], "day", "reported_at", ["total_cases"])
    provinces = provinces.groupBy("region_code", "day").agg(F.count(F.lit(1)).alias("provinces"), F.sum("total_cases").alias("province_cases"))
    own = region_bulletins.select("region_code", F.to_date("reported_at").alias("day"), "reported_at",
                                  (F.col("total_positives") + F.col("recovered") + F.col("deaths")).alias("region_cases"))
    own = day_values(own, ["region_code"], "day", "reported_at", ["region_cases"])
    return (provinces.join(own, ["region_code", "day"], "full_outer")
            .select("region_code", "day", F.coalesce("provinces", F.lit(0)).alias("provinces"), "province_cases", "region_cases",
                    (F.col("province_cases") - F.col("region_cases")).alias("difference")))


PROVINCE_REGION_RECONCILIATION_SQL = """
WITH p AS (
  SELECT region_code, province_code, TRY_CAST(split_part(reported_at, 'T', 1) AS DATE) AS day, total_cases
  FROM province_reports WHERE regexp_full_match(split_part(reported_at, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY region_code, province_code, day ORDER BY reported_at DESC, total_cases DESC) = 1),
s AS (SELECT region_code, day, COUNT(*) AS provinces, CAST(SUM(total_cases) AS BIGINT) AS province_cases FROM p WHERE day IS NOT NULL GROUP BY ALL),
r AS (
  SELECT region_code, CAST(reported_at AS DATE) AS day, total_positives + recovered + deaths AS region_cases FROM region_bulletins
  QUALIFY ROW_NUMBER() OVER (PARTITION BY region_code, day ORDER BY reported_at DESC, region_cases DESC) = 1)
SELECT region_code, day, COALESCE(provinces, 0) AS provinces, province_cases, region_cases, province_cases - region_cases AS difference
FROM s FULL JOIN r USING (region_code, day)
"""
