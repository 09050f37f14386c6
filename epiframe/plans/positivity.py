"""Laboratory positivity reports: country means, daily pooled rates, outliers and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.expressions import ntz_epoch_micros
from epiframe.operators.aggregates import mean_by_key
from epiframe.operators.dedup import one_per_key

# A sample is late when it reaches the feed more than this many seconds after it was taken.
LATE_AFTER_SECONDS = 3600
# Largest disagreement tolerated between a sample's percentage and its own counts.
PERCENTAGE_TOLERANCE = 0.01


def country_mean_percentage(positivity_samples: DataFrame) -> DataFrame:
    """Unweighted mean of the non-NULL percentages per exact country; repeats count each time."""
    return mean_by_key(positivity_samples, ["country"], "percentage", "mean_percentage")


COUNTRY_MEAN_PERCENTAGE_SQL = """
SELECT country, AVG(percentage) AS mean_percentage FROM positivity_samples GROUP BY country
"""


def country_daily_positivity(positivity_samples: DataFrame) -> DataFrame:
    """Per country and sample date over distinct rows: samples, mean percentage and the pooled
    rate of positives per 100 tests (NULL when no tests)."""
    rows = one_per_key(positivity_samples.select("sample_id", "country", "sample_date", "percentage", "tests", "positives"), ["sample_id"])
    tests = F.sum(F.col("tests").cast("bigint"))
    return (rows.groupBy("country", "sample_date")
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("percentage").alias("mean_percentage"),
                 F.when(tests != 0, F.lit(100.0) * F.sum("positives").cast("double") / tests.cast("double"))
                 .alias("pooled_pct")))


COUNTRY_DAILY_POSITIVITY_SQL = """
SELECT country, sample_date, COUNT(*) AS samples, AVG(percentage) AS mean_percentage,
       CASE WHEN SUM(tests) <> 0 THEN 100.0 * CAST(SUM(positives) AS DOUBLE) / CAST(SUM(tests) AS DOUBLE) END
         AS pooled_pct
FROM (SELECT DISTINCT * FROM positivity_samples) GROUP BY country, sample_date
"""


def percentage_outliers(positivity_samples: DataFrame) -> DataFrame:
    """Samples whose percentage is impossible or disagrees with positives / tests (repeats kept)."""
    pct = F.col("percentage")
    own = F.lit(100.0) * F.col("positives").cast("double") / F.col("tests").cast("double")
    disagree = (F.col("tests") > 0) & (F.abs(pct - own) > F.lit(PERCENTAGE_TOLERANCE))
    return (positivity_samples.where(pct.isNotNull() & ((pct < 0) | (pct > 100) | disagree))
            .select("sample_id", "country", "percentage", "tests", "positives"))


PERCENTAGE_OUTLIERS_SQL = f"""
SELECT sample_id, country, percentage, tests, positives FROM positivity_samples
WHERE percentage IS NOT NULL AND (percentage < 0 OR percentage > 100 OR
      (tests > 0 AND abs(percentage - 100.0 * positives / tests) > {PERCENTAGE_TOLERANCE}))
"""


def late_samples(positivity_samples: DataFrame) -> DataFrame:
    """Distinct samples that reached the feed more than an hour after they were taken."""
    delay = ntz_epoch_micros("arrived_at") - ntz_epoch_micros("sampled_at")
    late = (positivity_samples.select("sample_id", "country", "sampled_at", "arrived_at", delay.alias("_delay_us"))
            .where(F.col("_delay_us") > LATE_AFTER_SECONDS * 1_000_000))
    return (one_per_key(late, ["sample_id"])
            .select("sample_id", "country", "sampled_at", "arrived_at",
                    F.floor(F.col("_delay_us") / 1_000_000).cast("bigint").alias("delay_seconds")))


LATE_SAMPLES_SQL = f"""
SELECT DISTINCT sample_id, country, sampled_at, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(sampled_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM positivity_samples
WHERE epoch_us(arrived_at) - epoch_us(sampled_at) > CAST({LATE_AFTER_SECONDS} AS BIGINT) * 1000000
"""
