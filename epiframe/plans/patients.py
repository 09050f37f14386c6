"""Patient registry reports: the deceased profile, current record state, units and outcomes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.expressions import (DATE_PATTERN, NO_DEATH_SENTINEL, count_where, deceased, flag_set,
                                            ntz_epoch_micros, percent, sex_label)
from epiframe.operators.aggregates import collect_metric_vector, flag_prevalence_columns
from epiframe.operators.dedup import consecutive_changes, count_distinct_rows, distinct_rows, latest_by_key, latest_value
from epiframe.operators.sketches import approx_distinct_by_key, approx_quantiles
from epiframe.operators.transforms import stack_metrics

# Conditions profiled among the deceased, in their reporting order; pregnancy is reported for
# females only and comes last.
PROFILE_FLAGS = ["intubated", "pneumonia", "diabetes", "copd", "asthma", "other_disease",
                 "cardiovascular", "obesity", "renal", "tobacco", "pregnant"]
PROFILE_COLUMNS = ["avg_age"] + [f"pct_{f}" for f in PROFILE_FLAGS]
# Conditions whose co-occurrence among the deceased is counted, in pair order.
COMORBIDITIES = ["diabetes", "copd", "asthma", "other_disease", "cardiovascular", "obesity", "renal", "tobacco"]


def deceased_cohorts(patient_records: DataFrame) -> DataFrame:
    """Rows of deceased patients of known sex, labelled 'male' (code 1) or 'female' (code 2)."""
    return (patient_records.where(deceased("date_died") & F.col("sex").isin("1", "2"))
            .withColumn("sex", sex_label("sex")))


def mortality_profile_by_sex(patient_records: DataFrame) -> DataFrame:
    """Among the deceased of each sex: mean age and the percentage with each condition.

    Every row counts, repeats included.  A percentage is (rows with code '1' / cohort rows) x 100,
    so unknown codes stay in the denominator and a condition nobody has gives 0.0; pregnancy is
    NULL for males.  One scan and one grouped aggregate for all twelve metrics.
    """
    rows = deceased_cohorts(patient_records)
    aggs = [F.avg(F.col("age").cast("double")).alias("avg_age")]
    aggs += flag_prevalence_columns(PROFILE_FLAGS, F.count(F.lit(1)))
    out = rows.groupBy("sex").agg(*aggs)
    return out.withColumn("pct_pregnant", F.when(F.col("sex") == "female", F.col("pct_pregnant")))


def _pct_sql(flag: str) -> str:
    return f"(CAST(COUNT(*) FILTER (WHERE {flag} = '1') AS DOUBLE) / COUNT(*)) * 100 AS pct_{flag}"


MORTALITY_PROFILE_BY_SEX_SQL = f"""
WITH d AS (
  SELECT CASE sex WHEN '1' THEN 'male' ELSE 'female' END AS sex, * EXCLUDE (sex)
  FROM patient_records
  WHERE (date_died IS NULL OR date_died <> '{NO_DEATH_SENTINEL}') AND sex IN ('1', '2'))
SELECT sex, AVG(age) AS avg_age, {', '.join(_pct_sql(f) for f in PROFILE_FLAGS[:-1])},
       CASE WHEN sex = 'female' THEN (CAST(COUNT(*) FILTER (WHERE pregnant = '1') AS DOUBLE) / COUNT(*)) * 100
       END AS pct_pregnant
FROM d GROUP BY sex
"""


def mortality_metric_vector(patient_records: DataFrame) -> DataFrame:
    """Each sex's profile as one ordered array: 11 values for male, 12 for female (pregnancy last)."""
    profile = mortality_profile_by_sex(patient_records)
    return collect_metric_vector(profile, "sex", PROFILE_COLUMNS,
                                 optional={"pct_pregnant": F.col("sex") == "female"})


def mortality_profile_by_state(patient_records: DataFrame) -> DataFrame:
    """The deceased profile per state of residence and sex (four conditions)."""
    flags = ["diabetes", "obesity", "renal", "pneumonia"]
    n = F.count(F.lit(1))
    return (deceased_cohorts(patient_records).groupBy("state_code", "sex")
            .agg(n.alias("deceased"), F.avg(F.col("age").cast("double")).alias("avg_age"),
                 *flag_prevalence_columns(flags, n)))


MORTALITY_PROFILE_BY_STATE_SQL = f"""
SELECT state_code, CASE sex WHEN '1' THEN 'male' ELSE 'female' END AS sex, COUNT(*) AS deceased,
       AVG(age) AS avg_age, {', '.join(_pct_sql(f) for f in ['diabetes', 'obesity', 'renal', 'pneumonia'])}
FROM patient_records
WHERE (date_died IS NULL OR date_died <> '{NO_DEATH_SENTINEL}') AND sex IN ('1', '2')
GROUP BY 1, 2
"""


def distinct_patient_rows(patient_records: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per distinct combination of all columns (NULLs equal to NULLs)."""
    return distinct_rows(patient_records, count_as="copies" if with_copies else None)


def distinct_patient_rows_summary(patient_records: DataFrame) -> DataFrame:
    """``distinct_patient_rows`` shown as record_id, updated_at and the copies each row stands for."""
    return count_distinct_rows(patient_records, ["record_id", "updated_at"], "copies")


DISTINCT_PATIENT_ROWS_SQL = """
SELECT record_id, updated_at, COUNT(*) AS copies FROM patient_records GROUP BY ALL
"""


def latest_patient_records(patient_records: DataFrame) -> DataFrame:
    """Current state of the registry: per record_id the row of its latest publication.

    Rows sharing record_id and updated_at are identical, so repeats collapse.  Adds ``died``.
    """
    current = latest_by_key(patient_records, ["record_id"], "updated_at")
    return current.withColumn("died", deceased("date_died"))


def latest_patient_records_summary(patient_records: DataFrame) -> DataFrame:
    return latest_patient_records(patient_records).select("record_id", "updated_at", "date_died", "icu", "died")


_LATEST_SQL = """
  SELECT * FROM patient_records
  QUALIFY ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1
"""

LATEST_PATIENT_RECORDS_SQL = f"""
SELECT record_id, updated_at, date_died, icu,
       (date_died IS NULL OR date_died <> '{NO_DEATH_SENTINEL}') AS died
FROM ({_LATEST_SQL})
"""


def patient_record_changes(patient_records: DataFrame) -> DataFrame:
    """Consecutive publications of a record whose death date or ICU flag changed."""
    versions = distinct_rows(patient_records.select("record_id", "updated_at", "date_died", "icu"), within="record_id")
    return consecutive_changes(versions, "record_id", "updated_at", ["date_died", "icu"])


PATIENT_RECORD_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT record_id, updated_at, date_died, icu FROM patient_records),
l AS (
  SELECT record_id, LAG(updated_at) OVER w AS previous_updated_at, updated_at,
         LAG(date_died) OVER w AS old_date_died, date_died AS new_date_died,
         LAG(icu) OVER w AS old_icu, icu AS new_icu
  FROM v WINDOW w AS (PARTITION BY record_id ORDER BY updated_at))
SELECT * FROM l
WHERE previous_updated_at IS NOT NULL
  AND (old_date_died IS DISTINCT FROM new_date_died OR old_icu IS DISTINCT FROM new_icu)
"""


def _current(patient_records: DataFrame, columns: list[str]) -> DataFrame:
    """Current rows of the registry restricted to ``columns`` (pruned before the shuffle)."""
    keep = list(dict.fromkeys(["record_id", "updated_at", *columns]))
    return latest_by_key(patient_records.select(*keep), ["record_id"], "updated_at")


def current_conditions(patient_records: DataFrame, flags: list[str]) -> DataFrame:
    """Current records with sex '1' or '2' and age 0-119: ``record_id``, ``age``, and whether ``female``, ``died`` and each of ``flags``.

    All of a record but its id fits one number while the latest publication is sought.
    """
    yes = {"female": F.col("sex") == "2", "died": deceased("date_died"), **{c: flag_set(c) for c in flags}}
    code = F.col("age").cast("bigint") * (1 << len(yes))
    for bit, is_set in enumerate(yes.values()):
        code = code + F.when(is_set, F.lit(1 << bit)).otherwise(0)
    known = F.when(F.col("sex").isin("1", "2") & F.col("age").between(0, 119), code)
    current = latest_value(patient_records, ["record_id"], ntz_epoch_micros("updated_at"), known, "_code").where("_code IS NOT NULL")
    return current.select("record_id", F.shiftright("_code", len(yes)).alias("age"),
                          *[(F.col("_code").bitwiseAND(1 << bit) != 0).alias(c) for bit, c in enumerate(yes)])


def deaths_per_day_by_sex(patient_records: DataFrame) -> DataFrame:
    """Daily deaths by sex from the current registry; only real YYYY-MM-DD death dates count."""
    cur = _current(patient_records, ["sex", "date_died"])
    day = F.when(F.col("date_died").rlike(DATE_PATTERN),
                 F.try_to_timestamp(F.col("date_died"), F.lit("yyyy-MM-dd")).cast("date"))
    return (cur.select(day.alias("day"), sex_label("sex", "unknown").alias("sex"))
            .where(F.col("day").isNotNull())
            .groupBy("day", "sex").agg(F.count(F.lit(1)).alias("deaths")))


DEATHS_PER_DAY_BY_SEX_SQL = f"""
SELECT TRY_CAST(date_died AS DATE) AS day,
       CASE sex WHEN '1' THEN 'male' WHEN '2' THEN 'female' ELSE 'unknown' END AS sex, COUNT(*) AS deaths
FROM ({_LATEST_SQL})
WHERE regexp_matches(date_died, '{DATE_PATTERN}') AND TRY_CAST(date_died AS DATE) IS NOT NULL
GROUP BY 1, 2
"""


def fatality_by_age_band(patient_records: DataFrame) -> DataFrame:
    """Case fatality per ten-year age band and sex among current positive patients aged 0-119."""
    cur = _current(patient_records, ["sex", "date_died", "test_result", "age"])
    rows = cur.where((F.col("test_result") == "1") & F.col("age").between(0, 119))
    n = F.count(F.lit(1))
    deaths = count_where(deceased("date_died"))
    return (rows.groupBy((F.floor(F.col("age") / 10) * 10).cast("bigint").alias("age_band"),
                         sex_label("sex", "unknown").alias("sex"))
            .agg(n.alias("cases"), deaths.alias("deaths"), percent(deaths, n).alias("fatality_pct")))


FATALITY_BY_AGE_BAND_SQL = f"""
SELECT CAST((age // 10) * 10 AS BIGINT) AS age_band,
       CASE sex WHEN '1' THEN 'male' WHEN '2' THEN 'female' ELSE 'unknown' END AS sex,
       COUNT(*) AS cases,
       COUNT(*) FILTER (WHERE date_died IS NULL OR date_died <> '{NO_DEATH_SENTINEL}') AS deaths,
       (CAST(COUNT(*) FILTER (WHERE date_died IS NULL OR date_died <> '{NO_DEATH_SENTINEL}') AS DOUBLE)
         / COUNT(*)) * 100 AS fatality_pct
FROM ({_LATEST_SQL})
WHERE test_result = '1' AND age BETWEEN 0 AND 119
GROUP BY 1, 2
"""


def comorbidity_pairs_deceased(patient_records: DataFrame) -> DataFrame:
    """How often each pair of conditions occurs together among the current deceased.

    One aggregate computes all 28 pair counts as columns (no per-row explosion), then a ``stack``
    generator reshapes the single result row into one row per pair.
    """
    cur = _current(patient_records, ["date_died", *COMORBIDITIES]).where(deceased("date_died"))
    pairs = list(combinations(COMORBIDITIES, 2))
    aggs = [F.count(F.lit(1)).alias("_deceased")]
    aggs += [F.expr(f"count_if({a} <=> '1' AND {b} <=> '1')").alias(f"{a}__{b}") for a, b in pairs]
    wide = cur.agg(*aggs)
    entries = ", ".join(f"'{a}', '{b}', {a}__{b}" for a, b in pairs)
    long = wide.select("_deceased", F.expr(f"stack({len(pairs)}, {entries}) AS (condition_a, condition_b, patients)"))
    return (long.select("condition_a", "condition_b", "patients",
                        percent(F.col("patients"), F.col("_deceased")).alias("pct"))
            .where(F.col("patients") > 0))


def _pairs_sql() -> str:
    parts = []
    for a, b in combinations(COMORBIDITIES, 2):
        parts.append(f"SELECT '{a}' AS condition_a, '{b}' AS condition_b, "
                     f"COUNT(*) FILTER (WHERE {a} = '1' AND {b} = '1') AS patients, "
                     f"(CAST(COUNT(*) FILTER (WHERE {a} = '1' AND {b} = '1') AS DOUBLE) / COUNT(*)) * 100 AS pct "
                     f"FROM d")
    return "\nUNION ALL ".join(parts)


COMORBIDITY_PAIRS_DECEASED_SQL = f"""
WITH d AS (SELECT * FROM ({_LATEST_SQL}) WHERE date_died IS NULL OR date_died <> '{NO_DEATH_SENTINEL}'),
p AS ({_pairs_sql()})
SELECT * FROM p WHERE patients > 0
"""


def mortality_by_unit(patient_records: DataFrame) -> DataFrame:
    """Records, deaths, hospitalised and death rate per medical unit of the current registry.

    The unit holding a tenth of all rows is combined on the map side before the shuffle.
    """
    cur = _current(patient_records, ["unit_id", "date_died", "patient_type"])
    n = F.count(F.lit(1))
    deaths = count_where(deceased("date_died"))
    return (cur.groupBy("unit_id")
            .agg(n.alias("records"), deaths.alias("deaths"),
                 count_where(F.col("patient_type") == "2").alias("hospitalised"),
                 percent(deaths, n).alias("death_pct")))


MORTALITY_BY_UNIT_SQL = f"""
SELECT unit_id, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE date_died IS NULL OR date_died <> '{NO_DEATH_SENTINEL}') AS deaths,
       COUNT(*) FILTER (WHERE patient_type = '2') AS hospitalised,
       (CAST(COUNT(*) FILTER (WHERE date_died IS NULL OR date_died <> '{NO_DEATH_SENTINEL}') AS DOUBLE)
         / COUNT(*)) * 100 AS death_pct
FROM ({_LATEST_SQL}) GROUP BY unit_id
"""


def top_units_by_deaths(patient_records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` units with the most deaths, ties to the smaller unit_id; ranks 1 to k.

    The ordered limit is a top-k: each partition keeps its best k before they are merged.
    """
    top = mortality_by_unit(patient_records).orderBy(F.col("deaths").desc(), F.col("unit_id")).limit(k)
    w = Window.orderBy(F.col("deaths").desc(), F.col("unit_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "unit_id", "deaths")


TOP_UNITS_BY_DEATHS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY deaths DESC, unit_id) AS INTEGER) AS rank, unit_id, deaths
FROM ({MORTALITY_BY_UNIT_SQL}) ORDER BY deaths DESC, unit_id LIMIT 10
"""


def approx_age_quantiles_deceased(patient_records: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of age among the deceased, by sex."""
    rows = deceased_cohorts(patient_records).select("sex", F.col("age").cast("bigint").alias("age"))
    return approx_quantiles(rows, ["sex"], "age", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})


def approx_records_per_unit(patient_records: DataFrame) -> DataFrame:
    """Estimated distinct record_id values per medical unit (theta sketch per unit)."""
    return approx_distinct_by_key(patient_records, "unit_id", "record_id", "records")


def stack_profile(profile: DataFrame) -> DataFrame:
    """The profile in long form, one row per sex and non-NULL metric, in the declared order."""
    return stack_metrics(profile, "sex", [(c, c) for c in PROFILE_COLUMNS]).where(F.col("value").isNotNull())


MORTALITY_METRIC_VECTOR_SQL = f"""
SELECT sex, CASE WHEN sex = 'female'
                 THEN list_append([{', '.join(PROFILE_COLUMNS[:-1])}], pct_pregnant)
                 ELSE [{', '.join(PROFILE_COLUMNS[:-1])}] END AS metrics
FROM ({MORTALITY_PROFILE_BY_SEX_SQL})
"""
