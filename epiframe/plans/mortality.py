"""Deaths in the registry: known late, expected from age and sex, and linked to conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.expressions import NO_DEATH_SENTINEL, deceased, iso_date
from epiframe.operators.dedup import latest_by_key
from epiframe.plans.patients import COMORBIDITIES, current_conditions


def deaths_known_by_publication(patient_records: DataFrame) -> DataFrame:
    """For each publication (a date of ``updated_at``), the deaths per day as known at that time.

    A version of a record holds from its publication until the record's next one, so it adds a death to its day at the first
    and takes it away at the second.  Only these changes per day are added up along the publications; their number
    depends on days, not on records.
    """
    versions = patient_records.select("record_id", "updated_at", F.to_date("updated_at").alias("publication"), iso_date("date_died").alias("day"))
    publications = versions.groupBy("publication").agg(F.count(F.lit(1)).alias("rows"))
    numbered = publications.select("publication", F.row_number().over(Window.orderBy("publication")).alias("number"))  # one row per date
    following = F.lead("publication").over(Window.partitionBy("record_id").orderBy("updated_at"))
    # Of copies and of several versions on a date, only the last has a later date, or none, behind it.
    held = versions.withColumn("until", following).where("day IS NOT NULL AND (until IS NULL OR until > publication)")
    changes = (held.select("day", F.explode(F.array(F.struct(F.col("publication"), F.lit(1).alias("change")), F.struct(F.col("until").alias("publication"), F.lit(-1).alias("change")))).alias("c"))
               .groupBy("day", "c.publication").agg(F.sum("c.change").alias("change")).where("publication IS NOT NULL")).join(numbered, "publication")
    along = Window.partitionBy("day").orderBy("number")
    known = changes.select("day", "number", F.sum("change").over(along).alias("deaths"), F.lead("number").over(along).alias("until"))
    last = numbered.agg(F.max("number")).scalar()
    return (known.where("deaths > 0").select("day", "deaths", F.explode(F.sequence("number", F.coalesce(F.col("until") - 1, last))).alias("number"))
            .join(numbered, "number").select("publication", "day", "deaths"))


def unit_expected_deaths(patient_records: DataFrame) -> DataFrame:
    """Each unit's deaths beside those expected from the age and sex of its patients.

    Records are counted by unit, sex and age band first; the rates of all units come from these counts.
    """
    current = latest_by_key(patient_records.select("record_id", "updated_at", "unit_id", "sex", "age", "date_died"), ["record_id"], "updated_at")
    band = F.when(F.col("age").between(0, 119), F.floor(F.col("age") / 10)).otherwise(-1)
    counts = current.groupBy("unit_id", "sex", band.alias("band")).agg(F.count(F.lit(1)).alias("records"), F.count_if(deceased()).alias("deaths"))
    rates = counts.groupBy("sex", "band").agg((F.sum("deaths") / F.sum("records")).alias("rate"))
    units = (counts.join(rates, ["sex", "band"]).groupBy("unit_id")
             .agg(F.sum("records").alias("records"), F.sum("deaths").alias("deaths"), F.sum(F.col("records") * F.col("rate")).alias("expected_deaths")))
    return units.withColumn("ratio", F.try_divide(F.col("deaths").cast("double"), "expected_deaths"))


def condition_death_odds(patient_records: DataFrame) -> DataFrame:
    """How much each condition raises the odds of dying, as it is and within groups of equal sex and age band."""
    current = current_conditions(patient_records, COMORBIDITIES)
    died, with_it = F.col("died"), {c: F.col(c) for c in COMORBIDITIES}
    counts = [F.count_if(died).alias("died"), F.count_if(~died).alias("lived")]
    counts += [F.struct(F.lit(c).alias("condition"), F.count_if(has & died).alias("a"), F.count_if(has & ~died).alias("b")).alias(c) for c, has in with_it.items()]
    groups = current.groupBy("female", F.floor(F.col("age") / 10).alias("band")).agg(*counts)
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    tables = groups.select("died", "lived", F.explode(F.array(*COMORBIDITIES)).alias("t")).select(
        "t.condition", "t.a", "t.b", (F.col("died") - F.col("t.a")).alias("c"), (F.col("lived") - F.col("t.b")).alias("d"))
    sums = [F.sum(x).alias(x) for x in "abcd"] + [F.sum(a * d / (a + b + c + d)).alias("up"), F.sum(b * c / (a + b + c + d)).alias("down")]
    return (tables.groupBy("condition").agg(*sums).where("a + b > 0")
            .select("condition", (F.col("a") + F.col("b")).alias("patients"), F.col("a").alias("deaths"), F.try_divide(a * d, b * c).alias("crude_odds_ratio"),
                    F.try_divide("up", "down").alias("adjusted_odds_ratio")))


_CURRENT = "SELECT * FROM patient_records QUALIFY ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY updated_at DESC) = 1"
_DIED = f"(date_died IS NULL OR date_died <> '{NO_DEATH_SENTINEL}')"

DEATHS_KNOWN_BY_PUBLICATION_SQL = """
WITH p AS (SELECT DISTINCT CAST(updated_at AS DATE) AS publication FROM patient_records),
v AS (
  SELECT DISTINCT record_id, updated_at, CAST(updated_at AS DATE) AS published,
         CASE WHEN regexp_full_match(date_died, '\\d{4}-\\d\\d-\\d\\d') THEN TRY_CAST(date_died AS DATE) END AS day FROM patient_records),
w AS (SELECT *, LEAD(published) OVER (PARTITION BY record_id ORDER BY updated_at) AS until FROM v)
SELECT publication, day, COUNT(*) AS deaths FROM w JOIN p ON publication >= published AND (until IS NULL OR publication < until)
WHERE day IS NOT NULL GROUP BY ALL
"""

UNIT_EXPECTED_DEATHS_SQL = f"""
WITH c AS (SELECT unit_id, sex, CASE WHEN age BETWEEN 0 AND 119 THEN age // 10 ELSE -1 END AS band, {_DIED} AS died FROM ({_CURRENT})),
r AS (SELECT *, AVG(CAST(died AS INTEGER)) OVER (PARTITION BY sex, band) AS rate FROM c)
SELECT unit_id, COUNT(*) AS records, COUNT(*) FILTER (WHERE died) AS deaths, SUM(rate) AS expected_deaths,
       CASE WHEN SUM(rate) > 0 THEN COUNT(*) FILTER (WHERE died) / SUM(rate) END AS ratio
FROM r GROUP BY unit_id
"""

CONDITION_DEATH_ODDS_SQL = f"""
WITH c AS (SELECT *, {_DIED} AS died FROM ({_CURRENT}) WHERE sex IN ('1', '2') AND age BETWEEN 0 AND 119),
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS condition, sex, age // 10 AS band, died, {c} = '1' AS has FROM c" for c in COMORBIDITIES)}),
g AS (
  SELECT condition, COUNT(*) FILTER (WHERE has AND died) AS a, COUNT(*) FILTER (WHERE has AND NOT died) AS b,
         COUNT(*) FILTER (WHERE NOT has AND died) AS c, COUNT(*) FILTER (WHERE NOT has AND NOT died) AS d, COUNT(*) AS n
  FROM l GROUP BY condition, sex, band)
SELECT condition, CAST(SUM(a + b) AS BIGINT) AS patients, CAST(SUM(a) AS BIGINT) AS deaths,
       CAST(SUM(a) AS DOUBLE) * SUM(d) / NULLIF(CAST(SUM(b) AS DOUBLE) * SUM(c), 0) AS crude_odds_ratio,
       SUM(a * d / n) / NULLIF(SUM(b * c / n), 0) AS adjusted_odds_ratio
FROM g GROUP BY condition HAVING SUM(a + b) > 0
"""
