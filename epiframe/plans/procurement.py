"""Procurement reports: who supplied what, how much was spent, and name hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.aggregates import argmax_by_key, sum_by_key
from epiframe.operators.dedup import one_per_key
from epiframe.operators.sketches import approx_distinct_by_key, frequent_values


def top_supplier_per_category(procurements: DataFrame) -> DataFrame:
    """Per category, the supplier with the most units in total and that total.

    Units are summed per exact (category, supplier) as 64-bit integers; rows without a supplier or
    a quantity are ignored.  Ties go to the supplier smallest in binary order, and a category with
    no positive total gives supplier '' and quantity 0.  Sorted by category.

    Plan: partial and final sum on (category, supplier), then partial and final ``min`` on category;
    the hot supplier is combined on the map side before each shuffle.
    """
    rows = (procurements.select("category", "supplier", F.col("quantity").cast("bigint").alias("quantity"))
            .where(F.col("supplier").isNotNull() & F.col("quantity").isNotNull()))
    totals = sum_by_key(rows, ["category", "supplier"], ["quantity"])
    return argmax_by_key(totals, "category", "supplier", "quantity").orderBy("category")


TOP_SUPPLIER_PER_CATEGORY_SQL = """
WITH sums AS (
  SELECT category, supplier, SUM(quantity) AS q
  FROM procurements WHERE supplier IS NOT NULL AND quantity IS NOT NULL
  GROUP BY category, supplier),
ranked AS (
  SELECT category, supplier, q,
         ROW_NUMBER() OVER (PARTITION BY category ORDER BY q DESC, supplier) AS rn
  FROM sums)
SELECT category, CASE WHEN q > 0 THEN supplier ELSE '' END AS supplier,
       CAST(GREATEST(q, 0) AS BIGINT) AS quantity
FROM ranked WHERE rn = 1 ORDER BY category
"""


def category_spend(procurements: DataFrame) -> DataFrame:
    """Total amount per exact category; donations add 0 and NULL amounts are skipped."""
    return (procurements.groupBy("category")
            .agg(F.sum(F.col("amount").cast("double")).alias("total_amount")))


CATEGORY_SPEND_SQL = """
SELECT category, SUM(amount) AS total_amount FROM procurements GROUP BY category
"""


def supplier_category_totals(procurements: DataFrame) -> DataFrame:
    """Lines, units and money per exact (category, supplier); rows without a supplier are ignored."""
    rows = procurements.where(F.col("supplier").isNotNull()).select(
        "category", "supplier", F.col("quantity").cast("bigint").alias("quantity"),
        F.col("amount").cast("double").alias("amount"))
    return (rows.groupBy("category", "supplier")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                 F.sum("amount").alias("amount")))


SUPPLIER_CATEGORY_TOTALS_SQL = """
SELECT category, supplier, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity,
       SUM(amount) AS amount
FROM procurements WHERE supplier IS NOT NULL GROUP BY category, supplier
"""


def supplier_share_of_category(procurements: DataFrame) -> DataFrame:
    """Each supplier's share of its category's positive units, and its rank in the category.

    The window runs over one row per (category, supplier), already aggregated, so a category's
    task holds its suppliers, not its lines.
    """
    totals = supplier_category_totals(procurements).where(F.col("quantity") > 0)
    by_cat = Window.partitionBy("category")
    ranked = Window.partitionBy("category").orderBy(F.col("quantity").desc(), F.col("supplier"))
    return totals.select(
        "category", "supplier", "quantity",
        (F.col("quantity").cast("double") / F.sum("quantity").over(by_cat).cast("double")).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"))


SUPPLIER_SHARE_OF_CATEGORY_SQL = """
WITH t AS (
  SELECT category, supplier, CAST(SUM(quantity) AS BIGINT) AS quantity
  FROM procurements WHERE supplier IS NOT NULL GROUP BY category, supplier)
SELECT category, supplier, quantity,
       CAST(quantity AS DOUBLE) / CAST(SUM(quantity) OVER (PARTITION BY category) AS DOUBLE) AS share,
       CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY quantity DESC, supplier) AS INTEGER) AS rank
FROM t WHERE quantity > 0
"""


def distinct_procurements(procurements: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per supply_id (rows sharing it are identical copies), all columns kept."""
    return one_per_key(procurements, ["supply_id"], count_as="copies" if with_copies else None)


def distinct_procurements_summary(procurements: DataFrame) -> DataFrame:
    """``distinct_procurements`` shown as supply_id, copies, quantity and amount."""
    return (distinct_procurements(procurements.select("supply_id", "quantity", "amount"), with_copies=True)
            .select("supply_id", "copies", "quantity", "amount"))


DISTINCT_PROCUREMENTS_SQL = """
SELECT supply_id, COUNT(*) AS copies, ANY_VALUE(quantity) AS quantity, ANY_VALUE(amount) AS amount
FROM procurements GROUP BY supply_id
"""


def category_spend_by_month(procurements: DataFrame) -> DataFrame:
    """Lines, units and money per category, order month and channel, over distinct supply lines."""
    rows = distinct_procurements(
        procurements.select("supply_id", "category", "order_date", "channel", "quantity", "amount"))
    return (rows.groupBy("category", F.trunc("order_date", "month").alias("month"), "channel")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
                 F.sum(F.col("amount").cast("double")).alias("amount")))


CATEGORY_SPEND_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT ON (supply_id) * FROM procurements)
SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month, channel,
       COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity, SUM(amount) AS amount
FROM d GROUP BY 1, 2, 3
"""

# Leading and trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def normal_name(column: str) -> F.Column:
    """A name with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(F.col(column), _EDGE_SPACE, ""))


def category_name_variants(procurements: DataFrame) -> DataFrame:
    """Category and supplier names that differ only in case or surrounding white space.

    Two aggregates: exact spellings with their row counts, then spellings per normal form.  The
    second runs over distinct spellings, not rows.
    """
    frames = []
    for kind in ("category", "supplier"):
        spellings = (procurements.where(F.col(kind).isNotNull())
                     .groupBy(F.col(kind).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(kind).alias("kind"), "name", "rows"))
        frames.append(spellings)
    spellings = frames[0].unionByName(frames[1])
    return (spellings.groupBy("kind", normal_name("name").alias("normal_form"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))
            .where(F.col("variants") >= 2))


def approx_distinct_suppliers(procurements: DataFrame) -> DataFrame:
    """Estimated number of distinct exact supplier names per category, from mergeable sketches."""
    return approx_distinct_by_key(procurements, "category", "supplier", "suppliers")


def frequent_suppliers(procurements: DataFrame, share: float = 0.01) -> DataFrame:
    """Suppliers holding at least ``share`` of all procurement lines that name a supplier."""
    return frequent_values(procurements.where(F.col("supplier").isNotNull()), "supplier", share, "lines")


CATEGORY_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT 'category' AS kind, category AS name, COUNT(*) AS rows FROM procurements
  WHERE category IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'supplier' AS kind, supplier AS name, COUNT(*) AS rows FROM procurements
  WHERE supplier IS NOT NULL GROUP BY 2)
SELECT kind, lower(regexp_replace(name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS normal_form,
       COUNT(*) AS variants, SUM(rows) AS rows
FROM s GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

FREQUENT_SUPPLIERS_SQL = """
SELECT supplier, COUNT(*) AS lines FROM procurements WHERE supplier IS NOT NULL GROUP BY supplier
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM procurements WHERE supplier IS NOT NULL)
"""


def supplier_price_outliers(procurements: DataFrame, fence: float = 3.0) -> DataFrame:
    """Purchase lines whose unit price lies far outside their category's usual range.

    Per exact category and unit, the quartiles of unit price over distinct purchase lines come
    from a mergeable quantile sketch (bounded memory however large the category); a line is an
    outlier when its price is below Q1 - fence x IQR or above Q3 + fence x IQR.  The per-category
    bounds are one row per (category, unit) and are joined back to the lines.
    """
    lines = (distinct_procurements(procurements.select("supply_id", "supplier", "category", "unit", "unit_price",
                                                       "channel"))
             .where((F.col("channel") == "purchase") & F.col("unit_price").isNotNull()))
    quartiles = (lines.groupBy("category", "unit")
                 .agg(F.percentile_approx("unit_price", [0.25, 0.75], 10000).alias("_q"), F.count(F.lit(1)).alias("lines"))
                 .select("category", "unit", "lines", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    bounds = quartiles.select("category", "unit", "lines", "q1", "q3",
                              (F.col("q1") - F.lit(fence) * iqr).alias("low"), (F.col("q3") + F.lit(fence) * iqr).alias("high"))
    return (lines.join(bounds, ["category", "unit"])
            .where((F.col("unit_price") < F.col("low")) | (F.col("unit_price") > F.col("high")))
            .select("supply_id", "supplier", "category", "unit", "unit_price", "q1", "q3"))


def category_spend_drivers(procurements: DataFrame) -> DataFrame:
    """Each category's monthly change in spending, split into a price part and a quantity part.

    Purchases are added up per category, unit and month.  Each sum stands once for its own month and once as what came before the next one,
    so a month is compared with the one before it without a join, also where one of them has no lines.  Without units in
    one of the months, the whole change counts as quantity.
    """
    bought = procurements.where("channel = 'purchase' AND quantity IS NOT NULL AND amount IS NOT NULL")
    lines = distinct_procurements(bought.select("supply_id", "category", "unit", "order_date", "quantity", "amount"))
    sums = (lines.groupBy("category", "unit", F.trunc("order_date", "month").alias("month"))
            .agg(F.sum("quantity").cast("double").alias("q"), F.sum("amount").alias("a")))
    no = F.lit(0.0)
    entries = F.array(F.struct(F.col("month"), no.alias("q0"), no.alias("a0"), F.col("q").alias("q1"), F.col("a").alias("a1")),
                      F.struct(F.add_months("month", 1).alias("month"), F.col("q").alias("q0"), F.col("a").alias("a0"), no.alias("q1"), no.alias("a1")))
    pairs = (sums.select("category", "unit", F.explode(entries).alias("e")).groupBy("category", "unit", "e.month")
             .agg(*[F.sum(f"e.{c}").alias(c) for c in ("q0", "a0", "q1", "a1")]))
    months = sums.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
    pairs = pairs.where((F.col("month") > months.agg(F.min("month")).scalar()) & (F.col("month") <= months.agg(F.max("month")).scalar()))
    q0, a0, q1, a1 = (F.col(c) for c in ("q0", "a0", "q1", "a1"))
    both = (q0 > 0) & (q1 > 0)
    price = F.when(both, (q0 + q1) / 2 * (F.try_divide(a1, q1) - F.try_divide(a0, q0))).otherwise(no)
    volume = F.when(both, (F.try_divide(a0, q0) + F.try_divide(a1, q1)) / 2 * (q1 - q0)).otherwise(a1 - a0)
    return pairs.groupBy("category", "month").agg(F.sum("a0").alias("previous_amount"), F.sum("a1").alias("amount"), F.sum(price).alias("price_effect"), F.sum(volume).alias("volume_effect"))


CATEGORY_SPEND_DRIVERS_SQL = """
WITH d AS (SELECT DISTINCT ON (supply_id) * FROM procurements WHERE channel = 'purchase' AND quantity IS NOT NULL AND amount IS NOT NULL),
s AS (SELECT category, unit, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(SUM(quantity) AS DOUBLE) AS q, SUM(amount) AS a FROM d GROUP BY ALL),
k AS (SELECT category, unit, month FROM s UNION SELECT category, unit, CAST(month + INTERVAL 1 MONTH AS DATE) FROM s),
j AS (
  SELECT k.*, COALESCE(o.q, 0) AS q0, COALESCE(o.a, 0) AS a0, COALESCE(n.q, 0) AS q1, COALESCE(n.a, 0) AS a1
  FROM k LEFT JOIN s n ON n.category IS NOT DISTINCT FROM k.category AND n.unit = k.unit AND n.month = k.month
  LEFT JOIN s o ON o.category IS NOT DISTINCT FROM k.category AND o.unit = k.unit AND o.month = k.month - INTERVAL 1 MONTH
  WHERE k.month > (SELECT MIN(month) FROM s) AND k.month <= (SELECT MAX(month) FROM s))
SELECT category, month, SUM(a0) AS previous_amount, SUM(a1) AS amount,
       SUM(CASE WHEN q0 > 0 AND q1 > 0 THEN (q0 + q1) / 2 * (a1 / q1 - a0 / q0) ELSE 0 END) AS price_effect,
       SUM(CASE WHEN q0 > 0 AND q1 > 0 THEN (a0 / q0 + a1 / q1) / 2 * (q1 - q0) ELSE a1 - a0 END) AS volume_effect
FROM j GROUP BY category, month
"""
