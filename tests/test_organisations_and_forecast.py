"""Organisations, forecasts, survival and reconciliation on small invented tables."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from epiframe.plans.forecast import region_forecast
from epiframe.plans.organisations import supplier_organisations
from epiframe.plans.regions import province_region_reconciliation
from epiframe.plans.survival import product_limit
from epiframe.session import new_work_folder
from epiframe.sources.tables import PROCUREMENTS, REGION_BULLETINS, read_table

SUPPLY = "supply_id long, supplier string, supplier_tax_id string, quantity long, amount double"


def plain_organisations(rows):
    """Components by merging sets, one line after the other."""
    lines, groups = {r[0]: r for r in rows}, []
    for r in lines.values():
        ids = {("name", r[1].strip().lower())} if (r[1] or "").strip() else set()
        ids |= {("tax", r[2])} if (r[2] or "").strip() else set()
        if ids:
            met = [g for g in groups if g[0] & ids]
            groups = [g for g in groups if not g[0] & ids] + [(ids.union(*[g[0] for g in met]), [r, *[x for g in met for x in g[1]]])]
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    return {min(r[0] for r in own): (len({r[1] for r in own if (r[1] or "").strip()}), len({r[2] for r in own if (r[2] or "").strip()}), len(own),
                                     total([r[3] for r in own]), total([r[4] for r in own])) for _, own in groups}


def organisations(rows, folder):
    return {r.organisation: (r.spellings, r.tax_numbers, r.lines, r.quantity, None if r.amount is None else round(r.amount, 4))
            for r in supplier_organisations(rows, folder).collect()}


def rounded(want):
    return {k: (*v[:4], None if v[4] is None else round(v[4], 4)) for k, v in want.items()}


def test_organisations_of_made_up_suppliers(spark):
    draw, rows = random.Random(1), []
    for i in range(300):
        name = draw.choice([None, "", "  ", *[f"{draw.choice(['Firm', ' firm', 'FIRM '])} {draw.randint(1, 90)}" for _ in range(9)]])
        rows.append((i, name, draw.choice([None, " ", *[f"T{draw.randint(1, 150)}" for _ in range(4)]]), draw.choice([None, 5, -2]), draw.choice([None, 1.5])))
    folder = new_work_folder(spark, "organisations-test")
    want = rounded(plain_organisations(rows))
    assert organisations(spark.createDataFrame(rows + rows[:40], SUPPLY), folder) == want and 5 < len(want) < 120
    identifiers = spark.read.parquet(f"{folder}/identifiers")
    assert identifiers.groupBy("kind", "identifier").count().where("count > 1").count() == 0
    assert identifiers.select("organisation").distinct().count() == len(want)


def test_a_chain_of_lines_is_one_organisation(spark):
    # Line i shares its name with the line before and its tax number with the line behind it.
    rows = [(5000 - i, f"n{(i + 1) // 2}", f"t{i // 2}", 1, 1.0) for i in range(1000)]
    assert organisations(spark.createDataFrame(rows, SUPPLY), new_work_folder(spark, "chain-test")) == {4001: (501, 500, 1000, 1000, 1000.0)}


def test_organisations_of_the_procurements(spark, data_root):
    table = read_table(spark, f"{data_root}/odd", PROCUREMENTS)
    rows = [tuple(r) for r in table.select("supply_id", "supplier", "supplier_tax_id", "quantity", "amount").collect()]
    assert organisations(table, new_work_folder(spark, "organisations-test")) == rounded(plain_organisations(rows))


def test_forecast_halves_the_plain_error_and_sees_no_later_bulletin(spark, data_root):
    bulletins = read_table(spark, f"{data_root}/sf0.001", REGION_BULLETINS)
    reported = defaultdict(dict)
    for r in bulletins.collect():
        reported[r.region_code][r.reported_at.date()] = r.new_positives
    last = max(day for days in reported.values() for day in days)
    for cutoff in (last - dt.timedelta(14), last - dt.timedelta(50), dt.date(2020, 6, 1)):
        found = {(r.region_code, r.day): r.forecast for r in region_forecast(bulletins, cutoff).collect()}
        assert set(found) == {(region, cutoff + dt.timedelta(i)) for region in reported for i in range(1, 15)} and min(found.values()) >= 0
        plain = {region: [v for d, v in sorted(days.items()) if d <= cutoff][-7:] for region, days in reported.items()}
        both = [(abs(value - reported[r][d]), abs(sum(plain[r]) / len(plain[r]) - reported[r][d])) for (r, d), value in found.items() if d in reported[r]]
        assert 2 * sum(own for own, _ in both) < sum(other for _, other in both)
        assert {(r.region_code, r.day): r.forecast for r in region_forecast(bulletins.where(F.to_date("reported_at") <= cutoff), cutoff).collect()} == pytest.approx(found)
    default = region_forecast(bulletins).agg(F.min("day"), F.max("day")).first()
    assert tuple(default) == (last - dt.timedelta(13), last)


def test_forecast_of_few_bulletins(spark):
    # Invented bulletins: one region with one, one with two on a day, one long silent.
    day = lambda n: dt.datetime(2020, 3, 1, 17) + dt.timedelta(n)
    rows = [(1, day(30), 50), (2, day(30), 7), (2, day(30) + dt.timedelta(hours=1), 9), *[(3, day(i), 2 ** i) for i in range(12)], (4, day(29), 0)]
    found = region_forecast(spark.createDataFrame(rows, "region_code int, reported_at timestamp_ntz, new_positives long"), day(30).date()).toPandas()
    assert len(found) == 4 * 14 and found.forecast.between(0, 10 * 2 ** 11).all()


def test_survival_with_patients_not_followed_to_the_end(spark):
    followed = [("a", 0, True), ("a", 2, False), ("a", 3, True), ("a", 3, False), ("a", 5, True), ("b", 4, False)]
    rows = product_limit(spark.createDataFrame(followed, "sex string, day int, died boolean"), "sex", "day", "died").orderBy("day").collect()
    assert [tuple(r)[:4] for r in rows] == [("a", 0, 5, 1), ("a", 3, 3, 1), ("a", 5, 1, 1)]
    assert [r.survival for r in rows] == pytest.approx([0.8, 0.8 * 2 / 3, 0.0])


def test_reconciliation_of_days_that_one_side_lacks(spark):
    # Invented counts: a revised province, an unassigned one, and days with only one side.
    reports = [(1, 10, "2020-03-01T17:00:00", 5), (1, 10, "2020-03-01T18:00:00", 4), (1, 999, "2020-03-01T17:00:00", 2), (2, 20, "2020-03-02T17:00:00", 1), (2, 21, "no date", 9)]
    bulletins = [(1, dt.datetime(2020, 3, 1, 17), 3, 1, 1), (1, dt.datetime(2020, 3, 2, 17), 3, 1, 2)]
    found = province_region_reconciliation(spark.createDataFrame(reports, "region_code int, province_code long, reported_at string, total_cases long"),
                                           spark.createDataFrame(bulletins, "region_code int, reported_at timestamp_ntz, total_positives long, recovered long, deaths long"))
    assert {tuple(r) for r in found.collect()} == {(1, dt.date(2020, 3, 1), 2, 6, 5, 1), (1, dt.date(2020, 3, 2), 0, None, 6, None), (2, dt.date(2020, 3, 2), 1, 1, None, None)}
