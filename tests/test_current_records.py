"""Current patient records: how much tasks hold and shuffle, and versions that arrive late. All records are made up."""

import datetime as dt

from epiframe.plans import models, mortality, patients

CODES = ["sex", "date_died", *dict.fromkeys([*models.RISK_FLAGS, *patients.COMORBIDITIES])]


def registry(spark, versions):
    """Rows of (record, day of publication, age, codes that differ from '2')."""
    rows = [(r, dt.datetime(2021, 1, day), age, *[{"sex": "1", "date_died": "9999-99-99", **codes}.get(c, "2") for c in CODES]) for r, day, age, codes in versions]
    return spark.createDataFrame(rows, f"record_id string, updated_at timestamp_ntz, age long, {', '.join(f'{c} string' for c in CODES)}")


VERSIONS = [("0a", 3, 40, {"date_died": "2021-01-02", "diabetes": "1"}), ("0a", 1, 40, {}), ("0b", 1, 41, {"diabetes": "1", "icu": "1"}), ("0b", 1, 41, {"diabetes": "1", "icu": "1"}),
            ("0c", 1, 45, {"date_died": None, "sex": "2"}), ("0d", 2, None, {}), ("0d", 1, 50, {}), ("0e", 1, 0, {"sex": "2", "tobacco": None})]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_version_of_each_record_counts(spark):
    got = {r.record_id: (r.age, r.female, r.died, r.diabetes, r.icu, r.tobacco) for r in patients.current_conditions(registry(spark, VERSIONS), ["diabetes", "icu", "tobacco"]).collect()}
    assert got == {"0a": (40, False, True, True, False, False), "0b": (41, False, False, True, True, False), "0c": (45, True, True, False, False, False),
                   "0e": (0, True, False, False, False, False)}


def test_condition_odds_sort_no_records(spark):
    assert "SortAggregate" not in plan(mortality.condition_death_odds(registry(spark, VERSIONS)))


def test_risk_features_sort_no_records(spark):
    assert "SortAggregate" not in plan(models.risk_features(registry(spark, VERSIONS)))


def test_distinct_rows_are_counted_without_moving_them(spark):
    some = registry(spark, [*VERSIONS, ("0c", 1, 45, {"date_died": None, "sex": None}), ("0c", 1, 45, {"date_died": "2", "sex": None})])
    counted = patients.distinct_patient_rows_summary(some)
    assert sorted((r.record_id, r.updated_at.day, r.copies) for r in counted.collect()) == [
        ("0a", 1, 1), ("0a", 3, 1), ("0b", 1, 2), ("0c", 1, 1), ("0c", 1, 1), ("0c", 1, 1), ("0d", 1, 1), ("0d", 2, 1), ("0e", 1, 1)]
    assert all("asthma" not in line for line in plan(counted).splitlines() if "Exchange" in line or "HashAggregate" in line)


def test_changes_of_records_shuffle_once(spark):
    """Many records seen once or twice, some published twice without a change, and two ids (one NULL) with many copies."""
    day = lambda d: dt.datetime(2021, 1, d)
    rows = [(f"r{i}", day(1), "9999-99-99", "2") for i in range(3000)] + [(f"r{i}", day(2), None if i % 3 else "9999-99-99", "2") for i in range(0, 3000, 100)]
    often = [(k, day(d), "9999-99-99", icu) for k in ("often", None) for d, icu in ((1, "2"), (2, None), (3, None), (4, "1"))]
    columns = "record_id string, updated_at timestamp_ntz, date_died string, icu string"
    few, all_rows = (spark.createDataFrame(some, columns).repartition(3) for some in (rows + rows[:500], rows + rows[:500] + often * 50))
    want = {(f"r{i}", day(1), day(2), "9999-99-99", None, "2", "2") for i in range(0, 3000, 100) if i % 3}
    once = patients.patient_record_changes(few.localCheckpoint())
    assert plan(once).count("Exchange") == 1 and "HashAggregate" not in plan(once)
    assert sorted(map(tuple, once.collect())) == sorted(want)
    want |= {(k, day(a), day(a + 1), "9999-99-99", "9999-99-99", old, new) for k in ("often", None) for a, old, new in ((1, "2", None), (3, None, "1"))}
    found = [tuple(r) for r in patients.patient_record_changes(all_rows).collect()]
    assert len(found) == len(want) and {*found} == want
