"""The five comma-separated layouts of the landing folders, by field position (0-based).

Quotes carry no meaning in these files, so a field containing a comma shifts later positions;
a line is only usable if it has at least ``min_fields`` fields and its used numeric fields parse.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Layout:
    name: str
    min_fields: int
    has_header: bool
    # (position, column name, Spark type) of the fields a job reads.
    fields: tuple[tuple[int, str, str], ...]
    integer_fields: tuple[int, ...] = ()
    decimal_fields: tuple[int, ...] = ()
    # Fields that must start with a YYYY-MM-DD date before their first 'T'.
    date_fields: tuple[int, ...] = field(default=())

    def with_dates(self, *positions: int) -> Layout:
        return replace(self, date_fields=tuple(positions))


SUPPLIES = Layout(
    "supplies", 20, False,
    ((0, "supplier", "string"), (5, "category", "string"), (17, "quantity", "bigint"), (19, "amount", "double")),
    integer_fields=(17,), decimal_fields=(19,))

PROVINCE_CASES = Layout(
    "province_cases", 11, False,
    ((1, "reported_at", "string"), (7, "province", "string"), (10, "total_cases", "bigint")),
    integer_fields=(10,))

REGION_DAILY = Layout(
    "region_daily", 15, True,
    ((4, "region", "string"), (7, "hospitalized", "bigint"), (8, "intensive_care", "bigint"),
     (10, "home_isolation", "bigint"), (12, "new_positives", "bigint"), (13, "recovered", "bigint"),
     (14, "deaths", "bigint")),
    integer_fields=(7, 8, 10, 12, 13, 14))

PATIENTS = Layout(
    "patients", 18, True,
    ((1, "sex", "string"), (5, "date_died", "string"), (6, "intubated", "string"), (7, "pneumonia", "string"),
     (8, "age", "bigint"), (9, "pregnant", "string"), (10, "diabetes", "string"), (11, "copd", "string"),
     (12, "asthma", "string"), (13, "other_disease", "string"), (14, "cardiovascular", "string"),
     (15, "obesity", "string"), (16, "renal", "string"), (17, "tobacco", "string")),
    integer_fields=(8,))

COUNTRY_SAMPLES = Layout(
    "country_samples", 6, False,
    ((0, "country", "string"), (5, "percentage", "double")),
    decimal_fields=(5,))

LAYOUTS = {layout.name: layout for layout in (SUPPLIES, PROVINCE_CASES, REGION_DAILY, PATIENTS, COUNTRY_SAMPLES)}
