"""Column expressions.  All are built-in Spark expressions, so they stay in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date written in place of a death date when the patient has not died.
NO_DEATH_SENTINEL = "9999-99-99"
# Flag code meaning "yes" in the registry.
FLAG_YES = "1"
# Sex codes of the registry and the cohort labels they map to.
SEX_LABELS = {"1": "male", "2": "female"}

# Date written as YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def deceased(date_died: str | Column = "date_died") -> Column:
    """True unless the death date is exactly the no-death sentinel; empty and NULL count as deaths."""
    c = F.col(date_died) if isinstance(date_died, str) else date_died
    return ~c.eqNullSafe(F.lit(NO_DEATH_SENTINEL))


def flag_set(column: str | Column, yes: str = FLAG_YES) -> Column:
    """True when the code is exactly ``yes``; every other code, NULL included, is false."""
    c = F.col(column) if isinstance(column, str) else column
    return c.eqNullSafe(F.lit(yes))


def sex_label(sex: str | Column = "sex", other: str | None = None) -> Column:
    """'male' for code 1, 'female' for code 2, ``other`` (NULL by default) for anything else."""
    c = F.col(sex) if isinstance(sex, str) else sex
    expr = F.when(c == "1", F.lit("male")).when(c == "2", F.lit("female"))
    return expr.otherwise(F.lit(other)) if other is not None else expr


def count_where(predicate: Column) -> Column:
    """Number of rows where ``predicate`` holds (NULL counts as false)."""
    return F.count_if(predicate)


def percent(part: Column, whole: Column) -> Column:
    """``(part / whole) * 100`` in that order, as a double; NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * 100.0


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def iso_date(text: str | Column) -> Column:
    """The date when the whole text is a valid YYYY-MM-DD date, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DATE_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def date_before_t(text: str | Column) -> Column:
    """The calendar date written before the first 'T' of an ISO local timestamp, with no zone shift.

    NULL when that part is not a valid YYYY-MM-DD date.
    """
    c = F.col(text) if isinstance(text, str) else text
    head = F.substring_index(c, "T", 1)
    return F.when(head.rlike(DATE_PATTERN), F.try_to_timestamp(head, F.lit("yyyy-MM-dd")).cast("date"))


def java_double_text(value: Column) -> Column:
    """Shortest text that reads back to the same double, with at least one fractional digit and
    scientific notation from 10^7 up (``1299200.0``, ``3.4E7``): the JVM's rendering of a double."""
    return value.cast("double").cast("string")


def plain_decimal_text(value: Column) -> Column:
    """Shortest round-trip digits of a double written without an exponent, keeping at least one
    fractional digit (``34000000.5``, ``40.0``, ``0.00001``).

    The digits are those of the JVM's text; for numbers that it writes with an exponent, the point is
    moved.  Infinity and NaN keep their names.
    """
    return without_exponent(value.cast("double").cast("string"))


def without_exponent(text: Column) -> Column:
    """The JVM's text of a double with its exponent, if any, worked into the digits."""
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_extract(text, r"^-?([0-9])[.]([0-9]+)E", 1)
    fraction = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9])[.]([0-9]+)E", 2), r"^0\z", "")
    power, digits = F.regexp_extract(text, r"E(-?[0-9]+)\z", 1).try_cast("int"), F.concat(mantissa, fraction)
    after = F.substr(digits, power + 2)
    large = F.concat(F.rpad(F.left(digits, power + 1), power + 1, F.lit("0")), F.lit("."), F.when(after == "", F.lit("0")).otherwise(after))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(sign, F.when(power > 0, large).otherwise(small)))


# Zone-less timestamps in the tables are UTC wall-clock times.  These conversions go through epoch
# microseconds with zone-free arithmetic, so they give the same instants in any session time zone.
def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a zone-less UTC timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), c.cast("timestamp_ntz"))


def ntz_to_instant(ts: str | Column) -> Column:
    """A zone-less UTC timestamp as a zoned instant (what watermarks and windows need)."""
    return F.timestamp_micros(ntz_epoch_micros(ts))


def instant_to_ntz(instant: Column) -> Column:
    """A zoned instant as a zone-less UTC timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())
