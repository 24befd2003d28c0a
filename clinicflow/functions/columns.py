"""Column expressions shared by the datasets.

All are built-in Spark expressions, so they stay inside whole-stage code generation; none runs Python
per row.
"""

from __future__ import annotations

import datetime as dt

from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MORNING = "Morning"
AFTERNOON = "Afternoon"

DATE_TEXT = "dd-MM-yyyy"
DATETIME_TEXT = "dd-MM-yyyy HH:mm"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL (no trimming)."""
    return F.concat(col(first), F.lit(" "), col(last))


def day_period(ts: Column | str) -> Column:
    """'Morning' when the wall-clock hour is below 12, else 'Afternoon' (noon, evening, 23:30)."""
    return F.when(F.hour(col(ts)) < 12, F.lit(MORNING)).otherwise(F.lit(AFTERNOON))


def date_text(d: Column | str) -> Column:
    """A date as 'dd-MM-yyyy'."""
    return F.date_format(col(d), DATE_TEXT)


def datetime_text(ts: Column | str) -> Column:
    """A wall-clock timestamp as 'dd-MM-yyyy HH:mm' on a 24-hour clock, seconds dropped."""
    return F.date_format(col(ts), DATETIME_TEXT)


def ratio_half_away(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """num / den rounded half away from zero to `places` decimals, computed exactly.

    `num` and `den` are integral. Averages of large groups must not pass through a double or through
    Spark's six-place decimal division, either of which can tip a value that lies just below a half
    over it. Here the quotient is formed in 38-digit decimals as floor((2|n|*10^p + d) / 2d), whose
    subtraction of the remainder makes the division exact. Returns a double; NULL when den is 0 or
    NULL.
    """
    n, d = col(num), col(den)
    big_n = F.abs(n).cast("decimal(38,0)") * F.lit(10**places).cast("decimal(38,0)")
    big_d = d.cast("decimal(38,0)")
    top = big_n * 2 + big_d
    bottom = big_d * 2
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    value = F.signum(n) * quotient.cast("double") / F.lit(float(10**places))
    return F.when(d > 0, value)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end of two zone-less timestamps; negative when end is earlier."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from start to end, rounded half away from zero to 2 places; NULL without an end."""
    return ratio_half_away(seconds_between(start, end), F.lit(60), 2)


def duration_centiminutes(start: Column | str, end: Column | str) -> Column:
    """The rounded duration of `duration_minutes` in hundredths of a minute, as an exact long."""
    secs = seconds_between(start, end)
    top = F.abs(secs) * 200 + 60
    return (F.signum(secs).cast("long") * ((top - F.pmod(top, F.lit(120))) / 120).cast("long")).cast("long")


def completed_years(born: Column | str, as_of: Column | str) -> Column:
    """Whole years from `born` to `as_of`: a birthday not yet reached this year does not count."""
    b, a = col(born), col(as_of)
    not_yet = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return F.year(a) - F.year(b) - F.when(not_yet, 1).otherwise(0)


def as_date(value: dt.date | str | None) -> Column:
    """A date literal; None means the query's current date."""
    if value is None:
        return F.current_date()
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def distinct_bills(billing: DataFrame) -> DataFrame:
    """Billing with each re-exported bill once.

    Rows that share a billingid are identical copies, so one per billingid is kept. The shuffle is on
    billingid, which is near-unique, so no task receives a hot key.
    """
    return billing.dropDuplicates(["billingid"])


def distinct_medications(medications: DataFrame) -> DataFrame:
    """The medication catalog with each twice-loaded row once (rows sharing an id are copies)."""
    return medications.dropDuplicates(["medicationid"])


def above(amount: Column, threshold: float | int | str) -> Column:
    """Whether an amount in whole cents is strictly above `threshold`, which may be finer than a cent.

    The threshold is cut to the cent below it, which changes no comparison and keeps the filter in the scan.
    """
    cents = Decimal(str(threshold)).quantize(Decimal("0.01"), rounding=ROUND_FLOOR)
    return amount > F.lit(cents).cast("decimal(20,2)" if abs(cents) >= 10**8 else "decimal(10,2)")
