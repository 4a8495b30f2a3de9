"""Date and period expressions.

Feeds carry dates as text in several forms.  Every parser here is strict and
returns NULL instead of failing, so one bad value never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date_prefix(c: Column) -> Column:
    """The first ten characters of a text date-time as a date (``YYYY-MM-DD``)."""
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def parse_iso_date(c: Column) -> Column:
    """A whole ``YYYY-MM-DD`` text as a date; blank or malformed gives NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def parse_dmy(c: Column, sep: str = "/") -> Column:
    """``DD<sep>MM<sep>YYYY`` as a date; other shapes and impossible dates give NULL."""
    pattern = r"^\d{2}" + "\\" + sep + r"\d{2}" + "\\" + sep + r"\d{4}$"
    return F.when(c.rlike(pattern), F.try_to_date(c, f"dd{sep}MM{sep}yyyy"))


def open_end(c: Column) -> Column:
    """Interval end from text: blank or 9999-12-31 means open (NULL)."""
    t = F.trim(c)
    return F.when(t.isNull() | (t == "") | (t == "9999-12-31"), F.lit(None).cast("date")).otherwise(
        parse_iso_date(t)
    )


def instant_utc(c: Column) -> Column:
    """ISO-8601 text with ``Z`` or a numeric offset as a UTC wall-clock timestamp.

    Text without an offset is read as UTC.  The result does not depend on the
    session time zone: the parsed instant is rendered in UTC explicitly.
    """
    t = F.trim(c)
    zoned = F.when(t.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), t).otherwise(F.concat(t, F.lit("Z")))
    return utc_wall_clock(F.try_to_timestamp(zoned))


def utc_instant(wall_clock_utc: Column) -> Column:
    """A UTC wall-clock timestamp (without zone) as the instant it names, whatever the session zone."""
    return F.concat(wall_clock_utc.cast("string"), F.lit("Z")).cast("timestamp")


def utc_wall_clock(instant: Column) -> Column:
    """An instant as UTC wall-clock time (without zone), whatever the session zone."""
    # An hour that the session's clock shows twice would be lost on the way over its wall clock.
    since = F.make_dt_interval(secs=(F.unix_micros(instant.cast("timestamp")).cast("decimal(18,0)") / 1000000).cast("decimal(18,6)"))
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def period_month(period: Column) -> Column:
    """Month part of a ``YYYYMM`` period."""
    return F.pmod(period, F.lit(100))


def period_is_valid(period: Column) -> Column:
    m = period_month(period)
    return (m >= 1) & (m <= 12)


def period_start(period: Column) -> Column:
    """First day of a ``YYYYMM`` period, NULL when the month is outside 1-12."""
    return F.when(
        period_is_valid(period),
        F.make_date((period / 100).cast("int"), period_month(period), F.lit(1)),
    )


def period_index(period: Column) -> Column:
    """Months since year 0; consecutive valid periods differ by one."""
    return (period / 100).cast("int") * 12 + period_month(period) - 1


def month_range(start: str, end: str) -> Column:
    """Array of the first days of every month from start to end inclusive."""
    return F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 month"))
