"""Calendar labels and date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_text(d: Column) -> Column:
    """'01' to '12'."""
    return F.date_format(d, "MM")


def year_text(d: Column) -> Column:
    """The calendar year as text."""
    return F.date_format(d, "yyyy")


def day_name(d: Column) -> Column:
    """English day name, space-padded to nine characters ('Monday   ')."""
    return F.rpad(F.date_format(d, "EEEE"), 9, " ")


def day_number_text(d: Column) -> Column:
    """Day of the week, Sunday '1' to Saturday '7'."""
    return F.dayofweek(d).cast("string")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(d)


def iso_day_of_week(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(d) + 1


def is_week_day(d: Column) -> Column:
    """0 on Saturdays and Sundays, else 1."""
    return F.when(iso_day_of_week(d).isin(6, 7), F.lit(0)).otherwise(F.lit(1))


def month_label(d: Column) -> Column:
    """'yyyy-MM' of a date; NULL for NULL."""
    return F.date_format(d, "yyyy-MM")


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, F.weekday(d))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_text(ts: Column) -> Column:
    """An instant in UTC as 'yyyy-MM-dd HH:mm:ss', cut to whole seconds."""
    secs = F.unix_seconds(ts)
    day_secs = F.pmod(secs, F.lit(86400))
    return F.format_string(
        "%s %02d:%02d:%02d", utc_date(ts).cast("string"),
        (day_secs / 3600).cast("int"), ((day_secs % 3600) / 60).cast("int"),
        (day_secs % 60).cast("int"))
