"""Calendar columns for the reports. Weeks start on Sunday."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Downstream consumers of the visibility report filter on these values.
SUNDAY_LABEL = "SUNDAYS"
OTHER_DAY_LABEL = "OTHER DAYS"
WEEK_SEPARATOR = "- wk:"


def is_sunday(day: Column | str) -> Column:
    return F.dayofweek(day) == 1


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def week_of_month(day: Column | str) -> Column:
    """Return the week of the month, starting at 1 on its first day and incrementing on each later Sunday."""
    return (F.date_diff(day, week_start(month_start(day))) / 7).cast("int") + 1


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """Return the report's calendar columns for a date, keyed by column name."""
    week = week_of_month(day)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "week_num": week,
        "is_sunday": F.when(is_sunday(day), SUNDAY_LABEL).otherwise(OTHER_DAY_LABEL),
        "week_desc": F.concat(
            F.monthname(day), F.lit(WEEK_SEPARATOR), week.cast("string")
        ),
    }
