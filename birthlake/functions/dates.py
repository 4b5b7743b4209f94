"""Monthly calendars and run identifiers."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_calendar(start_date: Column, end_date: Column) -> Column:
    """Return an array of month starts from `start_date` to `end_date` inclusive, or null if there are none."""
    first_month = F.add_months(month_start(F.date_sub(start_date, 1)), 1)
    month_diff = (
        (F.year(end_date) - F.year(first_month)) * 12
        + F.month(end_date)
        - F.month(first_month)
    )
    return F.when(
        month_diff >= 0,
        F.transform(
            F.sequence(F.lit(0), month_diff),
            lambda offset: F.add_months(first_month, offset),
        ),
    )


def generate_run_id(started_at: datetime | None = None) -> str:
    """Generate a run ID from `started_at`, which defaults to now. IDs sort chronologically."""
    return (started_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")
