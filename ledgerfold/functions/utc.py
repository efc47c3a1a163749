"""UTC date and time helpers that are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_seconds, trunc, unix_date

from ledgerfold.functions.sql import identifier


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def today(timestamp: datetime) -> date:
    """Return the UTC date of a datetime."""
    return timestamp.astimezone(timezone.utc).date()


def day(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({identifier(column)}) / 86400)))"
    )


def month(column: str) -> Column:
    """Truncate a timestamp column to the first day of its UTC month."""
    return trunc(day(column), "month")


def hour(column: str) -> Column:
    """Return the UTC hour (0-23) of a timestamp column."""
    return expr(f"int(pmod(unix_seconds({identifier(column)}), 86400) div 3600)")


def midnight(date_column: Column) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date_column).cast("bigint") * 86400)
