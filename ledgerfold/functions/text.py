"""Text normalization. Trimming removes only leading and trailing spaces, not tabs or non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim, upper


def normalize_code(column: str) -> Column:
    """Trim and uppercase a type, status or similar code."""
    return upper(trim(column))


def replace_non_digits(column: str, filler: str = "") -> Column:
    """Replace every character other than 0-9 with `filler`."""
    return regexp_replace(column, "[^0-9]", filler)
