"""Parsers from raw text to codes, numbers and dates. Invalid values return null instead of raising an error.

The input does not need cleaning first: the parsers read only digits, and missing-value markers contain none.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType

from birthlake.functions.text import digits_only, empty_to_null, matches_format
from birthlake.registry import PLACEHOLDER_FACILITIES


def municipality_code(value: Column) -> Column:
    """Return the first six digits, or null if there are fewer. Drops the check digit of a seven-digit code."""
    digits = digits_only(value)
    return F.when(F.length(digits) >= 6, F.substring(digits, 1, 6))


def facility_code(value: Column) -> Column:
    """Zero-pad the code to seven digits. Return null for no digits, more than seven, or a placeholder code."""
    digits = digits_only(value)
    padded = F.lpad(digits, 7, "0")
    return F.when(
        (F.length(digits) <= 7) & ~padded.isin(*PLACEHOLDER_FACILITIES), padded
    )


def bounded_int(
    value: Column, min_value: int, max_value: int, data_type: str = "int"
) -> Column:
    """Parse the digits as an integer, returning null outside the inclusive bounds."""
    # A failed cast throws internally, which is slow, so convert values without digits to null first.
    number = empty_to_null(digits_only(value)).try_cast(data_type)
    return F.when(number.between(min_value, max_value), number)


def day_month_year(value: Column) -> Column:
    """Parse exactly eight digits as a ddMMyyyy date. Return null for invalid dates, including year 0000."""
    digits = digits_only(value)
    day = F.substring(digits, 1, 2)
    month = F.substring(digits, 3, 2)
    year = F.substring(digits, 5, 4)
    return F.when(
        (F.length(digits) == 8) & (year != "0000"),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast text to an integer or a yyyy-MM-dd date, rejecting the padding and short forms that `cast` accepts."""
    if isinstance(data_type, StringType):
        return value
    pattern = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2}"
        if isinstance(data_type, DateType)
        else "[+-]?[0-9]+"
    )
    return F.when(matches_format(value, pattern), value.try_cast(data_type))
