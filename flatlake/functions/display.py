"""Number formatting for the report pages. All rounding here is half-to-even."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    replace,
    rint,
    when,
)

NOT_AVAILABLE = "N/A"
_BIGINT_LIMIT = 2.0**63


def shown_whole(amount: Column) -> Column:
    """Round to the nearest bigint; null if the amount is null, NaN or out of range."""
    rounded = rint(amount)
    return when(
        (rounded >= -_BIGINT_LIMIT) & (rounded < _BIGINT_LIMIT), rounded.cast("bigint")
    )


def format_amount(amount: Column, decimals: int, unit: str) -> Column:
    """The amount with thousands commas and its unit, such as '1,234,568 EGP'; 'N/A' for null."""
    formatted = concat(format_number(amount, decimals), lit(unit))
    return coalesce(formatted, lit(NOT_AVAILABLE))


def format_percent(amount: Column, decimals: int) -> Column:
    """Format a percentage without thousands separators, e.g. '-45.2%'; 'N/A' for null."""
    return replace(format_amount(amount, decimals, "%"), lit(","))
