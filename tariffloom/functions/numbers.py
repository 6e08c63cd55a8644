"""Column expressions for sums, ratios, currency rounding and decimal formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffloom.schemas import MONEY, MONEY_TOTAL


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_to_cents(col_name: str) -> Column:
    """Round a double column half up to two decimals; null if it overflows ``decimal(18,2)``."""
    return F.col(col_name).try_cast(MONEY)


def sum_money(value: Column | str) -> Column:
    """Return the exact sum of a group's cent-precision amounts, or 0 if there are none."""
    return total(value).cast(MONEY_TOTAL)


def format_plain_decimal(value: Column) -> Column:
    """Format a double as the shortest round-trip string with a decimal point and no exponent.

    Casting to string is not enough: it formats twelve million as ``1.2E7``.
    """
    magnitude = F.abs(value)
    candidates = [
        F.format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    ]
    scientific = F.coalesce(
        *(F.when(text.try_cast("double") == magnitude, text) for text in candidates)
    )
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    exponent = F.substring_index(scientific, "e", -1).try_cast("int")
    padded = F.concat(
        F.repeat(F.lit("0"), -exponent), digits, F.repeat(F.lit("0"), exponent)
    )
    point_pos = F.greatest(exponent, F.lit(0)) + 2
    unsigned = F.regexp_replace(
        F.overlay(padded, F.lit("."), point_pos, 0), r"(?<=\d)0+$", ""
    )
    return F.concat(
        F.when(value.cast("string").startswith("-"), "-").otherwise(""), unsigned
    )
