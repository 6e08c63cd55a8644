"""Lossless round-tripping of JSON numbers through Spark's variant type.

A variant stores a number exactly only if it has no exponent and at most 38 digits. Other numbers
would become doubles, so they are wrapped in strings before parsing and unwrapped after
serialization. Each is prefixed with a marker derived from a hash of the whole JSON text, to avoid
collisions with existing strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_EXACT_NUMBER_PATTERN = r"[0-9.-]{1,38}+(?![0-9.eE+-])"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_VALUE_END_PATTERN = r"(?=\s*+[,}\]])"
_NEXT_INEXACT_PATTERN = rf'\G((?:[^"0-9-]++|{_STRING_PATTERN}|{_EXACT_NUMBER_PATTERN})*+)({_NUMBER_PATTERN}){_VALUE_END_PATTERN}'
_MAYBE_INEXACT_PATTERN = rf"[0-9.-]{{39}}|[0-9][eE][-+]?[0-9]++{_VALUE_END_PATTERN}"

_NUMBER_PARTS_PATTERN = r"\A([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?\z"
_MAX_LONG_DIGITS = 19


def choose_number_marker(text: Column) -> Column:
    """Return the marker prefix for wrapped numbers, or null if the text needs no wrapping."""
    return F.when(
        text.rlike(_MAYBE_INEXACT_PATTERN),
        F.concat(F.hex(F.xxhash64(text)), F.lit("#")),
    )


def wrap_numbers(text: Column, marker: Column) -> Column:
    """Wrap numbers that could lose precision in marked strings. Malformed JSON stays malformed."""
    wrapped = F.regexp_replace(
        text, _NEXT_INEXACT_PATTERN, F.concat(F.lit('$1"'), marker, F.lit('$2"'))
    )
    return F.coalesce(wrapped, text)


def unwrap_numbers(text: Column, marker: Column) -> Column:
    """Restore wrapped numbers to their original JSON literals."""
    unwrapped = F.regexp_replace(
        text, F.concat(F.lit('"'), marker, F.lit('([^"]*)"')), "$1"
    )
    return F.coalesce(unwrapped, text)


def parse_exact_long(text: Column) -> Column:
    """Parse an unsigned JSON number exactly as a long; null if fractional or out of range."""
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    integer_length = F.length(digits) - F.length(fraction) + shift
    is_integer = integer_length.between(
        F.length(F.rtrim(digits, F.lit("0"))), _MAX_LONG_DIGITS
    )
    return F.when(
        is_integer, F.rpad(digits, integer_length.cast("int"), "0").try_cast("long")
    )
