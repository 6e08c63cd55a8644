"""Column expressions for event ids, customer ids and topic partitions."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffloom.functions.exact_numbers import parse_exact_long

_UUID_PATTERN = r"\A(\p{XDigit}{32}|\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12})\z"
_INTEGER_PATTERN = r"\A([0-9]+)(\.0+)?\z"


def _format_uuid(digits: Column) -> Column:
    return F.regexp_replace(
        digits, r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def canonical_uuid(text: Column) -> Column:
    """Normalize a UUID, with or without hyphens, to lowercase hyphenated form; null if invalid."""
    return F.when(
        text.rlike(_UUID_PATTERN), _format_uuid(F.lower(F.replace(text, F.lit("-"))))
    )


def name_based_uuid(namespace: uuid.UUID, name: Column) -> Column:
    """Return the version 5 UUID of ``name`` (RFC 4122), which is deterministic across retries."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return _format_uuid(F.overlay(F.overlay(digest, F.lit("5"), 13), variant, 17))


def parse_positive_id(value: Column, marker: Column) -> Column:
    """Parse a variant as an exact positive integer (``7``, ``7.0``, ``"7"``); null if invalid.

    ``marker`` identifies numbers wrapped to preserve their precision; see ``exact_numbers``.
    """
    text = F.coalesce(value.try_cast("binary").cast("string"), F.to_json(value))
    unwrapped_id = parse_exact_long(F.substring_index(text, "#", -1))
    plain_id = F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("long")
    return F.nullif(
        F.when(F.startswith(text, marker), unwrapped_id).otherwise(plain_id), F.lit(0)
    )


def topic_partition(key: Column, num_partitions: int) -> Column:
    """Hash a message key with CRC-32 so that equal keys map to the same partition."""
    return (F.crc32(key.cast("binary")) % num_partitions).cast("int")
