"""Strict parsing of untrusted JSON using Spark's variant type.

``from_json`` cannot distinguish a missing key from a null, and coerces values such as ``false``
and ``7`` into string fields. A variant preserves each value's JSON type, so a field is accepted
only if its type matches. None of these functions raise on invalid input.

Decoding takes two steps: :func:`with_parsed_json` extracts the requested fields in a single pass
using :func:`json_read_schema`, then :func:`strict_cast` casts them to their target types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, MapType, StructType, VariantType

from tariffloom.schemas import DOUBLE, LONG, STRING, build_schema

# Any JSON value, unmodified. A missing key is SQL null; an explicit JSON null is not.
ANY_VALUE = VariantType()

# The top-level keys and values of a JSON object; null for any other JSON type.
ANY_OBJECT = MapType(STRING, ANY_VALUE)


def prevent_pushdown(value: Column) -> Column:
    """Prevent predicate pushdown from inlining an expensive expression into downstream filters.

    Filters are pushed through projections by substitution, but not through a generator.
    """
    return F.explode(F.array(value))


def json_read_schema(data_type: DataType) -> DataType:
    """Return the intermediate type used to extract a ``data_type`` value without coercion.

    Only JSON strings cast to binary and only objects to structs. Numbers have no equivalent type,
    so they remain variants until :func:`strict_cast` validates them.
    """
    if isinstance(data_type, StructType):
        return build_schema(
            **{field.name: json_read_schema(field.dataType) for field in data_type}
        )
    return {STRING: BinaryType(), LONG: ANY_VALUE, DOUBLE: ANY_VALUE}.get(
        data_type, data_type
    )


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast from ``json_read_schema(data_type)`` to ``data_type``; null on a JSON type mismatch.

    A string accepts only JSON strings, a double any number, and a long only integers (not ``12.0``).
    """
    if isinstance(data_type, StructType):
        fields = (
            strict_cast(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if data_type == LONG:
        return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(LONG))
    if data_type == DOUBLE:
        return F.when(is_number(value), value.try_cast(DOUBLE))
    return value.cast(STRING) if data_type == STRING else value


def with_parsed_json(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Add a ``document`` column by parsing ``json_col`` with ``json_read_schema(schema)``.

    The result is null unless the input is exactly one valid JSON object. Duplicate keys resolve to
    the last value; Spark supports this only through a session setting, which is enabled here.
    Spark's parser also ignores trailing content. To detect it, the input is parsed inside an array
    whose second and final element must be the input's hash.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    array_with_hash = F.expr(
        f"try_parse_json('[' || {json_col} || ',' || string(xxhash64({json_col})) || ']')"
    )
    document = F.expr(
        f"""
        CASE WHEN try_variant_get(document, '$[1]', 'bigint') = xxhash64({json_col})
            AND try_variant_get(document, '$[2]') IS NULL
        THEN try_variant_get(document, '$[0]', '{json_read_schema(schema).simpleString()}') END"""
    )
    parsed_df = df.withColumn("document", prevent_pushdown(array_with_hash))
    return parsed_df.withColumn("document", prevent_pushdown(document))


def has_key(value: Column, key: str) -> Column:
    """Check whether the variant is an object containing ``key``, even if its value is null."""
    return F.try_variant_get(value, f"$.{key}", "variant").isNotNull()


def is_object(value: Column) -> Column:
    """Check whether the variant is a JSON object (not an array or string containing one)."""
    return F.try_variant_get(value, "$", "struct<_:variant>").isNotNull()


def is_number(value: Column) -> Column:
    """Check whether the variant is a JSON number (not a numeric string)."""
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type: ``string``, ``boolean``, ``null``, ``array``, ``object`` or ``number``."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def merge_json_objects(first: Column, second: Column) -> Column:
    """Merge two JSON object strings without reserializing. Both must be non-empty and trimmed."""
    prefix = F.left(first, F.length(first) - 1)
    return F.concat(prefix, F.lit(","), F.substr(second, F.lit(2)))
