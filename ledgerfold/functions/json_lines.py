"""Strict JSON Lines parsing: line validation, field extraction, type inference and lossless casts."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    replace,
    reverse,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
    VariantType,
)

from ledgerfold.functions.sql import string

# Spark JSON parser options that reject non-standard JSON and lift the default size and depth limits.
STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
} | dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1))

# JSON writer options that preserve microsecond precision in timestamps.
EXACT_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Regex patterns for the strings that each column type accepts.
_INTEGER = r"[+-]?\d+"
_NUMBER = _INTEGER + r"(?:\.\d+)?(?:[eE][+-]?\d+)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def is_single_object(line: Column | str) -> Column:
    """Check whether a line is exactly one JSON object.

    Spark ignores anything after the first value of a line, so the line is parsed in an array, followed by a
    sentinel element that must parse intact. The sentinel is randomly generated per call, so no input can forge it.
    """
    sentinel = uuid.uuid4().hex
    wrapped_json = concat(lit("["), line, lit(f',{{"mark":"{sentinel}"}}]'))
    parsed = from_json(
        wrapped_json, "array<struct<mark: string>>", STRICT_PARSE_OPTIONS
    )
    # Bind the result to a lambda argument so the JSON is parsed once, however often it is referenced.
    return exists(
        array(parsed),
        lambda pair: get(pair, 0).isNotNull() & get(pair, 1).mark.eqNullSafe(sentinel),
    )


def deduplicate_keys(fields: Column) -> Column:
    """Deduplicate the keys of a parsed object, keeping the last value for each."""
    keys = map_keys(fields)
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(
        has_duplicates, _build_deduplicated_map(keys, map_values(fields))
    ).otherwise(fields)


def _build_deduplicated_map(keys: Column, values: Column) -> Column:
    def keep_last_per_key(entries: Column) -> Column:
        count = size(entries)
        reversed_keys = reverse(entries["name"])
        return F.filter(
            entries,
            lambda entry, index: count - array_position(reversed_keys, entry["name"])
            == index,
        )

    zipped = arrays_zip(keys, values).cast("array<struct<name: string, value: string>>")
    return map_from_entries(transform(array(zipped), keep_last_per_key)[0])


def mark_strings(line: Column | str) -> Column:
    """Insert a space after every double quote so that strings start with a space. The JSON structure is unchanged."""
    return replace(line, lit('"'), lit('" '))


def infer_field_types(fields: Column, marked_fields: Column) -> Column:
    """Map each field name to string, boolean, bigint, double, struct or array, or to null for a JSON null.

    The arguments are a line and its `mark_strings` output, both parsed into a map of strings.
    """

    def infer_type(value: Column) -> Column:
        return (
            when(value.startswith(" "), "string")
            .when(value.startswith("{"), "struct")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(
                value.rlike(r"^-?\d+$") & value.try_cast("bigint").isNotNull(), "bigint"
            )
            .when(value.isNotNull(), "double")
        )

    return _build_deduplicated_map(
        map_keys(fields), transform(map_values(marked_fields), infer_type)
    )


def extract_string_fields(line: Column | str) -> Column:
    """Return a map of the top-level string fields, or null if the line is not a single JSON object."""
    parsed = (
        from_json(text, "map<string,string>", STRICT_PARSE_OPTIONS)
        for text in (line, mark_strings(line))
    )

    def filter_string_fields(pair: Column) -> Column:
        fields = deduplicate_keys(pair[0])
        field_types = infer_field_types(pair[0], pair[1])
        string_fields = map_zip_with(
            fields,
            field_types,
            lambda _, value, field_type: when(field_type == "string", value),
        )
        return map_filter(string_fields, lambda _, value: value.isNotNull())

    return when(
        is_single_object(line),
        transform(array(array(*parsed)), filter_string_fields)[0],
    )


def lossless_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts the SQL expression `expr` to `data_type`, or yields null if that would alter the value.

    A plain cast is too lenient: it rounds 1.005 to cents and parses "2024" as a timestamp.
    """

    def full_match_sql(pattern: str) -> str:
        anchored_pattern = string(rf"\A(?:{pattern})\z")
        return f"{expr} RLIKE {anchored_pattern}"

    def cast_if_matches(pattern: str) -> str:
        return f"if({full_match_sql(pattern)}, try_cast({expr} AS {data_type.simpleString()}), NULL)"

    match data_type:
        case StringType():
            return expr
        case IntegralType() | DecimalType(scale=0):
            return cast_if_matches(_INTEGER)
        case DecimalType(scale=scale):
            return cast_if_matches(rf"{_INTEGER}(?:\.\d{{1,{scale}}})?")
        case DoubleType():
            return cast_if_matches(_NUMBER)
        case BooleanType():
            return cast_if_matches("true|false")
        case DateType():
            return cast_if_matches(_DATE)
        case TimestampType():
            return (
                f"try_cast(CASE WHEN {full_match_sql(_LOCAL_TIME)} THEN concat({expr}, 'Z') "
                f"WHEN {full_match_sql(_LOCAL_TIME + _ZONE)} THEN {expr} END AS timestamp)"
            )
        case VariantType():
            return f"try_parse_json({expr})"
    raise TypeError(
        f"JSON values cannot be read into a column of type {data_type.simpleString()}"
    )
