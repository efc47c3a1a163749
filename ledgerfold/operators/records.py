"""Parse JSON lines into typed records without data loss, with schema inference and evolution."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    from_json,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    make_valid_utf8,
    map_keys,
    regexp_extract,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from ledgerfold.functions import json_lines
from ledgerfold.functions.sql import identifier, string
from ledgerfold.scratch import create_temp_folder

LINE_COLUMN = "_line"
RESCUED_DATA_COLUMN = "_rescued_data"

_FIELDS_COLUMN = "_fields"
_STRING_MAP_TYPE = "map<string,string>"

# Column metadata keys: the JSON field name if it differs from the column name, and a nested value's opening bracket.
_SOURCE_NAME = "json_name"
_OPENS_WITH = "json_opens_with"
_OPENING_BRACKETS = {"struct": "{", "array": "["}

# Record separator for staged lines. JSON does not allow this control character in strings or between values.
_STAGING_OPTIONS = {"lineSep": "\x1e"}

# Spark type for each inferred type, narrowest first. Nested values are stored as variants to tolerate schema drift.
_COLUMN_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "struct": VariantType(),
    "array": VariantType(),
    "string": StringType(),
}


def get_json_field_name(field: StructField) -> str:
    """Return a column's source JSON field name. It matches the column name unless the field had to be renamed."""
    return field.metadata.get(_SOURCE_NAME, field.name)


class StagedLines:
    """The non-blank `_line` values of a DataFrame, staged so that each JSON value can be read verbatim.

    `from_json` converts decimals through a double and reserializes nested values. Only Spark's file reader
    preserves their raw text, but it cannot detect trailing content after a line's first value. The lines are
    therefore validated first, wrapped in a JSON envelope with their other columns, and written to a new
    `staging_folder` for that reader. The default is a scratch folder that lasts for the application's lifetime.

    The types of fields that are not in `known_fields` can be inferred afterwards.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        known_fields: Sequence[StructField] = (),
        staging_folder: str | None = None,
    ):
        staging_folder = staging_folder or create_temp_folder(
            lines_df.sparkSession, "lines"
        )
        self._known = expr(
            f"array({', '.join(string(get_json_field_name(field)) for field in known_fields)})"
        ).cast("array<string>")
        self._columns = lines_df.schema.toNullable()

        all_fields_known = array_size(
            array_except(json_object_keys(LINE_COLUMN), self._known)
        ).eqNullSafe(0)
        observation = Observation()
        validated_df = (
            lines_df.filter(col(LINE_COLUMN).rlike(r"\S"))
            .withColumn(
                "_object",
                when(
                    json_lines.is_single_object(LINE_COLUMN),
                    make_valid_utf8(LINE_COLUMN),
                ),
            )
            .withColumn(
                "_marked", when(~all_fields_known, json_lines.mark_strings("_object"))
            )
            .withColumn(LINE_COLUMN, when(isnull("_object"), col(LINE_COLUMN)))
            .observe(observation, count("_marked").alias("with_new_fields"))
            .withColumn(
                "_rest",
                to_json(
                    struct(*map(identifier, lines_df.columns)),
                    json_lines.EXACT_TIMESTAMP_OPTIONS,
                ),
            )
        )
        envelopes_df = validated_df.selectExpr(
            r"""'{"rest":' || _rest || nvl(',\t"marked":' || _marked, '')"""
            r""" || nvl(',\t"fields":' || _object, '') || '}'"""
        )
        envelopes_df.write.options(compression="snappy", **_STAGING_OPTIONS).mode(
            "append"
        ).text(staging_folder)
        self._has_new_fields = observation.get["with_new_fields"] > 0

        envelope_schema = f"rest struct<{self._columns.toDDL()}>, fields {_STRING_MAP_TYPE}, marked {_STRING_MAP_TYPE}, refused string"
        reader = lines_df.sparkSession.read.options(
            **json_lines.STRICT_PARSE_OPTIONS,
            **_STAGING_OPTIONS,
            columnNameOfCorruptRecord="refused",
        )
        self._envelopes = reader.schema(envelope_schema).json(staging_folder)

    def field_types(self) -> DataFrame:
        """Return the `inferred_type` and `value_count` of each new top-level `field_name`, based on all lines.

        A mix of integers and doubles widens to double. Other mixed types and all-null fields fall back to string.
        """
        value_types_df = (
            self._envelopes.filter("marked IS NOT NULL")
            .select(
                explode_outer(
                    json_lines.infer_field_types(col("fields"), col("marked"))
                ).alias("field_name", "kind")
            )
            .filter(~array_contains(self._known, col("field_name")))
        )
        type_conditions = {
            type_name: f"kind = '{type_name}'" for type_name in _COLUMN_TYPES
        } | {"double": "kind IN ('bigint', 'double')"}
        when_clauses = " ".join(
            f"WHEN every({condition}) THEN '{type_name}'"
            for type_name, condition in type_conditions.items()
        )
        return value_types_df.groupBy("field_name").agg(
            expr(f"CASE {when_clauses} ELSE 'string' END AS inferred_type"),
            expr("count(kind) AS value_count"),
        )

    def new_fields(self, typed: bool = True) -> dict[str, str]:
        """Return the inferred type of each new field. If `typed` is false, all fields are reported as strings."""
        inferred_fields = (
            self.field_types().select("field_name", "inferred_type").collect()
            if self._has_new_fields
            else []
        )
        return {
            name: inferred_type if typed else "string"
            for name, inferred_type in inferred_fields
        }

    def records(self, schema: StructType) -> DataFrame:
        """Parse each line into a typed record with the schema's columns, `_rescued_data` and the other input columns.

        Values with a type mismatch or no matching column are stored by field name in `_rescued_data`. A line
        that is not a single JSON object produces null columns and is rescued in full. Malformed input never
        raises an error.
        """
        extract_exprs = [
            f"{_FIELDS_COLUMN}[{string(get_json_field_name(field))}] AS {identifier(field.name)}"
            for field in schema
        ]
        cast_exprs = [
            f"{json_lines.lossless_cast_sql(_text(field), field.dataType)} AS {identifier(field.name)}"
            for field in schema
        ]
        passthrough_cols = [
            f"_rest.{identifier(name)}"
            for name in self._columns.names
            if name != LINE_COLUMN
        ]
        return (
            self._opened()
            .selectExpr("*", *extract_exprs)
            .selectExpr("_rest", _FIELDS_COLUMN, *cast_exprs)
            .selectExpr(
                *map(identifier, schema.names),
                f"{_rescued_data_sql(schema)} AS {RESCUED_DATA_COLUMN}",
                *passthrough_cols,
            )
        )

    def _opened(self) -> DataFrame:
        """Unpack each envelope into `_fields` and `_rest`.

        The file reader rejects a few field names that `from_json` accepts. A line with such a name is
        extracted from the corrupt record so that it can be rescued in full.
        """
        recovered_cols = from_json(
            regexp_extract("refused", r'^\{"rest":([^\t]*),\t', 1), self._columns
        )
        raw_line = regexp_extract("refused", r'(?s)\t"fields":(.*)\}', 1)
        is_parsed = isnull("refused")
        return self._envelopes.select(
            when(is_parsed, col("rest"))
            .otherwise(recovered_cols.withField(LINE_COLUMN, raw_line))
            .alias("_rest"),
            when(is_parsed, json_lines.deduplicate_keys(col("fields"))).alias(
                _FIELDS_COLUMN
            ),
        )


def parse(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON lines with a fixed schema. See `StagedLines.records`."""
    return StagedLines(lines_df, schema).records(schema)


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the type of every top-level field in the JSON lines. See `StagedLines.field_types`."""
    return StagedLines(lines_df).field_types()


def _text(field: StructField) -> str:
    raw_col = identifier(field.name)
    bracket = field.metadata.get(_OPENS_WITH)
    return (
        f"if(startswith({raw_col}, '{bracket}'), {raw_col}, NULL)"
        if bracket
        else raw_col
    )


def _rescued_data_sql(schema: StructType) -> str:
    """Build SQL for the data in a line that was not parsed into its typed columns.

    Most lines have nothing to rescue. Comparing value counts detects this at a fraction of the cost
    of checking each field by name.
    """
    null_checks = "".join(f"{identifier(name)} IS NULL, " for name in schema.names)
    parsed_count = f"size(array_remove(array({null_checks}true), true))"
    parsed_names = "".join(
        f"if({identifier(field.name)} IS NULL, NULL, {string(get_json_field_name(field))}), "
        for field in schema
    )
    is_unparsed = (
        f"array_contains(array({parsed_names}string(NULL)), _name) IS NOT TRUE"
    )
    unparsed_fields = f"map_filter({_FIELDS_COLUMN}, (_name, _text) -> _text IS NOT NULL AND {is_unparsed})"
    return f"""CASE WHEN {_FIELDS_COLUMN} IS NULL THEN _rest.{LINE_COLUMN}
                    WHEN size(array_compact(map_values({_FIELDS_COLUMN}))) > {parsed_count} THEN to_json({unparsed_fields}) END"""


def get_rescue_reasons(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per rescued value, with its `field_name` and a `reason`: MALFORMED, UNFIT or UNDECLARED."""
    rescued_df = records_df.filter(isnotnull(RESCUED_DATA_COLUMN)).select(
        "*",
        explode_outer(
            map_keys(json_lines.extract_string_fields(RESCUED_DATA_COLUMN))
        ).alias("field_name"),
    )
    field_name = col("field_name")
    reason = (
        when(field_name.isNull(), "MALFORMED")
        .when(
            field_name.isin([get_json_field_name(field) for field in schema]), "UNFIT"
        )
        .otherwise("UNDECLARED")
    )
    return rescued_df.withColumns(
        {"reason": reason, "field_name": coalesce(field_name, lit(""))}
    )


def count_populated_fields(
    records_df: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Count the rows with a parsed or rescued value (`filled_rows`) and without one (`empty_rows`) per JSON field."""
    count_exprs = []
    for field in fields:
        name_literal = string(get_json_field_name(field))
        populated_count = f"count_if({identifier(field.name)} IS NOT NULL OR {_FIELDS_COLUMN}[{name_literal}] IS NOT NULL)"
        count_exprs.append(
            f"struct({name_literal}, {populated_count}, count(*) - {populated_count})"
        )
    result_type = (
        "array<struct<column_name: string, filled_rows: bigint, empty_rows: bigint>>"
    )
    return (
        records_df.withColumn(
            _FIELDS_COLUMN, json_lines.extract_string_fields(RESCUED_DATA_COLUMN)
        )
        .selectExpr(f"cast(array({', '.join(count_exprs)}) AS {result_type}) AS counts")
        .selectExpr("inline(counts)")
    )


def evolve_schema(
    schema: StructType,
    field_types: Mapping[str, str],
    reserved_names: Iterable[str] = (),
) -> StructType:
    """Append a column for each new field, avoiding `reserved_names`. Existing columns never change."""
    fields = list(schema)
    used_names = {name.casefold() for name in (*schema.names, *reserved_names)}
    for field_name, inferred_type in sorted(field_types.items()):
        name = _make_unique_column_name(field_name, used_names)
        used_names.add(name.casefold())
        metadata = {} if name == field_name else {_SOURCE_NAME: field_name}
        if inferred_type in _OPENING_BRACKETS:
            metadata[_OPENS_WITH] = _OPENING_BRACKETS[inferred_type]
        fields.append(
            StructField(name, _COLUMN_TYPES[inferred_type], metadata=metadata)
        )
    return StructType(fields)


def _make_unique_column_name(field_name: str, used_names: set[str]) -> str:
    """Return a sanitized column name that is unique ignoring case. Leading underscores are reserved for lineage."""
    sanitized_name = re.sub(r"\W", "_", field_name)
    base_name = (
        sanitized_name if sanitized_name[:1].isalpha() else f"field_{sanitized_name}"
    )
    name, suffix = base_name, 1
    while name.casefold() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name
