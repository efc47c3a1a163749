"""Tests for JSON Lines parsing. The malformed records are synthetic test data."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import to_json
from pyspark.sql.types import LongType, StructField, StructType

from ledgerfold.operators import records
from tests.support import to_multiset, to_dicts, make_df


def make_lines_df(spark, lines):
    return make_df(spark, list(enumerate(lines)), "_place int, _line string")


def parse_to_dicts(spark, schema: StructType | str, lines) -> list[dict]:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return to_dicts(
        records.parse(make_lines_df(spark, lines), struct)
        .orderBy("_place")
        .drop("_place")
    )


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            "bigint",
            {"7": 7, '"-7"': -7, "9223372036854775807": 2**63 - 1},
            [
                "9223372036854775808",
                "7.0",
                "1e3",
                '"ID-17"',
                '" 7"',
                '""',
                "true",
                "[7]",
            ],
        ),
        (
            "decimal(15,2)",
            {
                "9999999999999.99": Decimal("9999999999999.99"),
                '"-0.5"': Decimal("-0.5"),
                "130.00": Decimal(130),
            },
            [
                "1.005",
                "1.500",
                "1e2",
                "10000000000000",
                '"1,234.50"',
                '"$12.00"',
                '"NaN"',
            ],
        ),
        (
            "date",
            {'"2024-02-29"': date(2024, 2, 29)},
            [
                '"2023-02-29"',
                '"0000-00-00"',
                '"29/02/2024"',
                '"2024"',
                '"2024-02-29T00:00:00"',
                "20240229",
            ],
        ),
        (
            "timestamp",
            {
                '"2024-03-10T02:30:00"': datetime(2024, 3, 10, 2, 30),
                '"2024-03-10 02:30:00.000001Z"': datetime(2024, 3, 10, 2, 30, 0, 1),
                '"2024-03-10T02:30:00+02:00"': datetime(2024, 3, 10, 0, 30),
            },
            [
                '"2024-03-10"',
                '"2024-03-10T25:00:00"',
                '"10/03/2024 02:30:00"',
                '"2024-03-10T02:30:00 CET"',
                "171003",
            ],
        ),
        (
            "string",
            {
                '" a\\n\\u00e9 "': " a\né ",
                "1.50": "1.50",
                "1e3": "1e3",
                "true": "true",
                '""': "",
            },
            [],
        ),
    ],
)
def test_values_are_cast_only_when_lossless(spark, data_type, fitting, unfit):
    rows = parse_to_dicts(
        spark,
        f"a {data_type}, b int",
        [f'{{"a": {text}, "b": 1}}' for text in [*fitting, *unfit]],
    )

    assert {row["b"] for row in rows} == {1}
    valid_rows = rows[: len(fitting)]
    rescued_rows = rows[len(fitting) :]
    assert to_multiset(
        (row["a"], row["_rescued_data"]) for row in valid_rows
    ) == to_multiset((value, None) for value in fitting.values())
    assert [(row["a"], json.loads(row["_rescued_data"])) for row in rescued_rows] == [
        (None, {"a": text.strip('"')}) for text in unfit
    ]


def test_rescues_entire_line_when_not_a_single_json_object(spark):
    malformed_lines = [
        "[]",
        "null",
        '"a"',
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        "{'a':1}",
        "\xa0",
    ]

    assert parse_to_dicts(spark, "a int", malformed_lines) == [
        {"a": None, "_rescued_data": line} for line in malformed_lines
    ]


def test_skips_blank_lines_and_never_rescues_nulls(spark):
    rows = parse_to_dicts(
        spark,
        "a int",
        ["", " \t\r", "{}", '{"a":null}', '{"other":null}', ' {"a" : 1}\r'],
    )

    assert [(row["a"], row["_rescued_data"]) for row in rows] == [(None, None)] * 3 + [
        (1, None)
    ]


def test_keys_are_case_sensitive_and_duplicate_keys_use_last_value(spark):
    rows = parse_to_dicts(
        spark, "a int", ['{"A":1,"a":2}', '{"a":1,"a":3}', '{"n":{"a":1.5}}']
    )

    assert [row["a"] for row in rows] == [2, 3, None]
    assert [row["_rescued_data"] for row in rows] == [
        '{"A":"1"}',
        None,
        '{"n":"{\\"a\\":1.5}"}',
    ]


def test_parses_long_strings_and_wide_schemas_without_truncation(spark):
    text = 'a "quoted" 1.5, \\ ' * 50_000
    wide_schema = StructType(
        [StructField(f"c{index}", LongType()) for index in range(300)]
    ).add("text", "string")
    values = {name: 1 for name in wide_schema.names} | {"text": text}

    assert parse_to_dicts(spark, wide_schema, [json.dumps(values)]) == [
        values | {"_rescued_data": None}
    ]


def test_matches_strict_json_parser_on_fuzzed_lines(spark):
    valid_line = '{"id": 12, "note": "a\\"b\\\\", "sum":-1.50, "tags":[1,{"x":"]"}], "on":true, "no":null, "last":"z"}'
    rng = random.Random(0)
    lines = [valid_line[:length] for length in range(len(valid_line) + 1)]
    for offset in range(len(valid_line)):
        for _ in range(20):
            lines.append(
                valid_line[:offset]
                + rng.choice('"\\{}[],:.e0 q')
                + valid_line[offset + rng.randrange(4) :]
            )

    def parse_scalar_fields(line):
        try:
            fields = json.loads(line, parse_int=str, parse_float=str)
        except ValueError:
            return None
        return {name: value for name, value in fields.items() if isinstance(value, str)}

    lines = [line for line in lines if line.strip()]
    for line, row in zip(
        lines, parse_to_dicts(spark, StructType(), lines), strict=True
    ):
        expected = parse_scalar_fields(line) if line.lstrip().startswith("{") else None
        if expected is None:
            assert row["_rescued_data"] == line
        else:
            assert expected.items() <= json.loads(row["_rescued_data"]).items(), line


@pytest.mark.parametrize("depth", [1, 100, 5000])
def test_decimal_parsing_is_unaffected_by_nesting_depth_of_preceding_field(
    spark, depth
):
    nested = "[" * depth + "1.50" + "]" * depth
    lines = [
        f'{{"deep":{nested},"amount":{amount}}}'
        for amount in ("12345678.90", "1.500", "1e2")
    ]

    rows = parse_to_dicts(spark, "deep string, amount decimal(15,2)", lines)

    assert [tuple(row.values()) for row in rows] == [
        (nested, Decimal("12345678.90"), None),
        (nested, None, '{"amount":"1.500"}'),
        (nested, None, '{"amount":"1e2"}'),
    ]
    assert records.StagedLines(make_lines_df(spark, lines)).new_fields() == {
        "deep": "array",
        "amount": "double",
    }


def test_string_column_preserves_nested_json_verbatim(spark):
    nested = '{"a": 1.50,\n "b":12345678901234567.89, "a":["é\\u00e9", -0, 1E+400]}'

    rows = parse_to_dicts(spark, "text string", [f'{{"é":null, "text": {nested} }}'])

    assert rows == [{"text": nested, "_rescued_data": None}]


def test_trailing_content_after_json_object_is_malformed(spark):
    lines = [
        '{"a":3},{"mark":"x"}',
        '{"a":3},{"mark":"x"}]',
        '{"a":3} {"a":4}',
        '{"a":3}}',
        '{"a":3},"rest":{}',
    ]

    assert parse_to_dicts(spark, "a int", lines) == [
        {"a": None, "_rescued_data": line} for line in lines
    ]
    assert records.infer_types(make_lines_df(spark, lines)).count() == 0


def test_rescues_entire_line_when_field_name_exceeds_parser_limit(spark):
    line = json.dumps({"é" * 40_000: 1, "a": 2}, ensure_ascii=False)

    assert parse_to_dicts(spark, "a int", ['{"a":1}', line])[1] == {
        "a": None,
        "_rescued_data": line,
    }


def test_schema_inference_includes_lines_with_duplicate_nested_keys(spark):
    lines_df = make_lines_df(
        spark, ['{"p":{"k":1,"k":2},"newf":1,"say \\"a\\" ":"[1]"}']
    )

    assert records.StagedLines(lines_df).new_fields() == {
        "p": "struct",
        "newf": "bigint",
        'say "a" ': "string",
    }


def test_rescues_array_value_in_object_column(spark):
    schema = records.evolve_schema(StructType(), {"p": "struct"})

    parsed_df = records.parse(
        make_lines_df(spark, ['{"p":{"k":1}}', '{"p":[1]}']), schema
    )

    assert to_multiset(parsed_df.select(to_json("p"), "_rescued_data")) == to_multiset(
        [('{"k":1}', None), (None, '{"p":"[1]"}')]
    )


def test_rescue_reasons_distinguish_malformed_lines_type_mismatches_and_undeclared_fields(
    spark,
):
    schema = StructType.fromDDL("a int")
    parsed_df = records.parse(
        make_lines_df(spark, ['{"a":"x","b":1}', '{"a":1', '{"a":1}']), schema
    )

    reasons_df = records.get_rescue_reasons(parsed_df, schema).select(
        "reason", "field_name"
    )

    assert to_multiset(reasons_df) == to_multiset(
        [("UNFIT", "a"), ("UNDECLARED", "b"), ("MALFORMED", "")]
    )


def test_single_conflicting_value_widens_inferred_type(spark):
    lines = [
        '{"whole":1,"mixed":1,"huge":1,"quoted":1,"flag":true,"object":{},"list":[],"unset":null,"clash":[]}',
        '{"whole":-2,"mixed":1.0,"huge":9223372036854775808,"quoted":"1","flag":null,"clash":{}}',
        '{"twice":"first","twice":2}',
        '{"whole":"cut off',
        '{"whole":"followed"} by more',
        '[{"whole":"in a list"}]',
    ]

    assert to_multiset(records.infer_types(make_lines_df(spark, lines))) == to_multiset(
        [
            ("whole", "bigint", 2),
            ("mixed", "double", 2),
            ("huge", "double", 2),
            ("quoted", "string", 2),
            ("flag", "boolean", 1),
            ("object", "struct", 1),
            ("list", "array", 1),
            ("unset", "string", 0),
            ("clash", "string", 2),
            ("twice", "bigint", 1),
        ]
    )


def test_schema_evolution_sanitizes_new_column_names(spark):
    existing_schema = StructType.fromDDL("status string")
    lines_df = make_lines_df(
        spark,
        [
            '{"status":"a","Status":"b","a.b":true,"_line":1,"it\'s":{"k":[1.5]}}',
            '{"status":1}',
        ],
    )

    schema = records.evolve_schema(
        existing_schema, records.StagedLines(lines_df, existing_schema).new_fields()
    )
    first_row_df = (
        records.parse(lines_df, schema)
        .filter("_place = 0")
        .withColumn("it_s", to_json("it_s"))
        .drop("_place")
    )

    assert to_dicts(first_row_df) == [
        {
            "status": "a",
            "Status_2": "b",
            "field__line": 1,
            "a_b": True,
            "it_s": '{"k":[1.5]}',
            "_rescued_data": None,
        }
    ]


def test_field_names_do_not_trigger_variable_substitution(spark):
    lines_df = make_lines_df(spark, ['{"${env:HOME}":1}'])

    schema = records.evolve_schema(
        StructType(), records.StagedLines(lines_df).new_fields()
    )

    assert to_multiset(records.parse(lines_df, schema).drop("_place")) == to_multiset(
        [(1, None)]
    )


def test_schema_evolution_handles_many_new_fields(spark):
    values = {f"f{index:04}": index for index in range(1100)}
    lines = [json.dumps(values)]

    schema = records.evolve_schema(
        StructType(), records.StagedLines(make_lines_df(spark, lines)).new_fields()
    )

    assert parse_to_dicts(spark, schema, lines) == [values | {"_rescued_data": None}]
