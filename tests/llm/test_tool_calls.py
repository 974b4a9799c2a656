"""Tests for formatting chats with tool calls. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json, size

from tests.llm.corpora import with_conflicting_columns
from tests.support import values
from tillhouse.llm.json_schema import schema_violations
from tillhouse.llm.tool_calls import CALL, RESULT, format_chats
from tillhouse.sources.tables import create_literal_df

TOOLS = {
    "ping": {},
    "book": {
        "type": "object",
        "required": ["city"],
        "additionalProperties": False,
        "properties": {
            "city": {"type": ["string", "null"]},
            "nights": {"type": "integer", "minimum": 1, "maximum": 30},
            "board": {"enum": ["half", 2, None]},
            "guests": {
                "items": {
                    "required": ["age"],
                    "additionalProperties": {"type": "number"},
                }
            },
        },
    },
}


def make_tool_call(call_id, *depends_on, name="ping", **extra_fields):
    return CALL, json.dumps(
        {"id": call_id, "name": name, "after": depends_on, **extra_fields}
    )


def result(call_id, content=None):
    return RESULT, json.dumps({"id": call_id, "content": content})


def collect_formatted_chats(spark, rows):
    turns_df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return (
        format_chats(with_conflicting_columns(turns_df), TOOLS)
        .orderBy("conv_id", "position")
        .collect()
    )


def make_turn_rows(*messages, conv_id=1):
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def test_moves_result_after_its_call_and_canonicalizes_json(spark):
    arguments = (
        '{ "nights": 2.0, "guests": [{"z": 1, "age": 3}], "city": "K\\u00f6ln" }'
    )
    messages = [("user", 'Say "hi"\n'), result("a", {"b": 1, "a": None})]
    messages += [
        make_tool_call("a", name="book", arguments=arguments),
        ("assistant", None),
    ]
    assert [
        (row.problems, row.message)
        for row in collect_formatted_chats(spark, make_turn_rows(*messages))
    ] == [
        ([], '{"content":"Say \\"hi\\"\\n","role":"user"}'),
        (
            [],
            '{"role":"assistant","tool_calls":[{"arguments":'
            '{"city":"Köln","guests":[{"age":3,"z":1}],"nights":2},"id":"a","name":"book"}]}',
        ),
        (
            [],
            '{"content":{"a":null,"b":1},"name":"book","role":"tool","tool_call_id":"a"}',
        ),
        ([], '{"content":null,"role":"assistant"}'),
    ]


def test_sorts_shuffled_turns_in_dependency_order(spark, small_slices):
    rng, rows, dependencies = random.Random(1), [], {}
    for conv_id, width in enumerate([40, 1, 2, 3]):
        layers = [[f"{depth}-{n}" for n in range(width)] for depth in range(3)]
        messages = []
        for prev_layer, layer in zip([[], *layers], layers):
            for call_id in layer:
                depends_on = sorted(
                    {*prev_layer[:1], *rng.sample(prev_layer, len(prev_layer[:2]))}
                )
                dependencies[conv_id, call_id] = depends_on
                messages += [
                    make_tool_call(call_id, *depends_on),
                    result(call_id),
                    ("user", call_id),
                ]
        rng.shuffle(messages)
        rows += make_turn_rows(*messages, conv_id=conv_id)

    actual = collect_formatted_chats(spark, rows)

    assert [(row.conv_id, row.position) for row in actual] == [row[:2] for row in rows]
    assert not any(row.problems for row in actual)
    positions = {(row.conv_id, row.call_id, row.role): row.position for row in actual}
    for (conv_id, call_id), depends_on in dependencies.items():
        assert positions[conv_id, call_id, CALL] < positions[conv_id, call_id, RESULT]
        assert all(
            positions[conv_id, dep_id, RESULT] < positions[conv_id, call_id, CALL]
            for dep_id in depends_on
        )
    user_turns = [(row.conv_id, row.turn) for row in actual if row.role == "user"]
    assert user_turns == sorted(user_turns)


def test_reports_invalid_references_without_dropping_rows(spark):
    cases = [
        (make_tool_call("lonely"), ["unanswered"]),
        (result("stray"), ["no such call"]),
        (
            make_tool_call("a", "never", name="teleport"),
            ["unknown dependency", "unknown tool"],
        ),
        (make_tool_call("a", name="book"), ["repeated id", "$.city: missing"]),
        (result("a"), []),
        (result("a", "again"), ["repeated id"]),
        ((CALL, '{"id": "cut'), ["malformed"]),
        ((RESULT, None), ["malformed"]),
    ]
    rows = make_turn_rows(*(message for message, _ in cases))
    rows += make_turn_rows(result("lonely"), conv_id=2) + make_turn_rows(
        make_tool_call("x", "y"), make_tool_call("y", "x"), conv_id=3
    )

    problems = [row.problems for row in collect_formatted_chats(spark, rows)]

    assert problems[:-2] == [*(expected for _, expected in cases), ["no such call"]]
    assert sorted(problems[-2:]) == [["unanswered"], ["unanswered", "cycle"]]


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "ü" * 500_000
    rows = [
        (None, None, "user", "last"),
        (None, 0, *result("a")),
        (None, 0, *make_tool_call("a")),
    ]
    rows += [(None, 0, None, ""), *2 * [(None, 1, "user", long_text)]]
    actual = collect_formatted_chats(spark, rows)
    assert [row.role for row in actual] == [None, CALL, RESULT, "user", "user"]
    contents = [json.loads(row.message).get("content") for row in actual]
    assert contents == ["", None, None, long_text, "last"]
    assert not any(row.problems for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert collect_formatted_chats(spark, []) == []


def test_validates_top_level_and_nested_arguments(spark):
    cases = {
        '{"city": null, "nights": 30, "board": 2.0, "guests": []}': [],
        "[]": ["$: not object"],
        '{"City": "x"}': ["$.city: missing", "$: has unknown members"],
        '{"city": 1, "nights": "2"}': [
            "$.city: not string or null",
            "$.nights: not integer",
        ],
        '{"city": "", "nights": 0.5}': ["$.nights: not integer", "$.nights: too small"],
        '{"city": "", "nights": 1e2}': ["$.nights: too large"],
        '{"city": "", "board": "2"}': ["$.board: not an allowed value"],
        '{"city": "", "guests": [{"age": true}, {}, 1]}': [
            "$.guests[].*: not number",
            "$.guests[].age: missing",
        ],
    }
    json_df = create_literal_df(spark, zip(cases), "text string")
    violations_df = json_df.select(
        "text", schema_violations(parse_json("text"), TOOLS["book"])
    )
    assert dict(values(violations_df)) == cases


@pytest.mark.parametrize(
    "schema, valid, invalid",
    [
        ({"const": {"a": 1, "b": None}}, [{"b": None, "a": 1.0}], [{"a": 1}, None]),
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, [0.5, "0"], [0, 1]),
        (
            {"minLength": 2, "maxLength": 3, "format": "date"},
            ['"\n', "😀😀😀", 1],
            ["😀", "four"],
        ),
        ({"pattern": "^[a-z]+-"}, ["ab-1", 7, None], ["-", ""]),
        ({"minItems": 1, "maxItems": 2}, [[None], [1, 1], "[]"], [[], [1, 2, 3]]),
        ({"uniqueItems": True}, [[1, "1", True], {}], [[1, 1.0], [None, None]]),
        (
            {"items": False, "properties": {"a": False, "b": True}},
            [[], {"b": 1}],
            [[1], {"a": 1}],
        ),
        ({"anyOf": [{"type": "string"}, {"type": "null"}]}, ["", None], [0, []]),
        ({"oneOf": [{"type": "integer"}, {"minimum": 2}]}, [1, 2.5], [2, 1.5]),
        ({"allOf": [{"minimum": 1}, {"not": {"const": 3}}]}, [1, 4], [0, 3]),
        (
            {"$defs": {"age": {"minimum": 0}}, "items": {"$ref": "#/$defs/age"}},
            [[0, 9]],
            [[9, -1]],
        ),
    ],
)
def test_schema_constraint_boundary_values(spark, schema, valid, invalid):
    expected = {None: True} | {json.dumps(value): True for value in valid}
    expected |= {json.dumps(value): False for value in invalid}
    is_valid = size(schema_violations(parse_json("text"), schema)) == 0
    json_df = create_literal_df(spark, zip(expected), "text string")
    assert dict(values(json_df.select("text", is_valid))) == expected


@pytest.mark.parametrize(
    "schema, reason",
    [
        ({"properties": {"a": {"dependentRequired": {}}}}, "dependentRequired"),
        ({"$ref": "other.json"}, "unknown"),
        (
            {"$defs": {"a": {"items": {"$ref": "#/$defs/a"}}}, "$ref": "#/$defs/a"},
            "recursive",
        ),
    ],
)
def test_unsupported_constraint_raises(spark, schema, reason):
    with pytest.raises(ValueError, match=reason):
        schema_violations(col("value"), schema)
