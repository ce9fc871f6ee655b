"""Tests for linking tool calls to results in dependency order and reporting validation errors.

All conversations are synthetic.
"""

import json
import random

import pytest
from pyspark.sql import functions as F

from stationcast.llm import frames, tool_calls
from stationcast.llm.json_schema import schema_violations
from stationcast.llm.tool_calls import (
    CALLS_TYPE,
    sort_calls_topologically,
    link_tool_calls,
)
from tests.llm.corpora import get_python_plan_nodes, table, with_clashing_columns

MESSAGES_SCHEMA = f"""conv_id long, turn long, role string, text string, tool_calls {CALLS_TYPE},
    tool_call_id string"""
TOOLS = [("add", '{"required": ["x"]}'), ("free", None), ("bad", "{"), (None, "{}")]
TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "unit": {"enum": ["C", 1, None]},
        "stops": {
            "type": "array",
            "items": {"required": ["at"], "properties": {"at": {"type": "number"}}},
        },
    },
}
ARGUMENT_CASES = {
    '{"city": "x", "days": 2.0, "unit": null, "stops": [{"at": 1, "more": true}]}': [],
    '{"city": "", "days": null, "unit": 1}': [],
    '{"days": 0, "a.b": 1}': [
        "below_minimum:$.days",
        "missing_field:$.city",
        "unknown_field:$.a.b",
    ],
    '{"city": null, "days": 9.5}': [
        "above_maximum:$.days",
        "wrong_type:$.city",
        "wrong_type:$.days",
    ],
    '{"city": 1, "days": "3", "unit": "1"}': [
        "not_in_enum:$.unit",
        "wrong_type:$.city",
        "wrong_type:$.days",
    ],
    '{"city": "x", "stops": [{}, {"at": "1"}]}': [
        "missing_field:$.stops[0].at",
        "wrong_type:$.stops[1].at",
    ],
    "[1]": ["wrong_type:$"],
}


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def call(call_id, *depends_on, name="add", arguments='{"x": 1}'):
    return call_id, name, arguments, list(depends_on)


def make_tool_result_message(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def make_text_message(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def link(spark, rows, **options):
    tools = table(spark, TOOLS * 2, "name string, parameters string")
    return link_tool_calls(
        with_clashing_columns(table(spark, rows, MESSAGES_SCHEMA)), tools, **options
    )


def test_unordered_conversation_serializes_to_canonical_json_without_python_udfs(
    spark, monkeypatch
):
    def checked_materialize(df, purpose):
        assert not get_python_plan_nodes(df)
        return frames.materialize(df, purpose)

    monkeypatch.setattr(tool_calls, "materialize", checked_materialize)
    raw_arguments = '{ "y": [{"b": 1.50, "a": null}], "x": "é"}'
    rows = [
        make_text_message(1, 4, "3", "assistant"),
        make_tool_result_message(1, 2, "a", "second"),
        make_tool_call_message(
            1, 1, call("a", "z"), call("z", arguments=raw_arguments)
        ),
        make_tool_result_message(1, 3, "z", "first"),
        make_text_message(1, 0, 'Add "these"\n'),
    ]
    [record] = checked_materialize(link(spark, rows * 2), "records").collect()
    calls = [
        {
            "id": "z",
            "name": "add",
            "arguments": {"x": "é", "y": [{"a": None, "b": 1.5}]},
        },
        {"id": "a", "name": "add", "arguments": {"x": 1}, "depends_on": ["z"]},
    ]
    messages = [
        {"role": "user", "content": 'Add "these"\n'},
        {"role": "assistant", "tool_calls": calls},
        {"role": "tool", "tool_call_id": "z", "name": "add", "content": "first"},
        {"role": "tool", "tool_call_id": "a", "name": "add", "content": "second"},
        {"role": "assistant", "content": "3"},
    ]
    json_options = {"sort_keys": True, "separators": ",:", "ensure_ascii": False}
    canonical = json.dumps({"messages": messages}, **json_options)
    assert tuple(record) == (1, 0, canonical, 5, 2, 2, [], True)


def test_reports_validation_errors_without_dropping_messages(spark):
    def with_results(*calls):
        return lambda conv_id: [
            make_tool_call_message(conv_id, 1, *calls),
            *[
                make_tool_result_message(conv_id, 2, tool_call[0])
                for tool_call in calls
            ],
        ]

    cases = [
        (with_results(call("a", name="free")), []),
        (with_results(call("a", name="nope")), ["unknown_tool:a"]),
        (with_results(call("a", name="bad")), ["malformed_schema:a"]),
        (with_results(call("a", arguments="{}")), ["missing_field:$.x:a"]),
        (with_results(call("a", arguments='{"x"')), ["malformed_arguments:a"]),
        (with_results(("a", "add", None, None)), ["malformed_arguments:a"]),
        (
            with_results(call("a", "b"), call("b", "a"), call("c")),
            ["dependency_cycle:a", "dependency_cycle:b"],
        ),
        (with_results(call("a", "gone")), ["unmet_dependency:a"]),
        (with_results(call(None)), ["missing_result", "orphan_result"]),
        (
            lambda conv_id: [make_tool_call_message(conv_id, 1, call("a"))],
            ["missing_result:a"],
        ),
        (
            lambda conv_id: [make_tool_result_message(conv_id, 1, "a")],
            ["orphan_result:a"],
        ),
        (
            lambda conv_id: [
                make_tool_call_message(conv_id, 1, call("a")),
                make_tool_result_message(conv_id, 0, "a"),
            ],
            ["result_before_call:a"],
        ),
        (
            lambda conv_id: [
                *with_results(call("a"))(conv_id),
                make_tool_result_message(conv_id, 3, "a"),
            ],
            ["repeated_result:a"],
        ),
        (
            lambda conv_id: [
                *with_results(call("a"))(conv_id),
                make_tool_call_message(conv_id, 3, call("a")),
            ],
            ["repeated_call_id:a"],
        ),
        (
            lambda conv_id: [
                *with_results(call("a"))(conv_id),
                make_tool_call_message(conv_id, 3, call("b", "a")),
            ],
            ["missing_result:b"],
        ),
        (
            lambda conv_id: [
                make_text_message(conv_id, 0, "b"),
                make_text_message(conv_id, 0, "a"),
            ],
            ["tied_turns:0"],
        ),
        (
            lambda conv_id: [make_text_message(conv_id, None, None, None)],
            ["missing_role", "missing_turn"],
        ),
        (
            lambda conv_id: [
                make_text_message(conv_id, 0, ""),
                make_text_message(conv_id, 1, "long " * 400_000),
            ],
            [],
        ),
    ]
    rows = [
        row
        for conv_id, (make_rows, _) in enumerate(cases)
        for row in make_rows(conv_id)
    ]
    rows.append(make_text_message(None, 0, "x"))
    records = link(spark, rows).collect()
    expected = {conv_id: problems for conv_id, (_, problems) in enumerate(cases)}
    expected[None] = ["missing_conversation:0"]
    assert {row.conv_id: row.problems for row in records} == expected
    assert sum(len(json.loads(row.json)["messages"]) for row in records) == len(rows)


def test_only_long_conversations_split_into_consecutive_parts_with_same_validity(spark):
    rows = [make_text_message(1, 1000 * turn, str(turn)) for turn in range(-3, 25)]
    rows += [make_text_message(2, 0, str(n)) for n in range(500)]
    rows += [
        make_text_message(3, 4095, "question"),
        make_text_message(3, 4096, "answer"),
    ]
    parts = sorted(link(spark, rows, record_size=10).collect())
    for unsplit, num_parts in zip(
        sorted(link(spark, rows).collect()), (3, 51, 1), strict=True
    ):
        conv_parts = [row for row in parts if row.conv_id == unsplit.conv_id]
        assert [row.part for row in conv_parts] == list(range(num_parts))
        assert all(
            row.n_messages <= 10 and row.valid == (unsplit.conv_id != 2)
            for row in conv_parts
        )
        reassembled = [
            msg for row in conv_parts for msg in json.loads(row.json)["messages"]
        ]
        assert reassembled == json.loads(unsplit.json)["messages"]
    texts = [
        msg["content"] for row in parts[:3] for msg in json.loads(row.json)["messages"]
    ]
    assert (
        texts == list(map(str, range(-3, 25)))
        and sum(row.n_messages for row in parts) == 530
    )


def test_arguments_are_canonicalized_or_preserved_when_invalid(spark):
    canonical = {
        "1e2": "100",
        "100.0": "100",
        "-1.25E-3": "-0.00125",
        '["1e2",0e0]': '["1e2",0]',
    }
    errors = dict.fromkeys(
        ['{"x":1} {"y":2}', '1],"x', "1,2", "01e1", ""], "malformed_arguments"
    )
    errors |= dict.fromkeys(
        ["1e400", "1234567" * 6, "[1e-99999]"], "number_out_of_range"
    )
    texts = [*canonical, *errors]
    rows = [
        make_tool_call_message(n, 1, call("a", name="free", arguments=text))
        for n, text in enumerate(texts)
    ]
    records = link(
        spark, rows + [make_tool_result_message(n, 2, "a") for n in range(len(texts))]
    ).collect()
    for record, text in zip(sorted(records), texts, strict=True):
        assert f'"arguments":{canonical.get(text, json.dumps(text))},' in record.json
        assert record.problems == ([f"{errors[text]}:a"] if text in errors else [])


def test_random_conversations_match_reference_implementation(spark):
    rng, rows, expected = random.Random(1), [], {}
    for conv_id in range(40):
        expected[conv_id] = []
        for turn in range(0, rng.randint(1, 400), 100):
            call_ids = [
                f"{prefix}{turn}"
                for prefix in rng.sample("abcdefgh", rng.randint(1, 6))
            ]
            deps = {
                call_id: rng.sample(call_ids[:n], rng.randint(0, n))
                for n, call_id in enumerate(call_ids)
            }
            rows.append(
                make_tool_call_message(
                    conv_id,
                    turn,
                    *[call(call_id, *deps[call_id]) for call_id in sorted(call_ids)],
                )
            )
            rows += [
                make_tool_result_message(
                    conv_id, turn + rng.randint(1, 99), call_id, call_id
                )
                for call_id in call_ids
            ]
            levels = {}
            for call_id in call_ids:
                levels[call_id] = max(
                    (levels[dep] + 1 for dep in deps[call_id]), default=0
                )
            ordered_ids = sorted(
                call_ids, key=lambda call_id: (levels[call_id], call_id)
            )
            expected[conv_id] += [ordered_ids, *ordered_ids]
    for record in link(spark, rng.sample(rows, len(rows))).collect():
        messages = json.loads(record.json)["messages"]
        actual = [
            msg.get("content") or [c["id"] for c in msg["tool_calls"]]
            for msg in messages
        ]
        assert record.valid and actual == expected.pop(record.conv_id)
    assert not expected


def test_validates_schema_composition_and_refs_and_reports_unsupported_keywords(spark):
    short_string = {"type": "string", "maxLength": 2}
    array_schema = {"type": "array", "items": {"anyOf": [short_string, {"const": 1}]}}
    nested = {"anyOf": [{"const": None}, array_schema]}
    subschemas = [{"minItems": 2}, {"items": False}]
    tree = {
        "properties": {
            "name": {"$ref": "#/$defs/short"},
            "kids": {"items": {"$ref": "#"}},
        }
    }
    tree["$defs"] = {"short": short_string}
    cases = [
        (nested, "null", []),
        (nested, '["éé", 1]', []),
        (nested, '["ab", "abc"]', ["no_match:$"]),
        (tree, '{"name": "a", "kids": [{"kids": [{"name": "b"}]}]}', []),
        (
            tree,
            '{"kids": [{"kids": [{"name": "abc"}]}]}',
            ["too_long:$.kids[0].kids[0].name"],
        ),
        ({"allOf": subschemas}, "[1]", ["too_few_items:$", "not_allowed:$[0]"]),
        (
            {"additionalProperties": {"const": 2}},
            '{"a": 2, "b": 3}',
            ["not_the_constant:$.b"],
        ),
        ({"pattern": "^a", "title": "x"}, '"b"', ["unchecked_keyword:$"]),
        ({"$ref": "other.json"}, "1", ["unchecked_keyword:$"]),
        ({"$ref": "#"}, "1", ["unchecked_keyword:$"]),
    ]
    rows = [(json.dumps(schema), text) for schema, text, _ in cases]
    violations_col = schema_violations(F.parse_json("text"), F.col("schema"))
    actual = (
        table(spark, rows, "schema string, text string")
        .select(violations_col)
        .collect()
    )
    assert [violations for (violations,) in actual] == [
        violations for *_, violations in cases
    ]


def test_topological_sort_orders_calls_after_dependencies(spark):
    rng, rows = random.Random(0), []
    for size in range(12):
        call_ids = rng.sample("abcdefghijklmnop", size)
        calls = [
            call(call_id, *rng.sample(call_ids[:n], min(n, 2)))
            for n, call_id in enumerate(call_ids)
        ]
        rows.append((rng.sample(calls, size),))
    messages = table(spark, rows, f"calls {CALLS_TYPE}")
    result_df = messages.select("calls", sort_calls_topologically(F.col("calls")))
    for calls, (sorted_calls, unresolved) in result_df.collect():
        assert not unresolved and sorted(sorted_calls) == sorted(calls)
        for i, tool_call in enumerate(sorted_calls):
            assert set(tool_call.depends_on) <= {
                earlier.id for earlier in sorted_calls[:i]
            }


def test_arguments_are_validated_recursively(spark):
    arguments_df = table(spark, [(text,) for text in ARGUMENT_CASES], "text string")
    schema = F.lit(json.dumps(TOOL_SCHEMA))
    result_df = arguments_df.select(
        "text", schema_violations(F.parse_json("text"), schema)
    )
    assert {
        text: sorted(violations) for text, violations in result_df.collect()
    } == ARGUMENT_CASES


@pytest.mark.parametrize("rows", [[], [make_text_message(1, 0, "no tools here")]])
def test_input_without_tool_calls_is_valid(spark, rows):
    assert link(spark, rows).filter("valid").count() == len(rows)
