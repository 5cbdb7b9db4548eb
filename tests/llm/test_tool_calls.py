"""Tests for linking, ordering, validating and serialising tool calls, using synthetic chat turns."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from lagwright.llm import jobs
from lagwright.llm.json_schema import canonicalize_json, find_violations
from lagwright.llm.tool_calls import link_tool_calls
from lagwright.sources.tables import create_small_dataframe
from tests.llm.corpus import read_rows, sorted_rows, with_conflicting_columns
from tests.support import physical_plan

TOOLS = {"echo": {"type": "object"}, "add": {"properties": {"n": {"type": "integer"}}}}


def call(call_id: str, name: str = "echo", **arguments) -> str:
    body = json.dumps({"name": name, "id": call_id, "arguments": arguments}, indent=1)
    return f"<tool_call>{body}</tool_call>"


def result(call_id: str, content: object = "done") -> str:
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>\n"


def reference(call_id: str) -> str:
    return "${" + call_id + "}"


def collect_linked_calls(spark, messages) -> list:
    messages_df = create_small_dataframe(
        spark, messages, "conv_id bigint, turn bigint, role string, text string"
    )
    items_df = link_tool_calls(
        with_conflicting_columns(messages_df).repartition(3), TOOLS
    )
    return items_df.orderBy("conv_id", "turn", "step", "json").collect()


def compact(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_job_formats_plain_turns_as_canonical_messages_without_python_udfs(
    spark, sample_dir
):
    expected = []
    for row in read_rows(sample_dir, "conversations"):
        item = {"type": "message", "role": row["role"], "content": row["text"]}
        expected.append((row["conv_id"], row["turn"], compact(item)))
    items_df = jobs.chat_formatting(spark, sample_dir, TOOLS)
    assert sorted_rows(items_df.select("conv_id", "turn", "json")) == sorted_rows(
        expected
    )
    assert not re.search("Python|Arrow|SortMergeJoin", physical_plan(items_df))


def test_orders_results_after_calls_and_calls_after_dependencies(spark):
    calls = call("b", z=["${a.sum}"], y={"é": 1.50, "a": None}) + call("a", "add", n=2)
    messages = [(1, 0, "user", "Add."), (1, 1, "assistant", f"On it.{calls}")]
    messages += [
        (1, 2, "tool", result("b", {"y": 1, "x": [True]})),
        (1, 3, "tool", result("a", 4)),
    ]
    items = collect_linked_calls(spark, messages)
    arguments = {"z": ["${a.sum}"], "y": {"é": 1.5, "a": None}}
    expected = [
        {"type": "message", "role": "user", "content": "Add."},
        {"type": "message", "role": "assistant", "content": "On it."},
        {"type": "tool_call", "id": "a", "name": "add", "arguments": {"n": 2}},
        {"type": "tool_result", "id": "a", "name": "add", "content": 4},
        {"type": "tool_call", "id": "b", "name": "echo", "arguments": arguments},
        {
            "type": "tool_result",
            "id": "b",
            "name": "echo",
            "content": {"y": 1, "x": [True]},
        },
    ]
    assert [item.json for item in items] == list(map(compact, expected))
    assert not any(item.problems for item in items)


def test_orders_random_calls_by_dependency_depth_then_input_order(spark):
    rng, messages, expected = random.Random(0), [], []
    for conv_id in range(30):
        dependencies, depth = {}, {}
        for call_id in map(str, range(2 * conv_id)):
            dependencies[call_id] = rng.sample(
                list(dependencies), min(len(dependencies), rng.randrange(3))
            )
            depth[call_id] = max(
                (depth[dep_id] + 1 for dep_id in dependencies[call_id]), default=0
            )
        input_order = rng.sample(list(dependencies), len(dependencies))
        text = "".join(
            call(call_id, of=list(map(reference, dependencies[call_id])))
            for call_id in input_order
        )
        messages.append((conv_id, 0, "assistant", text))
        expected += [
            (conv_id, call_id) for call_id in sorted(input_order, key=depth.get)
        ]
    calls = [
        item
        for item in collect_linked_calls(spark, messages)
        if item.kind == "tool_call"
    ]
    assert [(item.conv_id, item.call_id) for item in calls] == expected


def test_reports_all_validation_errors_without_dropping_items(spark):
    encoded_call = json.dumps(
        {"id": "encoded", "name": "add", "arguments": '{"n": "two"}'}
    )
    turns = [
        ("tool", result("early")),
        ("assistant", call("x", of="${y}") + call("y", of="${x}") + call("early")),
        ("tool", result("x") + result("y") + result("x", "again") + result("stray")),
        ("assistant", call("x") + call("ahead", "fly", of="${encoded}")),
        ("assistant", f"<tool_call>{encoded_call}</tool_call><tool_call>{{cut off"),
        ("tool", "<tool_response>no JSON</tool_response>"),
    ]
    messages = [(1, turn, role, text) for turn, (role, text) in enumerate(turns)]
    items = collect_linked_calls(spark, [*messages, (2, 9, "tool", result("ahead"))])
    assert [
        (i.turn, i.kind, i.call_id, i.problems) for i in items if i.kind != "message"
    ] == [
        (1, "tool_call", "early", []),
        (1, "tool_result", "early", ["before_call"]),
        (1, "tool_call", "x", ["cyclic_reference"]),
        (1, "tool_result", "x", []),
        (1, "tool_call", "y", ["cyclic_reference"]),
        (1, "tool_result", "y", []),
        (2, "tool_result", "x", ["duplicate_result"]),
        (2, "tool_result", "stray", ["no_call"]),
        (3, "tool_call", "x", ["duplicate_id"]),
        (
            3,
            "tool_call",
            "ahead",
            ["unknown_tool", "no_result", "unresolved_reference"],
        ),
        (4, "tool_call", "encoded", ["$.n: type", "no_result"]),
        (4, "tool_call", None, ["malformed"]),
        (5, "tool_result", None, ["malformed"]),
        (9, "tool_result", "ahead", ["no_call"]),
    ]


def test_handles_edge_case_rows_and_long_conversation(spark):
    edge_case_rows = [
        (None, None, "assistant", call("a")),
        (None, 0, "tool", result("a", "x" * 500_000)),
    ] * 2
    edge_case_rows += [
        (1, 0, None, call("quoted")),
        (1, 1, "tool", "plain output"),
        (1, 2, "assistant", None),
    ]
    long_conversation = [
        (2, 2 * n, "assistant", call(f"c{n}", of=reference(f"c{n // 2}")))
        for n in range(999)
    ]
    long_conversation[0] = 2, 0, "assistant", call("c0")
    long_conversation += [(2, 2 * n + 1, "tool", result(f"c{n}")) for n in range(999)]
    items = collect_linked_calls(spark, edge_case_rows + long_conversation)
    assert not any(item.problems for item in items)
    kinds_per_call = ["message", "tool_call", "tool_result"]
    assert [item.kind for item in items] == sorted(2 * kinds_per_call) + 3 * [
        "message"
    ] + 999 * kinds_per_call
    plain_messages = [
        (item["role"], item["content"])
        for item in (json.loads(i.json) for i in items[6:9])
    ]
    assert plain_messages == [
        (None, call("quoted")),
        ("tool", "plain output"),
        ("assistant", ""),
    ]
    assert collect_linked_calls(spark, []) == []


def test_validates_nested_json_against_schema(spark):
    stop_schema = {
        "type": "object",
        "required": ["city"],
        "additionalProperties": {"minLength": 2},
    }
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "days": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 10},
            "mode": {"enum": ["rail", 1, {"b": 1, "a": 2}]},
            "code": {
                "anyOf": [{"type": "string", "pattern": "^[A-Z]+$"}, {"const": False}]
            },
            "stops": {"type": "array", "maxItems": 2, "items": stop_schema},
        },
    }
    cases = {
        '{"days": 2.0, "mode": {"a": 2, "b": 1.0}, "code": "AB", "stops": [{"city": "Ur"}]}': [],
        '{"days": null, "code": false}': [],
        '{"days": 0.5, "mode": "1"}': [
            "$.days: type",
            "$.days: minimum",
            "$.mode: enum",
        ],
        '{"days": 10, "code": "ab"}': ["$.code: anyOf", "$.days: exclusiveMaximum"],
        '{"days": "3", "x": 1}': ["$.days: type", "$.x: not allowed"],
        '{"stops": [{"city": "A"}, {}, 3]}': [
            "$.stops: maxItems",
            "$.stops[0].city: minLength",
            "$.stops[1].city: required",
            "$.stops[2]: type",
        ],
        "[1]": ["$: type"],
    }
    json_df = create_small_dataframe(spark, [(text,) for text in cases], "text string")
    assert (
        dict(
            json_df.select(
                "text", find_violations(canonicalize_json("text"), schema)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match=r"\$ref"):
        find_violations(F.col("text"), {"items": {"$ref": "#"}})
