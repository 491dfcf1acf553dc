"""Tests for linking tool calls to their results. All chat turns and tools are synthetic."""

import json
import random

import pytest

from ordermill.llm.json_values import (
    canonical,
    parse_strict_json,
    check_schema_supported,
    iter_schema_violations,
)
from ordermill.llm.tool_calls import EVENT_ORDER, link_tool_calls, build_transcripts
from tests.llm.corpus import MANY_PARTITIONS
from tests.support import get_executed_plan, create_dataframe, rows, settings

ADD = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "minItems": 1,
            "items": {"type": "integer", "minimum": 0},
        },
        "unit": {"anyOf": [{"type": "null"}, {"enum": ["kg", 1]}]},
    },
    "required": ["terms"],
    "additionalProperties": False,
}


def _make_tool_call(
    call_id: str, *dependencies: str, name: str = "add", terms: object = (1,)
) -> str:
    fields = {
        "name": name,
        "id": call_id,
        "depends_on": dependencies,
        "arguments": {"terms": terms},
    }
    return f"<tool_call>{json.dumps(fields)}</tool_call>"


def _make_tool_result(call_id: str, content: object = "ok") -> str:
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def _link_calls(spark, messages: list[tuple]):
    messages_df = create_dataframe(
        spark, "conv_id bigint, turn bigint, role string, text string", messages
    )
    conflicting_columns_df = messages_df.coalesce(2).selectExpr(
        "*", "1 AS step", "2 AS link", "3 AS json"
    )
    return link_tool_calls(conflicting_columns_df, {"add": ADD})


def test_equivalent_json_has_same_canonical_form():
    variants = [
        '{"b": [1.0, 1e2, 0.5], "a": "\\u00e9\\n"}',
        '{ "a":"é\\u000a","b":[1,100,5e-1] }',
    ]
    assert {canonical(parse_strict_json(text)) for text in variants} == {
        '{"a":"é\\n","b":[1,100,0.5]}'
    }


@pytest.mark.parametrize(
    "text", ["", '{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 200 + "]" * 200]
)
def test_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


@pytest.mark.parametrize(
    "arguments, faults",
    [
        ({"terms": [0, 7], "unit": None}, []),
        ([], ["$: type"]),
        ({"unit": True}, ["$.terms: required", "$.unit: anyOf"]),
        ({"terms": [], "extra": 1}, ["$.extra: not allowed", "$.terms: minItems"]),
        ({"terms": [True, -1]}, ["$.terms[0]: type", "$.terms[1]: minimum"]),
        ({"terms": [0.5]}, ["$.terms[0]: type"]),
    ],
)
def test_schema_violations_include_path_and_keyword(arguments, faults):
    assert list(iter_schema_violations(arguments, ADD)) == faults


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema_supported({"properties": {"a": {"oneOf": []}}})


def test_calls_are_topologically_sorted_and_paired_with_results(spark):
    rng, messages, dependencies = random.Random(0), [], {}
    for turn in range(0, 120, 2):
        conv_id, ids = max(turn - 80, 0), [f"{turn}.{index}" for index in range(6)]
        dependencies |= {
            call_id: rng.sample(ids[:n], min(n, 2)) for n, call_id in enumerate(ids)
        }
        calls = "".join(
            _make_tool_call(call_id, *dependencies[call_id])
            for call_id in rng.sample(ids, 6)
        )
        results = "".join(
            _make_tool_result(call_id, call_id) for call_id in rng.sample(ids, 6)
        )
        messages.append((conv_id, turn, "assistant", calls))
        messages.append((conv_id, 999 - turn, "tool", results))
    with settings(spark, MANY_PARTITIONS):
        linked_df = _link_calls(spark, messages).orderBy("conv_id", *EVENT_ORDER)
        assert "ShuffledHashJoin" in get_executed_plan(linked_df)
        events, completed_ids = linked_df.collect(), set()
    for call, result in zip(events[::2], events[1::2]):
        assert (call.kind, result.kind, call.problems + result.problems) == (
            "call",
            "result",
            [],
        )
        assert (
            json.loads(result.json)["content"] == call.call_id and result.tool == "add"
        )
        assert completed_ids >= set(dependencies[call.call_id])
        completed_ids.add(call.call_id)
    assert completed_ids == set(dependencies)


def test_invalid_and_unmatched_events_are_retained_and_flagged(spark):
    initial_calls = [
        _make_tool_call("a", "b"),
        _make_tool_call("b", "a"),
        _make_tool_call("c", "?", "later"),
        _make_tool_call("d", name="sub"),
    ]
    messages = [
        (
            1,
            0,
            "assistant",
            "".join([*initial_calls, _make_tool_call("e", terms=[-1]), "<tool_call>{"]),
        ),
        (
            1,
            1,
            "tool",
            "".join(map(_make_tool_result, "abcddx")) + "<tool_result>[]</tool_result>",
        ),
        (1, 2, "assistant", _make_tool_call("later", "a") + _make_tool_call("a")),
        (2, 0, "tool", _make_tool_result("e")),
        (2, 1, "user", _make_tool_call("quoted")),
    ]
    linked_df = _link_calls(spark, messages)
    problems_df = linked_df.selectExpr(
        "conv_id", "kind", "call_id", "concat_ws(' & ', problems)"
    )
    assert rows(problems_df) == [
        (1, "call", None, "malformed"),
        (1, "call", "a", "cyclic_dependency"),
        (1, "call", "a", "duplicate_call"),
        (1, "call", "b", "cyclic_dependency"),
        (1, "call", "c", "later_dependency & unknown_dependency"),
        (1, "call", "d", "unknown_tool"),
        (1, "call", "e", "invalid_arguments $.terms[0]: minimum & missing_result"),
        (1, "call", "later", "missing_result"),
        (1, "result", None, "malformed"),
        *((1, "result", call_id, "") for call_id in "abcd"),
        (1, "result", "d", "duplicate_result"),
        (1, "result", "x", "orphan_result"),
        (2, "message", None, ""),
        (2, "result", "e", "orphan_result"),
    ]


def test_transcripts_handle_edge_case_rows(spark):
    call = {"id": "a", "name": "add", "arguments": '{"terms": [2.0]}'}
    assistant_text = f"Hm. <tool_call>{json.dumps(call)}</tool_call>"
    messages = [
        (None, 5, "tool", _make_tool_result("a", None)),
        (None, None, "assistant", assistant_text),
    ]
    messages += [(1, 0, None, None)] * 3 + [(1, 1, "user", "x" * 100_000)]
    assert rows(build_transcripts(_link_calls(spark, messages), part_events=3)) == [
        (
            None,
            0,
            3,
            0,
            '[{"content":"Hm.","role":"assistant"},{"role":"assistant","tool_call":'
            '{"arguments":{"terms":[2]},"depends_on":[],"id":"a","name":"add"}},'
            '{"content":null,"role":"tool","tool_call_id":"a"}]',
        ),
        (1, 0, 3, 0, canonical([{"content": "", "role": None}] * 3)),
        (1, 1, 1, 0, canonical([{"content": "x" * 100_000, "role": "user"}])),
    ]
    assert build_transcripts(_link_calls(spark, [])).collect() == []
