from __future__ import annotations

import json

import pytest

from revspan.llm import tool_calls

SEARCH = {
    "type": "object",
    "properties": {"q": {"type": "string"}, "n": {"type": "integer"}, "tags": {"type": "array", "items": {"enum": ["a", "b"]}}},
    "required": ["q"],
    "additionalProperties": False,
}


def call(id_, name="search", arguments='{"q": "x"}'):
    return {"id": id_, "name": name, "arguments": arguments}


def says(*calls):
    return json.dumps({"tool_calls": calls})


def answer(id_, content="ok"):
    return json.dumps({"tool_call_id": id_, "content": content})


def link(spark, turns):
    rows = [(c, t, r, x, "e") for c, t, r, x in turns]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, errors string")
    return {(r["conv_id"], r["call_id"]): r for r in tool_calls.link_tool_calls(messages, {"search": SEARCH}).collect()}


# The chats are made up for the tests.
def test_calls_are_linked_ordered_and_checked(spark):
    used = json.dumps({"n": 2, "q": {"$result": "a"}})
    found = link(
        spark,
        [
            (1, 0, "user", "find é"),
            (1, 1, "assistant", says(call("b", arguments=used), call("a"), call("c", arguments='{"q": {"$result": "b"}}'))),
            (1, 2, "tool", answer("b", "é")),
            (1, 3, "tool", answer("a")),
            (1, 4, "tool", answer("a", "again")),
            (1, 5, "tool", answer("nobody")),
            (2, 0, "assistant", says(call("a", arguments='{"n": true, "z": 1, "tags": ["a", "c"]}'), call("x", "unknown"), call("y", arguments="{"))),
            (3, 0, "assistant", says(call("a", arguments='{"q": {"$result": "b"}}'), call("b", arguments='{"q": {"$result": "a"}}'))),
            (4, 0, "assistant", "plain text"),
            (4, 1, None, None),
            (4, 2, "assistant", None),
        ],
    )
    assert {k: r["level"] for k, r in found.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "a"): 0, (2, "x"): 0, (2, "y"): 0, (3, "a"): None, (3, "b"): None,
    }
    assert found[1, "b"]["record"] == '{"arguments":{"n":2,"q":{"$result":"a"}},"id":"b","name":"search","result":"é"}'
    assert (found[1, "a"]["result_turn"], found[1, "c"]["result_turn"]) == (3, None)
    assert found[1, "a"]["errors"] == []
    assert sorted(found[2, "a"]["errors"]) == [
        "$.n: not of type integer", "$.q: missing", "$.tags[1]: not one of the allowed values", "$.z: unknown",
    ]
    assert (found[2, "x"]["errors"], found[2, "y"]["errors"]) == (["unknown tool"], ["arguments are not JSON"])


def test_no_messages(spark):
    assert link(spark, []) == {}


def test_calls_that_share_or_lack_an_identifier(spark):
    first, second = json.dumps({"q": "one"}), json.dumps({"q": {"$result": "c0"}})
    turns = [
        (1, 0, "tool", answer("c0", "too early")),
        (1, 1, "assistant", says(call("c0", arguments=first))),
        (1, 2, "tool", answer("c0", "r1")),
        (1, 3, "assistant", says(call("c0"), call("c1", arguments=second), call(None))),
        (1, 4, "tool", answer("c0", "r2")),
        (1, 5, "assistant", says(call("c0"), call("c0"))),
        (1, 6, "tool", answer("c0", "r4")),
        (1, 6, "tool", answer(None, "nobody")),
    ]
    messages = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = tool_calls.link_tool_calls(messages, {"search": SEARCH}).collect()
    found = sorted((r["turn"], str(r["call_id"]), str(json.loads(r["record"])["result"]), r["level"]) for r in rows)
    assert found == [
        (1, "c0", "r1", 0), (3, "None", "None", 0), (3, "c0", "r2", 0), (3, "c1", "None", 1), (5, "c0", "None", 0), (5, "c0", "r4", 0),
    ]
    assert [r["errors"] for r in rows if r["call_id"] is None] == [["no identifier"]]


def test_schema_constraints():
    schema = {
        "type": ["object", "null"],
        "properties": {
            "n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 5},
            "s": {"anyOf": [{"type": "string", "pattern": "^a", "maxLength": 3}, {"const": 1}]},
            "l": {"type": "array", "minItems": 1, "items": {"type": "number"}},
        },
        "additionalProperties": {"type": "boolean"},
    }
    tool_calls.check_schema(schema)
    good = [None, {"n": 4, "s": "abc"}, {"n": 2.0, "s": 1, "l": [1, 2.5], "more": True}]
    assert [tool_calls.schema_errors(v, schema) for v in good] == [[], [], []]
    bad = [3, {"n": 0}, {"n": 5}, {"n": True}, {"s": "abcd"}, {"s": True}, {"l": []}, {"l": ["x"]}, {"more": 1}]
    assert [len(tool_calls.schema_errors(v, schema)) for v in bad] == [1] * len(bad)
    with pytest.raises(ValueError, match="oneOf"):
        tool_calls.check_schema({"properties": {"a": {"oneOf": []}}})
