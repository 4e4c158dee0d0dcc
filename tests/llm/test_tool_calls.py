import json

import pytest
from pyspark.sql.functions import parse_json, sort_array

from riskframes.llm.json_schema import violations
from riskframes.llm.tool_calls import format_chats
from tests.comparison import collect_by_key
from tests.llm.corpus import with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}


def make_tool_call(call_id, *depends_on, name="add", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "arguments": arguments or {"x": 1},
        "depends_on": depends_on,
    }
    return f"<tool_call> {json.dumps(body, indent=1)} </tool_call>"


def result(call_id, content="ok"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


# All chat turns here are synthetic test data.
CHATS = {
    1: [
        ("user", 'say "é"\n' + make_tool_call("quoted")),
        (
            "assistant",
            "On it."
            + make_tool_call("c", "b", "a")
            + make_tool_call("b", "a")
            + make_tool_call("a", arguments='{"z": 1.50, "x": 2}'),
        ),
        result("c"),
        result("a", {"z": None, "a": [1]}),
        result("b"),
        ("assistant", make_tool_call("d", "c")),
        result("d"),
    ],
    2: [
        result("a"),
        (
            "assistant",
            make_tool_call("a", "b")
            + make_tool_call("b", "a")
            + make_tool_call("u", name="nope")
            + "<tool_call>{oops</tool_call>",
        ),
        ("assistant", make_tool_call("b", "later", arguments={"x": "1"})),
        result("b"),
        result("b", "again"),
        ("assistant", make_tool_call("later", "missing")),
        ("tool", "not json"),
    ],
    3: [(None, None), ("assistant", "<tool_call>" * 20_000), ("user", "")],
}


@pytest.fixture(scope="module")
def chats(spark):
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in CHATS.items()
        for turn, message in enumerate(messages)
    ]
    rows += [*rows[:4], (None, None, "assistant", make_tool_call("a"))]
    return collect_by_key(
        format_chats(
            with_clashing_columns(spark.createDataFrame(rows[::-1], SCHEMA)), TOOLS
        )
    )


def test_sorts_calls_and_results_in_dependency_order(chats):
    messages = json.loads(chats[1].chat_json)["messages"]
    assert (
        chats[1].n_messages,
        chats[1].n_calls,
        chats[1].n_answered,
        chats[1].problems,
    ) == (7, 4, 4, [])
    assert messages[0] == {"role": "user", "content": CHATS[1][0][1]}
    assert messages[1]["content"] == "On it."
    assert messages[1]["tool_calls"] == [
        {"id": "a", "name": "add", "arguments": {"x": 2, "z": 1.5}},
        {"id": "b", "name": "add", "arguments": {"x": 1}, "depends_on": ["a"]},
        {"id": "c", "name": "add", "arguments": {"x": 1}, "depends_on": ["a", "b"]},
    ]
    assert [message.get("tool_call_id") for message in messages] == [
        None,
        None,
        "a",
        "b",
        "c",
        None,
        "d",
    ]
    assert messages[2]["content"] == {"z": None, "a": [1]}


def test_chat_json_is_canonical(chats):
    for row in chats.values():
        parsed = json.loads(row.chat_json)
        assert row.chat_json == json.dumps(
            parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )


def test_reports_all_validation_errors_without_dropping_messages(chats):
    assert (chats[2].n_messages, chats[2].n_calls, chats[2].n_answered) == (7, 6, 1)
    assert sorted(chats[2].problems) == [
        *("a: dependency_cycle", "a: orphan_result", "a: unanswered"),
        *(
            "b: $.x:type",
            "b: dependency_cycle",
            "b: duplicate_id",
            "b: orphan_result",
            "b: unmet_dependency",
        ),
        *("later: unanswered", "later: unmet_dependency", "malformed", "orphan_result"),
        *("u: unanswered", "u: unknown_tool", "unanswered"),
    ]
    assert json.loads(chats[3].chat_json)["messages"][0] == {
        "role": "unknown",
        "content": "",
    }
    assert (chats[3].n_messages, chats[None].part, chats[None].problems) == (
        3,
        None,
        ["a: unanswered"],
    )


def test_bounds_part_size_for_long_conversations_and_duplicate_turn_numbers(spark):
    rows = [
        (conv_id, n * conv_id, "user", str(n)) for conv_id in (0, 1) for n in range(200)
    ]
    parts = format_chats(
        spark.createDataFrame(rows, SCHEMA), {}, turns_per_part=20
    ).collect()
    assert sum(row.n_messages for row in parts) == 400
    assert max(row.n_messages for row in parts) <= 40


def test_empty_input_returns_no_rows(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA), TOOLS).collect() == []


def test_validates_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 0, "exclusiveMaximum": 10},
            "tags": {
                "type": "array",
                "maxItems": 2,
                "items": {"type": "string", "pattern": "^a", "minLength": 2},
            },
            "mode": {"anyOf": [{"enum": ["on", 1.0]}, {"const": {"b": 1, "a": 2}}]},
        },
    }
    cases = {
        '{"n": 2.0, "tags": ["ab"], "mode": 1}': [],
        '{"n": null, "mode": {"a": 2, "b": 1}}': [],
        '{"n": 10, "mode": "1"}': ["$.mode:anyOf", "$.n:exclusiveMaximum"],
        '{"n": -0.5}': ["$.n:minimum", "$.n:type"],
        '{"n": 0, "tags": ["b", 1]}': [
            "$.tags[]:minLength",
            "$.tags[]:pattern",
            "$.tags[]:type",
        ],
        '{"n": 0, "tags": ["aa", "ab", "ac"]}': ["$.tags:maxItems"],
        '{"N": null}': ["$.*:unexpected", "$.n:required"],
        "[]": ["$:type"],
    }
    json_df = spark.createDataFrame([(text,) for text in cases], "text string")
    violations_df = json_df.select(
        "text", sort_array(violations(parse_json("text"), schema))
    )
    assert dict(violations_df.collect()) == cases
    with pytest.raises(ValueError, match="oneOf"):
        violations(parse_json("text"), {"oneOf": []})
