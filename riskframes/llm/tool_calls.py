"""Convert chat logs with tool calls to canonical JSON using only built-in Spark functions.

Messages have `conv_id`, `turn`, `role` and `text`. Assistant text may contain tool calls, each formatted as
`<tool_call>{"id": ..., "name": ..., "arguments": {...}, "depends_on": [ids]}</tool_call>`; the
arguments may also be a JSON-encoded string. A tool result is a message with role `tool` whose text is
`{"tool_call_id": ..., "content": ...}`.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    lit,
    min_by,
    parse_json,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from riskframes.functions.columns import all_not_null
from riskframes.llm.expressions import let
from riskframes.llm.frames import join_annotations, stage
from riskframes.llm.json_schema import violations

# Stop at the next opening or closing tag so that matching stays linear even with unclosed blocks.
_TOOL_CALL_PATTERN = r"<tool_call>((?:[^<]++|<(?!/?tool_call>))*+)</tool_call>"
_CALL_JOIN_KEY = ["conv_id", "call_id"]


def link_tool_calls(
    messages: DataFrame, tools: Mapping[str, Mapping]
) -> tuple[DataFrame, DataFrame]:
    """Return the tool calls and tool results of all conversations, matched on conversation and call ID.

    `tools` maps each tool name to the JSON Schema of its arguments. Each call has a `step` (its topological
    order within the message) and a list of `problems`. If an ID is reused, the first call with that ID is
    matched to the earliest result in a later turn. That result's `call` column holds the call's position;
    it is null for unmatched results.
    """
    messages = _with_message_id(messages)
    calls = stage(_extract_calls(messages, tools).distinct())
    body = try_parse_json("text")
    content = to_json(try_variant_get(body, "$.content", "variant"))
    results = stage(
        messages.filter(col("role") == "tool")
        .select(
            "conv_id",
            "turn",
            "message",
            try_variant_get(body, "$.tool_call_id", "string").alias("call_id"),
            coalesce(content, _to_json_value(col("text"))).alias("content"),
        )
        .distinct()
    )
    call_pos = struct("turn", "message", "step")
    result_pos = struct("turn", "message")
    first_calls = calls.groupBy(*_CALL_JOIN_KEY).agg(
        min_by(call_pos, struct("turn", "message", "written")).alias("call")
    )
    later_results = _hash_join(results, first_calls).filter(
        col("turn") > col("call.turn")
    )
    # Keep one row per join key so that heavily duplicated IDs cannot cause join fan-out.
    links = stage(
        _hash_join(
            first_calls,
            later_results.groupBy(*_CALL_JOIN_KEY).agg(
                F.min(result_pos).alias("answer")
            ),
        )
    )

    dependencies = calls.select(
        "conv_id", "turn", "message", "step", explode("depends_on").alias("call_id")
    )
    is_met = (col("call.turn") < col("turn")) | (col("call.message") == col("message"))
    step_key = ["conv_id", "message", "step"]
    unmet_flags = (
        _hash_join(dependencies, links)
        .groupBy(*step_key)
        .agg(bool_or(~is_met.eqNullSafe(True)).alias("unmet"))
    )
    problems = array(
        when(col("call") != call_pos, "duplicate_id").when(
            col("answer").isNull(), "unanswered"
        ),
        when(col("unmet"), "unmet_dependency"),
    )
    linked_calls = _hash_join(_hash_join(calls, links), unmet_flags, step_key)
    return (
        linked_calls.withColumn(
            "problems", concat("problems", array_compact(problems))
        ).drop("call", "answer", "unmet"),
        _hash_join(results, links)
        .withColumn("call", when(col("answer") == result_pos, col("call")))
        .drop("answer"),
    )


def format_chats(
    messages: DataFrame, tools: Mapping[str, Mapping], turns_per_part: int = 1_024
) -> DataFrame:
    """Serialise each conversation to canonical JSON.

    Returns `conv_id`, `part`, `piece`, `n_messages`, `n_calls`, `n_answered`, `problems` and `chat_json`.

    The JSON is compact with sorted keys. Messages are ordered by turn and calls by dependency, and each
    matched result directly follows the message that made the call. Invalid records are retained:
    `problems` lists malformed calls, unknown tools, invalid arguments, dependency cycles, duplicate IDs,
    unanswered calls and orphan results.

    To bound row size, long conversations are split into parts of `turns_per_part` turns, and parts that are
    oversized because messages share turns are split further into pieces. Rows are deduplicated, ties within
    a turn are broken by hash, and messages with a null turn get a null `part`. Null text defaults to empty and
    a null role to `unknown`. Rows with a null `conv_id` are never linked, and other columns are ignored.
    """
    calls, results = link_tool_calls(messages, tools)
    is_assistant = col("role") == "assistant"
    is_matched = col("call").isNotNull()
    message_json = _to_json_object(
        content=_to_json_value(
            when(
                is_assistant, regexp_replace("text", _TOOL_CALL_PATTERN, "")
            ).otherwise(col("text"))
        ),
        role=_to_json_value(col("role")),
        tool_calls=when(
            is_assistant & col("text").contains("</tool_call>"),
            _serialise_calls(col("text")),
        ),
    )
    result_json = _to_json_object(
        content=col("content"),
        role=lit('"tool"'),
        tool_call_id=_to_json_value(col("call_id")),
    )
    call_problems = transform(
        "problems", lambda problem: concat_ws(": ", "call_id", problem)
    )
    entries = [
        _with_message_id(messages)
        .filter(col("role") != "tool")
        .select("conv_id", "turn", "message", message_json.alias("json")),
        calls.select(
            "conv_id", "turn", "message", "step", call_problems.alias("problems")
        ),
        results.select(
            "conv_id",
            *(
                coalesce(f"call.{name}", name).alias(name)
                for name in ("turn", "message")
            ),
            "call.step",
            result_json.alias("json"),
            when(
                ~is_matched, array(concat_ws(": ", "call_id", lit("orphan_result")))
            ).alias("problems"),
        ),
    ]
    entries = entries[0].unionByName(entries[1], True).unionByName(entries[2], True)

    part_key = {"conv_id": col("conv_id"), "part": floor(col("turn") / turns_per_part)}
    part_sizes = messages.groupBy(
        *(value.alias(name) for name, value in part_key.items())
    ).count()
    entries, oversized = join_annotations(
        entries, stage(part_sizes.filter(col("count") > 2 * turns_per_part)), part_key
    )
    piece = coalesce(pmod("message", ceil(oversized["count"] / turns_per_part)), lit(0))
    entries_col = col("entries")
    matched_results = F.filter(
        entries_col, lambda entry: entry["json"].isNotNull() & entry["step"].isNotNull()
    )
    return (
        entries.groupBy("conv_id", part_key["part"].alias("part"), piece.alias("piece"))
        .agg(
            sort_array(
                collect_set(struct("turn", "message", "step", "json", "problems"))
            ).alias("entries")
        )
        .select(
            "conv_id",
            "part",
            "piece",
            size(array_compact(entries_col["json"])).alias("n_messages"),
            size(F.filter(entries_col, lambda entry: entry["json"].isNull())).alias(
                "n_calls"
            ),
            size(matched_results).alias("n_answered"),
            flatten(array_compact(entries_col["problems"])).alias("problems"),
            _to_json_object(messages=_to_json_array(entries_col["json"])).alias(
                "chat_json"
            ),
        )
    )


def _with_message_id(messages: DataFrame) -> DataFrame:
    filled = messages.select("conv_id", "turn", "role", "text").fillna(
        {"role": "unknown", "text": ""}
    )
    return filled.withColumn("message", xxhash64("turn", "role", "text"))


def _hash_join(
    df: DataFrame, lookup: DataFrame, on: list[str] = _CALL_JOIN_KEY
) -> DataFrame:
    return df.join(lookup.hint("rebalance").hint("shuffle_hash"), on, "left")


def _extract_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    call_messages = messages.filter(
        (col("role") == "assistant") & col("text").contains("</tool_call>")
    )
    exploded = call_messages.select(
        "*", posexplode(_sort_calls_topologically(col("text"))).alias("step", "call")
    )
    calls = exploded.select("conv_id", "turn", "message", "step", "call.*")
    validation_errors = when(
        ~all_not_null(["call_id", "name", "arguments"]), lit(["malformed"])
    )
    for name, schema in tools.items():
        schema_errors = let(parse_json("arguments"), partial(violations, schema=schema))
        validation_errors = validation_errors.when(col("name") == name, schema_errors)
    cycle_errors = array_compact(array(when(col("cyclic"), "dependency_cycle")))
    problems = concat(validation_errors.otherwise(lit(["unknown_tool"])), cycle_errors)
    return calls.withColumn("problems", problems).drop("cyclic", "block")


def _parse_call(block: Column, written: Column) -> Column:
    def extract_fields(call: Column) -> Column:
        # Extracting as a string yields JSON text for both objects and JSON-encoded strings.
        arguments = coalesce(try_variant_get(call, "$.arguments", "string"), lit("{}"))
        depends_on = try_variant_get(call, "$.depends_on", "array<string>")
        return struct(
            written.alias("written"),
            try_variant_get(call, "$.id", "string").alias("call_id"),
            try_variant_get(call, "$.name", "string").alias("name"),
            to_json(try_parse_json(arguments)).alias("arguments"),
            coalesce(array_compact(depends_on), array()).alias("depends_on"),
            block.alias("block"),
        )

    return let(try_parse_json(block), extract_fields)


def _sort_calls_topologically(text: Column) -> Column:
    """Sort a message's calls level by level with Kahn's algorithm, placing calls blocked by a cycle last."""

    def make_state(done: Column, pending: Column, made_progress: Column) -> Column:
        return struct(
            done.alias("done"), pending.alias("waiting"), made_progress.alias("moving")
        )

    def process_level(state: Column, _: Column) -> Column:
        def advance(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(call["depends_on"], pending_ids)

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            return make_state(
                concat(state["done"], ready),
                F.filter(state["waiting"], is_blocked),
                size(ready) > 0,
            )

        return when(
            state["moving"], let(array_compact(state["waiting"]["call_id"]), advance)
        ).otherwise(state)

    def with_cyclic_flag(calls: Column, cyclic: bool) -> Column:
        return transform(calls, lambda call: call.withField("cyclic", lit(cyclic)))

    def finish(state: Column) -> Column:
        return concat(
            with_cyclic_flag(state["done"], False),
            with_cyclic_flag(state["waiting"], True),
        )

    def sort_calls(calls: Column) -> Column:
        return aggregate(
            calls,
            make_state(F.slice(calls, 1, 0), calls, lit(True)),
            process_level,
            finish,
        )

    return let(
        transform(regexp_extract_all(text, lit(_TOOL_CALL_PATTERN), 1), _parse_call),
        sort_calls,
    )


def _serialise_calls(text: Column) -> Column:
    def serialise(call: Column) -> Column:
        is_well_formed = (
            call["call_id"].isNotNull()
            & call["name"].isNotNull()
            & call["arguments"].isNotNull()
        )
        depends_on = when(
            size(call["depends_on"]) > 0,
            _to_json_value(sort_array(array_distinct(call["depends_on"]))),
        )
        call_id = _to_json_value(call["call_id"])
        name = _to_json_value(call["name"])
        call_json = _to_json_object(
            arguments=call["arguments"], depends_on=depends_on, id=call_id, name=name
        )
        return when(is_well_formed, call_json).otherwise(
            _to_json_object(malformed=_to_json_value(call["block"]))
        )

    return _to_json_array(transform(_sort_calls_topologically(text), serialise))


def _to_json_value(value: Column) -> Column:
    return to_json(value.cast("variant"))


def _to_json_object(**members: Column) -> Column:
    """Build a JSON object with sorted keys from JSON-encoded members, omitting null members."""
    pairs = (concat(lit(f'"{name}":'), members[name]) for name in sorted(members))
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))


def _to_json_array(items: Column) -> Column:
    return concat(lit("["), array_join(items, ","), lit("]"))
