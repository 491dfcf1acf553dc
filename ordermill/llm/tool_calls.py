"""Link tool calls in chat logs to their results and serialize them as canonical JSON.

A log has one row per message: `conv_id`, `turn`, `role` and `text`. Assistant messages may contain

    <tool_call>{"id": "a", "name": "search", "arguments": {...}, "depends_on": ["b"]}</tool_call>

any number of times, and messages with the role `tool` may contain

    <tool_result>{"id": "a", "content": ...}</tool_result>

Arguments may also be a JSON-encoded string. Call ids are scoped to their conversation. Calls and
results are hash-joined on (`conv_id`, `call_id`), so a conversation never has to fit in one task.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.batches import split_text_batches
from ordermill.llm.corpus import text_or_empty
from ordermill.llm.json_values import (
    canonical,
    parse_strict_json,
    check_schema_supported,
    iter_schema_violations,
)
from ordermill.operators.joins import find_keys_to_salt, lookup_join
from ordermill.operators.ranking import add_row_numbers
from ordermill.sources.shared import stage

EVENT_ORDER = ("turn", "message_key", "step")

_EVENT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "message_key": pa.int64(),
        "step": pa.int32(),
        "role": pa.string(),
        "kind": pa.string(),
        "call_id": pa.string(),
        "tool": pa.string(),
        "needs": pa.list_(pa.string()),
        "problems": pa.list_(pa.string()),
        "json": pa.string(),
    }
)
# Flag duplicate or unmatched calls and results, based on the first call and result for each id.
_LINK_PROBLEM_SQL = """
    CASE WHEN kind = 'call' AND place != first_call.place THEN 'duplicate_call'
         WHEN kind = 'call' THEN IF(first_result IS NULL, 'missing_result', NULL)
         WHEN first_call IS NULL THEN 'orphan_result'
         WHEN place != first_result THEN 'duplicate_result'
    END"""


@dataclass
class _Event:
    """Plain text, a tool call or a tool result. `needs` lists the call ids it depends on."""

    kind: str
    body: dict
    call_id: str | None = None
    tool: str | None = None
    needs: list[str] = field(default_factory=list)
    problems: list[str] = field(default_factory=list)


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Parse chat logs into one row per message, tool call and tool result.

    `tool_schemas` maps each tool name to the JSON Schema of its arguments.

    The output columns are `conv_id`, the `EVENT_ORDER` columns, `role`, `kind` (message, call or
    result), `call_id`, `tool`, a list of `problems`, and the event as canonical `json`.

    Sorting by `EVENT_ORDER` puts a conversation in topological order. A message's calls follow its
    text, each after its dependencies and otherwise in their original order. Each result directly
    follows its call, regardless of where it was logged. Ties within a turn are broken by the
    `message_key` hash. Null turns sort first, null conversation ids form a single conversation,
    and null text is treated as empty. Invalid events are kept and flagged in `problems`:

    * `malformed`: the block can't be parsed; its raw text is preserved
    * `unknown_tool`, and `invalid_arguments` with the failing path and schema keyword
    * `cyclic_dependency`: the call is in, or depends on, a dependency cycle; these sort last
    * `unknown_dependency` and `later_dependency`: a dependency is missing or appears later
    * `missing_result` and `orphan_result`
    * `duplicate_call` and `duplicate_result`: all but the first per id, e.g. from duplicate rows
    """
    schemas = parse_strict_json(canonical(dict(tool_schemas)))
    for schema in schemas.values():
        check_schema_supported(schema)
    normalized = messages.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        text_or_empty().alias("text"),
    ).withColumn("message_key", F.xxhash64("role", "text"))
    parsed = normalized.mapInArrow(
        partial(_parse_message_batches, schemas), from_arrow_schema(_EVENT_SCHEMA)
    )
    events = stage(
        parsed.withColumn("event_id", F.monotonically_increasing_id())
    ).withColumns(
        {
            "link": F.struct("conv_id", "call_id"),
            "place": F.struct(*EVENT_ORDER, "event_id"),
        }
    )
    columns = (
        "conv_id",
        *EVENT_ORDER,
        "role",
        "kind",
        "call_id",
        "tool",
        "problems",
        "json",
    )
    linked = _link_results_to_calls(events.where("call_id IS NOT NULL")).select(
        *columns
    )
    return events.where("call_id IS NULL").select(*columns).unionByName(linked)


def build_transcripts(events: DataFrame, part_events: int = 1000) -> DataFrame:
    """Aggregate each conversation into a canonical JSON array, with `n_events` and `n_problems`.

    Conversations with more than `part_events` events are split into rows numbered by `part` from 0.
    """
    keyed_events = events.selectExpr(
        "struct(conv_id) AS conversation",
        *EVENT_ORDER,
        "size(problems) AS problems",
        "json",
    )
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json"))).json
    return (
        add_row_numbers(
            keyed_events, [*EVENT_ORDER, "problems", "json"], ["conversation"]
        )
        .groupBy(
            "conversation.conv_id", F.expr(f"(position - 1) DIV {part_events} AS part")
        )
        .agg(
            F.count("*").alias("n_events"),
            F.sum("problems").alias("n_problems"),
            F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias(
                "json"
            ),
        )
    )


def _link_results_to_calls(events: DataFrame) -> DataFrame:
    """Order each result directly after its call, and flag linking and dependency problems."""
    is_call = F.col("kind") == "call"
    first_events = stage(
        events.groupBy("link").agg(
            F.min(F.when(is_call, F.struct("place", "tool"))).alias("first_call"),
            F.min(F.when(~is_call, F.col("place"))).alias("first_result"),
        )
    ).hint("shuffle_hash")
    dependencies = events.selectExpr(
        "conv_id", "event_id", "place", "explode(needs) AS call_id"
    )
    dependencies = dependencies.withColumn("link", F.struct("conv_id", "call_id"))
    unmet_reason_sql = (
        "IF(first_call IS NULL, 'unknown_dependency', 'later_dependency')"
    )
    unmet_dependencies = (
        lookup_join(dependencies, first_events, "link", spread_by=["event_id"])
        .where("first_call IS NULL OR first_call.place > place")
        .groupBy("event_id")
        .agg(F.expr(f"sort_array(collect_set({unmet_reason_sql})) AS unmet"))
    )
    dependent_calls = events.where("size(needs) > 0").join(
        unmet_dependencies, "event_id", "left"
    )
    checked = events.where("size(needs) = 0").unionByName(
        dependent_calls, allowMissingColumns=True
    )
    hot_keys = find_keys_to_salt(events, first_events, "link")
    joined = lookup_join(
        checked, first_events, "link", "inner", spread_by=["event_id"], hot=hot_keys
    )

    def inherit_from_call(column: str, call_expr: str):
        return F.expr(
            f"IF(kind = 'result' AND problem IS NULL, first_call.{call_expr}, {column})"
        )

    return joined.withColumn("problem", F.expr(_LINK_PROBLEM_SQL)).withColumns(
        {
            "turn": inherit_from_call("turn", "place.turn"),
            "message_key": inherit_from_call("message_key", "place.message_key"),
            "step": inherit_from_call("step", "place.step + 1"),
            "tool": inherit_from_call("tool", "tool"),
            "problems": F.expr(
                "concat(problems, coalesce(unmet, array()), array_compact(array(problem)))"
            ),
        }
    )


def _parse_message_batches(
    schemas: Mapping, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        rows = []
        for message in batch.to_pylist():
            for index, event in enumerate(
                _parse_message(message["role"], message["text"], schemas)
            ):
                json = canonical(event.body | {"role": message["role"]})
                # Reserve odd steps so that each result can be placed right after its call.
                rows.append(message | vars(event) | {"step": 2 * index, "json": json})
        yield pa.RecordBatch.from_pylist(rows, _EVENT_SCHEMA)


def _parse_message(role: str | None, text: str, schemas: Mapping) -> list[_Event]:
    content, events = text, []
    if role == "assistant":
        content, blocks = _extract_tagged_blocks(text, "tool_call")
        events = _sort_calls_topologically(
            [_parse_call(block, schemas) for block in blocks]
        )
    elif role == "tool":
        content, blocks = _extract_tagged_blocks(text, "tool_result")
        events = list(map(_parse_result, blocks))
    return (
        [_Event("message", {"content": content}), *events]
        if content or not events
        else events
    )


def _extract_tagged_blocks(text: str, tag: str) -> tuple[str, list[str]]:
    """Return the untagged text and the blocks. An unclosed block ends at the next opening tag."""
    prefix, *rest = text.split(f"<{tag}>")
    parts = [part.partition(f"</{tag}>") for part in rest]
    content = "".join([prefix, *(suffix for _, _, suffix in parts)])
    return content.strip() if parts else content, [block for block, _, _ in parts]


def _parse_block_fields(block: str, **required_types: type) -> dict:
    """Parse a block as a JSON object. Raise ValueError on missing or mistyped required fields."""
    parsed = parse_strict_json(block)
    fields = parsed if isinstance(parsed, dict) else {}
    if not all(
        isinstance(fields.get(name), field_type)
        for name, field_type in required_types.items()
    ):
        raise ValueError("A member is missing or of the wrong type.")
    return parsed


def _parse_call(block: str, schemas: Mapping) -> _Event:
    try:
        fields = _parse_block_fields(block, id=str, name=str)
        arguments, depends_on = fields.get("arguments", {}), fields.get(
            "depends_on", []
        )
        arguments = (
            parse_strict_json(arguments) if isinstance(arguments, str) else arguments
        )
        if not isinstance(depends_on, list) or not all(
            isinstance(dep_id, str) for dep_id in depends_on
        ):
            raise ValueError("Dependencies must be a list of ids.")
    except ValueError:
        return _Event("call", {"content": block}, problems=["malformed"])
    name, depends_on = fields["name"], sorted(set(depends_on))
    problems = ["unknown_tool"]
    if name in schemas:
        problems = [
            f"invalid_arguments {violation}"
            for violation in iter_schema_violations(arguments, schemas[name])
        ]
    call = {
        "id": fields["id"],
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }
    return _Event("call", {"tool_call": call}, fields["id"], name, depends_on, problems)


def _parse_result(block: str) -> _Event:
    try:
        fields = _parse_block_fields(block, id=str)
    except ValueError:
        return _Event("result", {"content": block}, problems=["malformed"])
    body = {"tool_call_id": fields["id"], "content": fields.get("content")}
    return _Event("result", body, fields["id"])


def _sort_calls_topologically(calls: list[_Event]) -> list[_Event]:
    """Sort a message's calls with Kahn's algorithm, leaving only external ids in their `needs`."""
    index_by_id = {
        call.call_id: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degrees = [0] * len(calls)
    dependents = defaultdict(list)
    for index, call in enumerate(calls):
        for dep_id in filter(index_by_id.__contains__, call.needs):
            in_degrees[index] += 1
            dependents[index_by_id[dep_id]].append(index)
        call.needs = [dep_id for dep_id in call.needs if dep_id not in index_by_id]

    ready = [index for index, degree in enumerate(in_degrees) if not degree]
    sorted_calls = []
    while ready:
        current = heapq.heappop(ready)
        sorted_calls.append(calls[current])
        for index in dependents[current]:
            in_degrees[index] -= 1
            if not in_degrees[index]:
                heapq.heappush(ready, index)
    cyclic_calls = [call for call, degree in zip(calls, in_degrees) if degree]
    for call in cyclic_calls:
        call.problems.append("cyclic_dependency")
    return sorted_calls + cyclic_calls
