"""Format tool-use chats: link calls to results, then order, validate and serialise the messages.

The input log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. For two roles
the text is JSON:

- ``tool_call``: ``{"id": ..., "name": ..., "arguments": {...}, "after": [ids]}``. The optional
  ``after`` lists the calls whose results this one depends on. ``arguments`` may also be a
  JSON-encoded string.
- ``tool``: ``{"id": ..., "content": ...}``, the result of the call with that id.

Logs are often out of order. A message keeps its position unless it precedes a dependency, in which
case it moves directly after it. A conversation is never collected into a single row or task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    isnull,
    lit,
    parse_json,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillhouse.llm.json_schema import schema_violations
from tillhouse.operators.ordered import Ordered
from tillhouse.operators.skew import HotKeys
from tillhouse.sources.scratch import materialize

CALL, RESULT = "tool_call", "tool"


def format_chats(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per message, with its zero-based ``position`` in the conversation.

    Returns ``conv_id``, ``position``, ``turn``, ``role``, ``call_id``, ``problems`` and the
    ``message`` as canonical JSON: keys sorted recursively, no spaces, consistent escaping and no
    trailing zeros. ``tools`` maps each tool name to the JSON Schema of its arguments.

    Invalid messages are flagged in ``problems``, never dropped. The values are ``malformed``,
    ``repeated id`` (only the first call and result per id are linked), ``unanswered``, ``no such
    call``, ``unknown dependency``, ``cycle`` (on the message where the cycle is broken), ``unknown
    tool`` and any schema violations.

    Edge cases: exact duplicate rows are deduplicated. A null ``conv_id`` is treated as its own
    conversation, and null turns sort last. Within a turn, calls follow other messages and results
    follow calls; a hash of the text breaks remaining ties. A null role or text becomes JSON null,
    and long texts are not truncated. Other columns are ignored, and the input may be empty.
    """
    messages = _parse_messages(turns)
    metadata = materialize(
        messages.select("key", "call_id", "name", "after").dropDuplicates(["key"]),
        "messages",
    )
    nodes = _topological_sort(
        _build_dependency_graph(metadata.filter(col("call_id").isNotNull()))
    )
    positioned = metadata.join(nodes.drop("node", "needs"), "key", "left").select(
        "key",
        "key.conv_id",
        coalesce("place", _initial_position()).dropFields("path").alias("place"),
        "tool",
        _link_problems().alias("problems"),
    )
    ordered = Ordered(materialize(positioned, "places"), ["conv_id"], ["place", "key"])
    numbered = ordered.sum_before("position", lit(1)).rows().drop("place")
    return (
        messages.select("key", "text")
        .distinct()
        .join(numbered, "key")
        .transform(_with_tool_fields)
        .select(
            "conv_id",
            "position",
            "key.turn",
            "key.role",
            "call_id",
            concat("problems", _call_problems(tools)).alias("problems"),
            _canonical_message().alias("message"),
        )
    )


def _parse_messages(turns: DataFrame) -> DataFrame:
    """Parse each message and add a ``key`` that identifies it and sorts in log order."""
    role = col("role")
    key = struct(
        "conv_id",
        isnull("turn").alias("untimed"),
        "turn",
        when(role == CALL, 1).when(role == RESULT, 2).otherwise(0).alias("phase"),
        "role",
        xxhash64("text").alias("text_hash"),
    )
    return _with_tool_fields(turns.select(key.alias("key"), "text"))


def _with_tool_fields(messages: DataFrame) -> DataFrame:
    """Add the JSON fields of calls and results. ``call_id`` is null if the id cannot be parsed."""

    def get_field(name: str, data_type: str = "variant") -> Column:
        return try_variant_get("body", f"$.{name}", data_type)

    body = when(col("key.role").isin(CALL, RESULT), try_parse_json("text"))
    decoded_args = try_parse_json(get_field("arguments", "string"))
    return messages.withColumn("body", body).withColumns(
        {
            "call_id": get_field("id", "string"),
            "name": get_field("name", "string"),
            "after": get_field("after", "array<string>"),
            "arguments": coalesce(
                decoded_args, get_field("arguments"), parse_json(lit("{}"))
            ),
            "content": get_field("content"),
        }
    )


def _node_key(call_id: Column, role: str) -> Column:
    conv_id = col("key.conv_id").alias("conv_id")
    return struct(conv_id, call_id.alias("id"), lit(role).alias("role"))


def _initial_position() -> Column:
    """Return a message's position before any reordering.

    A position is a number of ``steps`` after the logged message ``anchor``, reached via the nodes
    in ``path``.
    """
    empty_path = array().cast("array<long>")
    return struct(
        col("key").alias("anchor"), lit(0).alias("steps"), empty_path.alias("path")
    )


def _build_dependency_graph(metadata: DataFrame) -> DataFrame:
    """Build a ``node`` for each id's first call and first result, with dependencies in ``needs``."""

    def get_first_per_id(role: str, name: str) -> DataFrame:
        join_key = struct("key.conv_id", "call_id").alias("link")
        first = F.min(struct("key", "name", "after")).alias(name)
        return metadata.filter(col("key.role") == role).groupBy(join_key).agg(first)

    links = get_first_per_id(CALL, "call").join(
        get_first_per_id(RESULT, "result").hint("shuffle_hash"), "link", "full"
    )
    call_id = col("link.call_id")
    is_call = col("key.role") == CALL
    call_deps = transform(
        "call.after", lambda i: array(_node_key(i, CALL), _node_key(i, RESULT))
    )
    result_deps = when(col("call").isNotNull(), array(_node_key(call_id, CALL)))
    message_keys = explode(array_compact(array("call.key", "result.key")))
    return links.withColumn("key", message_keys).select(
        "key",
        when(is_call, _node_key(call_id, CALL))
        .otherwise(_node_key(call_id, RESULT))
        .alias("node"),
        when(is_call, flatten(call_deps)).otherwise(result_deps).alias("needs"),
        col("call.name").alias("tool"),
        (col("call").isNotNull() & col("result").isNotNull()).alias("paired"),
    )


def _topological_sort(nodes: DataFrame) -> DataFrame:
    """Assign each node a position (``place``) after all of its dependencies.

    In each iteration, every dependency proposes the position directly after its own, and the node
    moves to the latest candidate. An ordered log converges in one iteration, and a chain of n
    out-of-order messages takes n more. A candidate whose path already contains the node indicates a
    cycle and is rejected.
    """
    nodes = materialize(nodes.withColumn("place", _initial_position()), "calls")
    edges = nodes.select("node", explode("needs").alias("needed"))
    hot_keys = HotKeys(edges, ["needed"])
    next_position = struct(
        "place.anchor",
        (col("place.steps") + 1).alias("steps"),
        array_append("place.path", xxhash64("node")).alias("path"),
    )
    candidate = col("offer")
    is_cycle = array_contains("offer.path", xxhash64("node"))
    while True:
        candidates = nodes.select(
            col("node").alias("needed"), next_position.alias("offer")
        )
        best_candidates = (
            hot_keys.join(edges, candidates, "left")
            .groupBy("node")
            .agg(
                F.max(when(~is_cycle, candidate)).alias("best"),
                F.max(when(is_cycle, candidate)).alias("refused"),
                F.max(candidate.isNull() & (col("needed.role") == CALL)).alias(
                    "lacking"
                ),
            )
        )
        moved = _is_after(col("best"), col("place"))
        updated = nodes.join(best_candidates, "node", "left").withColumns(
            {
                "moved": moved,
                "place": when(moved, col("best")).otherwise(col("place")),
                "cyclic": _is_after(col("refused"), col("place")),
                "dangling": col("lacking"),
            }
        )
        nodes = materialize(updated.drop("best", "refused", "lacking"), "calls")
        if nodes.filter("moved").isEmpty():
            return nodes


def _is_after(position: Column, other: Column) -> Column:
    return position.dropFields("path") > other.dropFields("path")


def _link_problems() -> Column:
    role = col("key.role")
    has_call_id = col("call_id").isNotNull()
    checks = {
        "malformed": role.isin(CALL, RESULT) & ~has_call_id,
        "repeated id": has_call_id & col("paired").isNull(),
        "unanswered": (role == CALL) & ~col("paired"),
        "no such call": (role == RESULT) & ~col("paired"),
        "unknown dependency": col("dangling"),
        "cycle": col("cyclic"),
    }
    return array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )


def _call_problems(tools: Mapping[str, Mapping]) -> Column:
    problems = when(~_is_parsed(CALL), array().cast("array<string>"))
    for name, schema in tools.items():
        problems = problems.when(
            col("name") == name, schema_violations(col("arguments"), schema)
        )
    return problems.otherwise(array(lit("unknown tool")))


def _is_parsed(role: str) -> Column:
    return col("call_id").isNotNull() & (col("key.role") == role)


def _canonical_message() -> Column:
    def build_sorted_struct(**fields: Column) -> Column:
        return struct(*[fields[name].alias(name) for name in sorted(fields)])

    def serialise(**fields: Column) -> Column:
        """Serialise to JSON, round-tripping through a variant so escaping matches the arguments."""
        text = to_json(build_sorted_struct(**fields), {"ignoreNullFields": "false"})
        return coalesce(to_json(try_parse_json(text)), text)

    call_id = col("call_id")
    call = build_sorted_struct(id=call_id, name=col("name"), arguments=col("arguments"))
    result = {"tool_call_id": call_id, "name": col("tool"), "content": col("content")}
    return (
        when(_is_parsed(CALL), serialise(role=lit("assistant"), tool_calls=array(call)))
        .when(_is_parsed(RESULT), serialise(role=lit(RESULT), **result))
        .otherwise(serialise(role=col("key.role"), content=col("text")))
    )
