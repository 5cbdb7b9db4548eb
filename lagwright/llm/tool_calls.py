"""Link tool calls in chat transcripts to their results using only Spark SQL functions.

An assistant message makes calls, and a later message with the role ``tool`` returns the results:

    <tool_call>{"id": "a", "name": "search", "arguments": {"query": "tides"}}</tool_call>
    <tool_call>{"id": "b", "name": "open_page", "arguments": {"url": "${a}"}}</tool_call>
    <tool_response>{"id": "a", "content": ["..."]}</tool_response>

``${a}`` references the result of call ``a``. Calls in different messages are already ordered by
turn, so only calls within a message need sorting, which is done per row. All joins use the
conversation and a call identifier as a composite key. Long conversations are therefore never
grouped into a single partition, and message text is not shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwright.llm.expressions import let
from lagwright.llm.json_schema import canonicalize_json, find_violations
from lagwright.operators.skew import join_on_keys
from lagwright.sources.scratch import materialize

_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_RESULT_PATTERN = r"(?s)<tool_response>(.*?)(?:</tool_response>|\z)"
_REFERENCE_PATTERN = r"\$\{([\w-]+)[^{}]*\}"

_JOIN_KEYS = ["conv_id", "call_id"]
_OUTPUT_COLUMNS = ["conv_id", "turn", "step", "kind", "call_id", "problems", "json"]


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows into linked canonical JSON items.

    ``tool_schemas`` maps each tool name to the JSON Schema of its arguments. Sorting the output by
    ``conv_id``, ``turn`` and ``step`` gives the training transcript. Items of ``kind`` ``message``
    have step 0. Each ``tool_call`` comes after its dependencies and is immediately followed by its
    ``tool_result``. Invalid items are retained, with validation errors listed in ``problems``:

    - calls: ``malformed``, ``unknown_tool``, ``$.path: keyword`` for a schema violation,
      ``duplicate_id`` (the first call takes precedence), ``no_result``, ``cyclic_reference``, or
      ``unresolved_reference`` if the referenced call is missing or in a later turn;
    - results: ``malformed``, ``no_call``, ``duplicate_result`` (the first result takes precedence)
      or ``before_call``. Unlinked results stay in their original turn.

    Null text is treated as an empty message, and a null role stays null. A null ``conv_id`` is
    treated as a regular conversation, and null turns sort first. Duplicate rows produce duplicate
    items and are not flagged as duplicates of each other. Ties between different messages in the
    same turn are broken by a hash of their text.
    """
    df = messages.selectExpr(
        "conv_id", "turn", "string(role) AS role", "coalesce(string(text), '') AS text"
    )
    calls = materialize(_extract_calls(df, tool_schemas))
    results = materialize(_extract_results(df))
    first_calls = _first_by_id(calls, F.struct("place", "step", "name"), "owner")
    first_results = _first_by_id(results, F.col("place"), "answer")
    return (
        _build_message_items(df)
        .unionByName(_build_call_items(calls, first_calls, first_results))
        .unionByName(_build_result_items(results, first_calls, first_results))
    )


def _get_field(parsed: Column, name: str, data_type: str = "string") -> Column:
    return F.try_variant_get(parsed, f"$.{name}", data_type)


def _place(position: Column) -> Column:
    """Build a sort key that totally orders calls or results by their location in the transcript."""
    return F.struct(
        "turn", F.xxhash64("text").alias("message"), position.alias("position")
    )


def _list_problems(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def _serialise(kind: str, **fields: Column) -> dict[str, Column]:
    fields["type"] = F.lit(kind)
    item = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return {"kind": F.lit(kind), "json": F.to_json(item, {"ignoreNullFields": "false"})}


def _parse_call(written: Column, position: Column) -> Column:
    def build_call_struct(parsed: Column) -> Column:
        # Reading as a string yields JSON text for both objects and string-encoded arguments.
        arguments = canonicalize_json(
            F.coalesce(_get_field(parsed, "arguments"), F.lit("{}"))
        )
        deps = F.regexp_extract_all(
            F.coalesce(arguments, F.lit("")), F.lit(_REFERENCE_PATTERN)
        )
        return F.struct(
            position.alias("position"),
            _get_field(parsed, "id").alias("call_id"),
            _get_field(parsed, "name").alias("name"),
            F.when(parsed.isNotNull(), arguments).alias("arguments"),
            deps.alias("needs"),
        )

    return let(F.try_parse_json(written), build_call_struct)


def _sort_topologically(calls: Column) -> Column:
    """Sort calls by dependency using Kahn's algorithm, one layer at a time.

    Calls blocked by a cycle are appended last and flagged with ``is_cyclic``.
    """

    def state(ordered: Column, pending: Column, is_done: Column) -> Column:
        return F.struct(
            ordered.alias("placed"), pending.alias("waiting"), is_done.alias("is_done")
        )

    def add_layer(acc: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.arrays_overlap(
                call["needs"], acc["waiting"]["call_id"]
            ).eqNullSafe(True)

        def update_state(ready: Column) -> Column:
            pending = F.filter(acc["waiting"], is_blocked)
            return state(F.concat(acc["placed"], ready), pending, F.size(ready) == 0)

        ready = F.filter(acc["waiting"], lambda call: ~is_blocked(call))
        return F.when(acc["is_done"], acc).otherwise(let(ready, update_state))

    def finish(acc: Column) -> Column:
        def flag_cyclic(call: Column, rank: Column) -> Column:
            return call.withField("is_cyclic", rank >= F.size(acc["placed"]))

        return F.transform(F.concat(acc["placed"], acc["waiting"]), flag_cyclic)

    return F.aggregate(
        calls, state(F.slice(calls, 1, 0), calls, F.lit(False)), add_layer, finish
    )


def _extract_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    parsed_calls = F.transform(
        F.regexp_extract_all("text", F.lit(_CALL_PATTERN)), _parse_call
    )
    calls = (
        messages.filter("role = 'assistant' AND contains(text, '<tool_call>')")
        .select(
            "*",
            F.posexplode(let(parsed_calls, _sort_topologically)).alias("rank", "call"),
        )
        .select(
            "conv_id",
            "turn",
            "rank",
            "call.*",
            _place(F.col("call.position")).alias("place"),
        )
    )
    is_malformed = F.expr("call_id IS NULL OR name IS NULL OR arguments IS NULL")
    errors = F.when(is_malformed, F.lit(["malformed"]))
    for name, schema in tool_schemas.items():
        errors = errors.when(
            F.col("name") == name, find_violations(F.col("arguments"), schema)
        )
    errors = errors.otherwise(F.lit(["unknown_tool"]))
    problems = F.concat(errors, _list_problems(cyclic_reference=F.col("is_cyclic")))
    new_cols = {"step": 2 * F.col("rank") + 1, "problems": problems}
    return calls.withColumns(new_cols).drop("rank", "position", "is_cyclic")


def _extract_results(messages: DataFrame) -> DataFrame:
    raw_results = F.posexplode(F.regexp_extract_all("text", F.lit(_RESULT_PATTERN)))
    parsed = F.try_parse_json("written")
    # Preserve invalid JSON as a raw string.
    content = F.when(parsed.isNull(), F.col("written").cast("variant"))
    return (
        messages.filter("role = 'tool'")
        .select("*", raw_results.alias("position", "written"))
        .select(
            "conv_id",
            _get_field(parsed, "id").alias("call_id"),
            _place(F.col("position")).alias("place"),
            F.to_json(
                content.otherwise(_get_field(parsed, "content", "variant"))
            ).alias("content"),
        )
    )


def _first_by_id(items: DataFrame, value: Column, alias: str) -> DataFrame:
    """Return the minimum value per key as a hash join build side, so reused ids cannot fan out."""
    deduped = (
        items.dropna(subset="call_id")
        .groupBy(*_JOIN_KEYS)
        .agg(F.min(value).alias(alias))
    )
    return materialize(deduped).hint("shuffle_hash")


def _build_message_items(messages: DataFrame) -> DataFrame:
    """Strip calls and results from messages, dropping messages that contained only results."""
    text = F.col("text")
    content = (
        F.when(
            F.col("role") == "assistant",
            F.regexp_replace(text, rf"{_CALL_PATTERN}\s*", ""),
        )
        .when(
            F.col("role") == "tool",
            F.regexp_replace(text, rf"{_RESULT_PATTERN}\s*", ""),
        )
        .otherwise(text)
    )
    return (
        messages.withColumn("content", content)
        .filter(r"NOT (role <=> 'tool' AND content != text AND content RLIKE r'^\s*$')")
        .withColumns(
            _serialise("message", role=F.col("role"), content=F.col("content"))
        )
        .withColumns({"step": F.lit(0), "call_id": F.lit(None), "problems": F.array()})
        .select(*_OUTPUT_COLUMNS)
    )


def _join_calls_and_results(
    items: DataFrame, first_calls: DataFrame, first_results: DataFrame
) -> DataFrame:
    with_first_call = join_on_keys(items, first_calls, _JOIN_KEYS, "left")
    return join_on_keys(with_first_call, first_results, _JOIN_KEYS, "left")


def _build_call_items(
    calls: DataFrame, first_calls: DataFrame, first_results: DataFrame
) -> DataFrame:
    references = calls.select("conv_id", "place", F.explode("needs").alias("call_id"))
    unresolved = (
        join_on_keys(references, first_calls, _JOIN_KEYS, "left")
        .filter("owner IS NULL OR struct(owner.place.turn) > struct(place.turn)")
        .selectExpr("conv_id", "place", "true AS is_unresolved")
        .distinct()
    )
    joined = _join_calls_and_results(calls, first_calls, first_results)
    problems = _list_problems(
        duplicate_id=F.expr("place != owner.place"),
        no_result=F.expr("place = owner.place AND answer IS NULL"),
        unresolved_reference=F.col("is_unresolved"),
    )
    arguments = F.parse_json("arguments")
    item = _serialise(
        "tool_call", id=F.col("call_id"), name=F.col("name"), arguments=arguments
    )
    return (
        join_on_keys(joined, unresolved, ["conv_id", "place"], "left")
        .withColumns(item | {"problems": F.concat("problems", problems)})
        .select(*_OUTPUT_COLUMNS)
    )


def _build_result_items(
    results: DataFrame, first_calls: DataFrame, first_results: DataFrame
) -> DataFrame:
    is_linked = "owner IS NOT NULL AND place = answer"
    sort_cols = {
        "turn": F.expr(f"IF({is_linked}, owner.place.turn, place.turn)"),
        "step": F.expr(f"IF({is_linked}, owner.step, place.position) + 1"),
    }
    problems = _list_problems(
        malformed=F.isnull("call_id"),
        no_call=F.expr("call_id IS NOT NULL AND owner IS NULL"),
        duplicate_result=F.expr("place != answer"),
        before_call=F.expr(
            f"{is_linked} AND struct(place.turn) < struct(owner.place.turn)"
        ),
    )
    content = F.parse_json("content")
    item = _serialise(
        "tool_result", id=F.col("call_id"), name=F.col("owner.name"), content=content
    )
    joined = _join_calls_and_results(results, first_calls, first_results)
    return joined.withColumns(item | sort_cols | {"problems": problems}).select(
        *_OUTPUT_COLUMNS
    )
