"""Convert logged tool-use conversations into canonical training records with Spark SQL.

Tool results are logged separately from their calls and in any order. Results are joined to calls on
call id, calls are sorted by dependency, arguments are validated against the tools' JSON Schemas,
and each conversation is serialised as compact JSON with sorted keys.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.frames import broadcast_if_small, materialize
from stationcast.llm.json_schema import schema_violations
from stationcast.llm.json_text import parse_exact_variant, is_json
from stationcast.operators.ordering import with_position
from stationcast.operators.partitioning import task_count

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_CALL = ["conv_id", "call_id"]
_ORDER = ["turn", "message", "rank"]


def link_tool_calls(
    messages: DataFrame, tools: DataFrame, record_size: int = 4096
) -> DataFrame:
    """Link, order, validate and serialise conversations.

    `messages` has `conv_id`, `turn`, `role`, `text`, `tool_calls` (see `CALLS_TYPE`; arguments are
    JSON text) and, where the role is `tool`, the `tool_call_id` that the message responds to.
    `tools` has a `name` and a JSON Schema in `parameters`. Other columns are ignored.

    The output has `conv_id`, `part`, `json`, `n_messages`, `n_calls`, `n_linked` (results matched
    to a call), the sorted `problems` and `valid` (no problems). Results directly follow the message
    that made the calls, in call order. Each conversation is one record, unless it has more than
    `record_size` messages and problems. It is then split into consecutive parts, numbered from 0,
    which are `valid` only if no part has problems.

    Numbers in arguments are normalised. Arguments that are not exactly one JSON value, or contain a
    number of more than 38 digits, are reported as a problem and kept as the original string.

    Rows are deduplicated, but no other message is dropped: anything that cannot be linked, ordered
    or validated is kept and reported in `problems`. Ties on turn are broken by content, and null
    turns sort first. Null fields are omitted from the JSON, and text is never truncated. Rows with
    a null `conv_id` are grouped together and never linked. Empty input produces no records.
    """
    prepared = _prepare_messages(messages)
    chat_messages = prepared.filter("NOT is_result")
    results = prepared.filter("is_result")
    calls = chat_messages.select(
        "conv_id",
        "turn",
        "message",
        "n_ordered",
        F.posexplode("calls").alias("rank", "call"),
    ).withColumn("call_id", F.col("call.id"))
    call_index = materialize(_build_call_index(calls, results), "call-ledger").hint(
        "shuffle_hash"
    )
    entries = [
        _message_entries(chat_messages),
        _result_entries(results, call_index),
        _validate_unique_turns(chat_messages),
        _validate_links(calls, call_index),
        _validate_dependencies(calls, call_index),
        _validate_arguments(calls, tools),
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), entries)
    return _serialise(
        combined.filter("json IS NOT NULL OR size(problems) > 0"), record_size
    )


def sort_calls_topologically(calls: Column) -> Column:
    """Sort one message's calls topologically, by dependency level and then by id.

    Returns a struct of sorted calls (`placed`) and calls in or blocked by a cycle (`waiting`).
    """

    def append_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.arrays_overlap(call["depends_on"], state.waiting["id"]).eqNullSafe(
                True
            )

        ready = F.filter(state.waiting, lambda call: ~is_blocked(call))
        return F.struct(
            F.concat(state.placed, ready).alias("placed"),
            F.filter(state.waiting, is_blocked).alias("waiting"),
        )

    initial = F.struct(
        F.slice(calls, 1, 0).alias("placed"), F.sort_array(calls).alias("waiting")
    )
    return F.aggregate(calls, initial, append_ready_calls)


def _prepare_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, sort their `calls` and add a content hash, `message`, to break ties."""

    def select_call_fields(call: Column) -> Column:
        return F.struct(
            *[call[name] for name in ("id", "name", "arguments", "depends_on")]
        )

    typed_calls = F.transform("tool_calls", select_call_fields).cast(CALLS_TYPE)
    calls = F.coalesce(typed_calls, F.array().cast(CALLS_TYPE))
    deduped = messages.select(
        "conv_id",
        F.col("turn").cast("long"),
        "role",
        "text",
        calls.alias("calls"),
        F.col("tool_call_id").cast("string").alias("call_id"),
    ).distinct()
    ordered = deduped.withColumn(
        "order", sort_calls_topologically(F.col("calls"))
    ).withColumns(
        {
            "message": F.xxhash64("role", "text", "calls", "call_id"),
            "is_result": F.col("role").eqNullSafe("tool"),
            "calls": F.concat("order.placed", "order.waiting"),
            "n_ordered": F.size("order.placed"),
        }
    )
    return materialize(ordered.drop("order"), "messages")


def _build_call_index(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate to one row per conversation and call id, so duplicate ids cannot fan out a join."""
    call_stats = calls.groupBy(*_CALL).agg(
        F.count("*").alias("times_called"),
        F.min(F.struct("turn", "message", "rank", "call.name")).alias("caller"),
    )
    result_counts = results.groupBy(*_CALL).agg(F.count("*").alias("times_answered"))
    return call_stats.join(result_counts.hint("shuffle_hash"), _CALL, "left")


def _problem_labels(subject: Column | str, **conditions: Column) -> Column:
    """Build an array with a `<name>:<subject>` label for each condition that is true."""
    labels = [
        F.when(conditions[name], F.concat_ws(":", F.lit(name), subject))
        for name in conditions
    ]
    return F.array_compact(F.array(*labels)).alias("problems")


def _canonical_struct(**fields: Column) -> Column:
    return F.struct(*[fields[name].alias(name) for name in sorted(fields)])


def _canonical_json(**fields: Column) -> Column:
    return F.to_json(_canonical_struct(**fields), {"ignoreNullFields": "true"}).alias(
        "json"
    )


def _message_entries(chat_messages: DataFrame) -> DataFrame:
    def canonicalise_call(call: Column) -> Column:
        # Variants store object keys in sorted order. Malformed arguments are kept as a string.
        raw_arguments = call["arguments"]
        arguments = F.coalesce(
            parse_exact_variant(raw_arguments), raw_arguments.cast("variant")
        )
        dependencies = F.sort_array(F.array_distinct(call["depends_on"]))
        return _canonical_struct(
            id=call["id"],
            name=call["name"],
            arguments=arguments,
            depends_on=F.when(F.size(dependencies) > 0, dependencies),
        )

    calls = F.when(F.size("calls") > 0, F.transform("calls", canonicalise_call))
    return chat_messages.select(
        "conv_id",
        "turn",
        "message",
        F.lit(-1).alias("rank"),
        _canonical_json(role=F.col("role"), content=F.col("text"), tool_calls=calls),
        F.size("calls").alias("n_calls"),
        _problem_labels(
            F.col("turn").cast("string"),
            missing_conversation=F.isnull("conv_id"),
            missing_turn=F.isnull("turn"),
            missing_role=F.isnull("role"),
        ),
    )


def _result_entries(results: DataFrame, call_index: DataFrame) -> DataFrame:
    is_linked = F.col("caller").isNotNull()
    return results.join(call_index, _CALL, "left").select(
        "conv_id",
        F.when(is_linked, F.col("caller.turn")).otherwise(F.col("turn")).alias("turn"),
        F.coalesce("caller.message", "message").alias("message"),
        F.coalesce("caller.rank", F.lit(0)).alias("rank"),
        _canonical_json(
            role=F.col("role"),
            content=F.col("text"),
            name=F.col("caller.name"),
            tool_call_id=F.col("call_id"),
        ),
        is_linked.alias("linked"),
        _problem_labels(
            "call_id",
            orphan_result=~is_linked,
            result_before_call=F.expr("turn < caller.turn"),
        ),
    )


def _validate_unique_turns(chat_messages: DataFrame) -> DataFrame:
    problems = _problem_labels(
        F.col("turn").cast("string"), tied_turns=F.col("count") > 1
    )
    turn_counts = (
        chat_messages.filter("turn IS NOT NULL").groupBy("conv_id", "turn").count()
    )
    return turn_counts.select("conv_id", "turn", problems)


def _validate_links(calls: DataFrame, call_index: DataFrame) -> DataFrame:
    problems = _problem_labels(
        "call_id",
        repeated_call_id=F.col("times_called") > 1,
        missing_result=F.isnull("times_answered"),
        repeated_result=F.col("times_answered") > 1,
        dependency_cycle=F.col("rank") >= F.col("n_ordered"),
    )
    return calls.join(call_index, _CALL, "left").select("conv_id", "turn", problems)


def _validate_dependencies(calls: DataFrame, call_index: DataFrame) -> DataFrame:
    """Check that each call depends only on calls in the same message or an earlier turn."""
    dependencies = calls.withColumn("call_id", F.explode("call.depends_on"))
    is_met = F.expr(
        "caller.turn < turn OR (caller.turn <=> turn AND caller.message = message)"
    )
    problems = _problem_labels(
        "call.id", unmet_dependency=~F.coalesce(is_met, F.lit(False))
    )
    return dependencies.join(call_index, _CALL, "left").select(
        "conv_id", "turn", problems
    )


def _validate_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate arguments against the tool's schema (the first in code-point order if several)."""
    schema = F.coalesce(F.min("parameters"), F.lit("{}")).alias("schema")
    schemas = tools.groupBy("name").agg(schema)
    schemas = broadcast_if_small(
        schemas, F.octet_length(F.concat_ws("", "name", "schema"))
    )
    raw_arguments = F.col("call.arguments")
    arguments = F.col("arguments")
    parse_error = F.when(is_json(raw_arguments), "number_out_of_range").otherwise(
        "malformed_arguments"
    )
    errors = (
        F.when(F.isnull("schema"), F.lit(["unknown_tool"]))
        .when(F.isnull(F.try_parse_json("schema")), F.lit(["malformed_schema"]))
        .when(F.isnull(arguments), F.array(parse_error))
        .otherwise(schema_violations(arguments, F.col("schema")))
    )
    return (
        calls.join(schemas, F.col("call.name") == F.col("name"), "left")
        .withColumn("arguments", F.explode(F.array(parse_exact_variant(raw_arguments))))
        .withColumn("fault", F.explode(errors))
        .select(
            "conv_id",
            "turn",
            F.array(F.concat_ws(":", "fault", "call_id")).alias("problems"),
        )
    )


def _with_parts(entries: DataFrame, record_size: int) -> DataFrame:
    """Add each entry's `part`, and flag split conversations as `faulty` if any part has problems."""
    entries = materialize(entries, "entries").withColumn(
        "conversation", F.struct("conv_id")
    )
    totals = entries.groupBy("conversation").agg(
        F.count("*").alias("entries"), F.bool_or(F.size("problems") > 0).alias("faulty")
    )
    oversized = materialize(
        totals.filter(F.col("entries") > record_size), "long-conversations"
    )
    unsplit = entries.withColumns(
        {"part": F.lit(0).cast("long"), "faulty": F.lit(False)}
    )
    if oversized.isEmpty():
        return unsplit
    # Range partitioning spreads a conversation of any length across tasks, even if all turns tie.
    sort_key = F.struct(*_ORDER, F.xxhash64("json", "problems"))
    oversized = broadcast_if_small(oversized, 32)
    partitioned = (
        entries.join(oversized, "conversation")
        .withColumn("order", sort_key)
        .repartitionByRange(task_count(entries.sparkSession), "conversation", "order")
        .withColumn("range", F.spark_partition_id())
    )
    numbered = with_position(
        materialize(partitioned, "ranges"), ["conversation"], F.col("range"), "order"
    )
    split = numbered.withColumn("part", F.expr(f"(position - 1) DIV {record_size}"))
    return unsplit.join(oversized, "conversation", "anti").unionByName(
        split.select(unsplit.columns)
    )


def _serialise(entries: DataFrame, record_size: int) -> DataFrame:
    sortable = F.struct(*_ORDER, F.xxhash64("json", "problems"), "json")
    messages = F.sort_array(
        F.collect_list(F.when(F.col("json").isNotNull(), sortable))
    )["json"]
    records = (
        _with_parts(entries, record_size)
        .groupBy("conv_id", "part", "faulty")
        .agg(
            messages.alias("messages"),
            F.coalesce(F.sum("n_calls"), F.lit(0)).alias("n_calls"),
            F.count_if("linked").alias("n_linked"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
                "problems"
            ),
        )
    )
    return records.select(
        "conv_id",
        "part",
        F.concat(
            F.lit('{"messages":['), F.array_join("messages", ","), F.lit("]}")
        ).alias("json"),
        F.size("messages").alias("n_messages"),
        "n_calls",
        "n_linked",
        "problems",
        ((F.size("problems") == 0) & ~F.col("faulty")).alias("valid"),
    )
