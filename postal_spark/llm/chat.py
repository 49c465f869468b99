"""Chat logs with tool calls as canonical JSON messages.

A log has one row per message.  A row with a tool ``name`` is a call, a row with role
``tool`` is the result of the call with its ``call_id``.  Calls and results of a
conversation are joined by that id, ordered so that no result comes before its call,
and checked against the tools' parameters.  Each message stays a row of its own, since
one conversation may be larger than a task.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postal_spark.llm.scale import spread_join, stage

#: Parameters of each tool: JSON type (string, integer, number, boolean, array, object) and whether it is required.
Tools = dict[str, dict[str, tuple[str, bool]]]

# What Spark's schema_of_variant calls values of each JSON type.
_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
}


def parse_json(json: Column) -> Column:
    """JSON text as a variant; NULL unless it is one whole value in which no object repeats a key.

    Spark's parser ignores what follows a complete value.  So the text is read as the first
    item of an array whose second item is the text's hash: they stand there only if the
    text is a single value.  Strings may have any length; the parsed value is limited to
    the 128 MiB of a Spark variant.
    """
    options = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.xxhash64(json)
    pair = F.from_json(F.concat(F.lit("["), json, F.lit("\n,"), mark.cast("string"), F.lit("]")), "variant", options)
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def argument_errors(tools: Tools, name: Column, arguments: Column) -> Column:
    """What is wrong with a call's parsed arguments, as a sorted array; empty for a valid call."""
    is_object = F.coalesce(F.schema_of_variant(arguments).startswith("OBJECT<"), F.lit(False))
    given = F.map_keys(F.try_variant_get(arguments, "$", "map<string,variant>"))
    known = F.lit(None).cast("array<string>")
    for tool, parameters in tools.items():
        names = F.array(*map(F.lit, parameters)).cast("array<string>")
        errors = [F.transform(F.array_except(given, names), lambda k: F.concat(F.lit("unknown parameter "), k))]
        for parameter, (kind, required) in parameters.items():
            found = F.schema_of_variant(F.try_variant_get(arguments, f"$['{parameter}']", "variant"))
            missing = F.lit(f"missing {parameter}") if required else F.lit(None).cast("string")
            wrong = F.when(~found.rlike(f"^({_TYPES[kind]})$"), F.lit(f"{parameter} is not {kind}"))
            errors.append(F.array(F.when(found.isNull(), missing).otherwise(wrong)))
        known = F.when(name == tool, F.array_sort(F.array_compact(F.concat(*errors)))).otherwise(known)
    return F.when(~is_object, F.array(F.lit("arguments are not a JSON object"))).otherwise(
        F.coalesce(known, F.array(F.lit("unknown tool")))
    )


def canonical_json(json: Column) -> Column:
    """JSON text with sorted keys and no white space; NULL if it does not parse or repeats a key."""
    return F.to_json(parse_json(json))


def format_messages(messages: DataFrame, tools: Tools) -> DataFrame:
    """Canonical JSON of every message, with its place in the conversation.

    ``messages`` has conv_id, turn, role, text, call_id, name and arguments; other
    columns are ignored.  Columns of the result: conv_id, ``step`` and ``part`` (sort by
    both to read the conversation: a result has at least the step of its call, and a
    later part), turn, ``status`` and ``json``.

    ``status`` is ``text`` for plain messages; ``ok``, ``invalid`` or ``unanswered`` for
    calls; ``ok``, ``invalid`` (the call was) or ``orphan`` for results.  If calls of a
    conversation share an id, results belong to the earliest one.  Calls and results
    without an id are unanswered and orphans.  Rows that repeat stay.  Arguments that do
    not parse, repeat a key or belong to no call stay as they were written, as the string
    ``raw_arguments``.
    """
    id_of = F.when(F.col("call_id").isNotNull(), F.struct("conv_id", "call_id"))
    kind = F.when(F.col("name").isNotNull(), "call").when(F.col("role") == "tool", "result").otherwise("text")
    is_call, is_result = F.col("kind") == "call", F.col("kind") == "result"
    rows = messages.select(
        "conv_id", "turn", "role", "text", "call_id", "name", "arguments", kind.alias("kind"), id_of.alias("link")
    ).withColumn("parsed", F.when(is_call, parse_json(F.col("arguments"))))
    rows = rows.withColumn("errors", F.when(is_call, argument_errors(tools, F.col("name"), F.col("parsed"))))
    unparsed = F.when(F.col("parsed").isNull(), F.col("arguments"))
    rows = stage(rows.withColumn("raw_arguments", unparsed).drop("arguments"), "messages")

    def first_of(which: str, *values: Column) -> Column:
        return F.min(F.when(F.col("kind") == which, F.struct("turn", *values)))

    links = rows.filter("kind <> 'text' and link is not null").groupBy("link").agg(
        first_of("call", (F.size("errors") == 0).alias("valid")).alias("call"),
        first_of("result").alias("result"),
        F.count("*").alias("n"),
    )
    linked = spread_join(rows, stage(links, "links"), "link", "n", F.xxhash64("turn", "text"))
    status = (
        F.when(is_call & (F.size("errors") > 0), "invalid")
        .when(is_call, F.when(F.col("result").isNull(), "unanswered").otherwise("ok"))
        .when(is_result, F.when(F.col("call").isNull(), "orphan").when(F.col("call.valid"), "ok").otherwise("invalid"))
        .otherwise("text")
    )
    # Fields in alphabetical order; those that are NULL are left out.
    body = F.struct(
        F.col("parsed").alias("arguments"),
        F.when(~is_call & ~is_result, F.lit(None)).otherwise(F.col("call_id")).alias("call_id"),
        F.when(is_call & (F.size("errors") > 0), F.col("errors")).alias("errors"),
        F.col("name"),
        F.col("raw_arguments"),
        F.col("role"),
        F.col("text"),
    )
    return linked.select(
        "conv_id",
        F.when(is_result, F.greatest("turn", "call.turn")).otherwise(F.col("turn")).alias("step"),
        F.when(is_result, 2).when(is_call, 1).otherwise(0).alias("part"),
        "turn",
        status.alias("status"),
        F.to_json(body).alias("json"),
    )
