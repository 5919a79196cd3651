"""Link tool calls to their results and write both as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pitwall.llm.store import stored

# An argument with this text stands for the result of the named call.
REFERENCE = r'"\$result:([^"]+)"'

# Names of JSON types by the first letters of Spark's names for variant types.
JSON_TYPES = {"STRING": "string", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number",
              "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def canonical_json(text: Column) -> Column:
    """JSON with sorted keys and no spare white space; null if it is not valid."""
    return F.to_json(F.try_parse_json(text))


def _json_type(value: Column) -> Column:
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    # A number without a fraction is both an integer and a number.
    return F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))[name]


def call_levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """How many calls must come before each call: (conv_id, call_id, level).

    ``needs`` has a row (conv_id, call_id, needed) for each call that uses the
    result of another. The level is the length of the longest chain of needs;
    calls in a circle, and those that wait for them, get none.

    Chains are kept as a table of paths, (call, needed, steps): the call comes
    at least so many steps after the needed one, or after the start where that
    is null. In each round a path to a call with at most one open need goes on
    to what that call needs, so chains halve, and a chain of a thousand links
    takes about ten rounds. No conversation is gathered in one task.
    """
    key = ["conv_id", "call_id"]
    known = needs.join(calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_semi")
    paths = stored(calls.select(*key, F.lit(None).cast("string").alias("needed"), F.lit(0).cast("bigint").alias("steps"))
                   .unionByName(known.select(*key, "needed", F.lit(1).cast("bigint").alias("steps"))), "paths")
    # No chain without a circle has more links than one conversation has calls that wait.
    longest = paths.where("needed is not null").groupBy("conv_id").agg(F.count_distinct("call_id").alias("n")).agg(F.max("n")).first()[0]
    is_open = F.col("needed").isNotNull()
    moved = longest is not None
    while moved:
        reached = paths.groupBy("conv_id", F.col("call_id").alias("needed")).agg(
            F.count("needed").alias("open"), F.max(F.when(~is_open, F.col("steps"))).alias("base"),
            F.max(F.when(is_open, F.struct(F.col("needed").alias("call"), "steps"))).alias("on"))
        path = lambda needed, steps, moves: F.struct(needed.alias("needed"), steps.alias("steps"), F.lit(moves).alias("moved"))
        steps, start = F.col("steps"), F.lit(None).cast("string")
        from_start = path(start, steps + F.col("base"), True)
        further = (F.when(F.col("open") == 0, F.array(from_start))
                   .when((F.col("open") == 1) & (steps <= longest), F.array(from_start, path(F.col("on.call"), steps + F.col("on.steps"), True)))
                   .otherwise(F.array(path(F.col("needed"), steps, False))))
        gone_on = paths.where(is_open).join(reached, ["conv_id", "needed"]).select(*key, F.inline(further))
        paths = stored(paths.where(~is_open).select(*key, "needed", "steps", F.lit(False).alias("moved")).unionByName(gone_on)
                       .groupBy(*key, "needed").agg(F.max("steps").alias("steps"), F.max("moved").alias("moved")), "paths")
        moved = not paths.where("moved").isEmpty()
        paths = paths.drop("moved")
    return paths.groupBy(*key).agg(F.count("needed").alias("open"), F.max("steps").cast("int").alias("level")).where("open = 0").drop("open")


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """Join tool calls to their results, order and validate them, and serialise each.

    ``calls`` has conv_id, turn, call_id, tool and arguments (JSON text);
    ``results`` has conv_id, turn, call_id and content; ``parameters`` has tool,
    parameter, type (a JSON type) and required. Other columns are ignored.

    Returns a row per call, and per result that no call asked for: conv_id,
    call_id, turn, ``level`` (calls on which it depends come at lower levels;
    null in a circle), ``problems`` (sorted, empty if valid) and ``message``, a
    JSON object with sorted keys. Sorting by conv_id, level, turn, call_id gives
    an order in which every result stands before its use.

    Of calls, or results, that repeat an identifier within a conversation the
    earliest turn counts, and of these the smallest text. Rows without conv_id
    or call_id cannot be linked: such calls are reported with a problem, such
    results as unasked. Arguments that are null or invalid JSON are a problem.
    """
    key = ["conv_id", "call_id"]
    linked = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    fields = ["turn", "tool", "arguments"]
    calls = calls.select(*key, *fields)
    # The earliest of repeated rows is a partial aggregate, so a busy conversation is not gathered first.
    asked = (calls.where(linked).groupBy(*key).agg(F.min(F.struct(*fields)).alias("call")).select(*key, "call.*")
             .unionAll(calls.where(~linked)))
    asked = stored(asked.withColumn("arguments", canonical_json(F.col("arguments"))), "calls")
    answered = results.select(*key, F.struct("turn", "content").alias("answer"))
    answered = answered.where(linked).groupBy(*key).agg(F.min("answer").alias("answer")).unionAll(answered.where(~linked))

    needs = asked.where(linked).select(*key, F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE))).alias("needed")).distinct()
    levels = call_levels(asked.where(linked), needs)

    # A tool has few parameters, however many calls there are.
    schema = parameters.where("tool is not null and parameter is not null").groupBy("tool").agg(
        F.array_sort(F.collect_set(F.struct("parameter", "type", "required"))).alias("parameters"))
    given = F.try_parse_json("arguments").try_cast("map<string, variant>")
    typed = F.transform_values("given", lambda _, value: _json_type(value))
    fits = lambda p: (F.get(F.map_values("types"), F.array_position(F.map_keys("types"), p["parameter"]).cast("int") - 1))
    missing = F.transform(F.filter("parameters", lambda p: p["required"] & ~F.array_contains(F.map_keys("types"), p["parameter"])),
                          lambda p: F.concat(F.lit("missing "), p["parameter"]))
    wrong = F.transform(
        F.filter("parameters", lambda p: F.array_contains(F.map_keys("types"), p["parameter"]) & (fits(p) != p["type"])
                 & ~((fits(p) == "integer") & (p["type"] == "number"))),
        lambda p: F.concat(F.lit("wrong type of "), p["parameter"]))
    unknown = F.transform(F.array_except(F.map_keys("types"), F.transform("parameters", lambda p: p["parameter"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    problem = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    is_call = F.col("asked").isNotNull()

    joined = (asked.withColumn("asked", F.lit(True)).hint("shuffle_hash")
              .join(answered, key, "full").join(levels, key, "left").join(schema, "tool", "left")
              .withColumn("given", given).withColumn("types", typed))
    problems = F.array_sort(F.concat(
        problem(~is_call, "result without call"),
        problem(is_call & F.col("answer").isNull(), "no result"),
        problem(is_call & F.col("level").isNull(), "circular or unlinked"),
        problem(is_call & F.col("parameters").isNull(), "unknown tool"),
        problem(is_call & F.col("types").isNull(), "arguments are not a JSON object"),
        *(F.coalesce(F.when(F.col("parameters").isNotNull(), part), F.array().cast("array<string>")) for part in (missing, wrong, unknown))))
    message = F.struct(F.col("given").alias("arguments"), F.col("call_id").alias("id"), F.col("answer.content").alias("result"), "tool")
    return joined.select(*key, F.coalesce("turn", "answer.turn").alias("turn"), "level", problems.alias("problems"),
                         F.to_json(message).alias("message"))
