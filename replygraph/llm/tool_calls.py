"""Chat formatting: tool calls linked to their results and written as canonical JSON lines.

Calls and results meet in a hash join on their identifier. A call may need the result of an
earlier one; following these references by doubling steps gives every call its depth in the
chain in few rounds, and sorting by depth puts each call behind those it needs. Arguments are
checked against the called tool's parameters. All work is done in built-in functions, one row
per call, so a conversation may be of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replygraph.operators.iteration import discard, materialize_observed

# How each kind of JSON value is named in a tool's parameters.
_KINDS = {"STRING": "string", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "BOOLEAN": "boolean",
          "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def chain_depths(calls: DataFrame) -> DataFrame:
    """``call_id, depth``: 0 for a call that needs no other listed call, else one more than that call's.

    ``calls`` has distinct ``call_id`` and ``needs``, another call's id or null. Calls that
    need each other in a circle, or a call in one, have a null depth.
    """
    known = calls.select(F.col("call_id").alias("id"))
    start = calls.join(known, F.col("needs") == F.col("id"), "left").select(
        "call_id", F.col("id").alias("up"), F.col("id").isNotNull().cast("long").alias("depth"))
    count = {"n": F.count(F.lit(1)), "open": F.count("up")}
    steps, seen = materialize_observed(start, **count)
    reach = 1
    while seen["open"] and reach <= seen["n"]:
        above = steps.select(F.col("call_id").alias("id"), F.col("up").alias("next"), F.col("depth").alias("more"))
        further, seen = materialize_observed(steps.join(above, F.col("up") == F.col("id"), "left").select(
            "call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), **count)
        discard(steps)
        steps, reach = further, 2 * reach
    return steps.select("call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def argument_faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, in words; empty if nothing is.

    ``arguments`` is a variant; ``parameters`` an array of ``name, kind, required``, null for an
    unknown tool. Kinds are those of JSON Schema, and an integer is also a number.
    """
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    kinds = F.map_from_arrays(F.array(*map(F.lit, _KINDS)), F.array(*map(F.lit, _KINDS.values())))

    def kind_of(name: Column) -> Column:
        return F.get(F.transform(F.array(F.schema_of_variant(F.element_at(given, name))),
                                 lambda s: F.element_at(kinds, F.regexp_extract(s, "^[A-Z]+", 0))), F.lit(0))

    def fault(p: Column) -> Column:
        kind, present = kind_of(p["name"]), F.array_contains(F.map_keys(given), p["name"])
        fits = (kind == p["kind"]) | ((kind == "integer") & (p["kind"] == "number"))
        return F.when(~present & p["required"], F.concat(F.lit("missing "), p["name"])).when(
            present & ~F.coalesce(fits, F.lit(False)), F.concat(p["name"], F.lit(" is not of kind "), p["kind"]))

    unknown = F.transform(F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(
        given.isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(
        F.array_sort(F.concat(F.array_compact(F.transform(parameters, fault)), unknown)))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: ``conv_id, depth, turn, call_id, faults, line``.

    ``calls`` has ``conv_id, turn, call_id, needs, tool, arguments`` (JSON text), ``results``
    ``call_id, content``, ``tools`` ``tool, parameters`` (see ``argument_faults``). ``line`` is the
    linked call as JSON without spaces, its keys in order; it is null when ``faults`` isn't
    empty. Sorting a conversation by depth, turn and id puts calls behind those they need.

    Of repeated calls with one id the first by turn counts, of repeated results the smallest
    content. Calls without an id or result are returned with that fault, results without a
    call are left out. Further columns are ignored.
    """
    fields = ["turn", "conv_id", "needs", "tool", "arguments"]
    named = calls.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(F.min(F.struct(*fields)).alias("call"))
    named, _ = materialize_observed(named.select("call_id", "call.*"))
    unnamed = calls.where(F.col("call_id").isNull()).select("call_id", *fields, F.lit(0).cast("long").alias("depth"))
    every = named.join(chain_depths(named.select("call_id", "needs")), "call_id").select("call_id", *fields, "depth").union(unnamed)
    answers = results.groupBy("call_id").agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    linked = every.join(answers, "call_id", "left").join(tools.select("tool", "parameters"), "tool", "left")
    parsed = linked.withColumn("arguments", F.try_parse_json("arguments"))
    faults = F.concat(
        F.array_compact(F.array(
            F.when(F.col("call_id").isNull(), "no id"), F.when(F.col("answered").isNull(), "no result"),
            F.when(F.col("depth").isNull(), "needs itself"))),
        argument_faults(F.col("arguments"), F.col("parameters")))
    line = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), F.col("content").alias("result"), "tool"))
    return parsed.withColumn("faults", faults).select(
        "conv_id", "depth", "turn", "call_id", "faults", F.when(F.size("faults") == 0, line).alias("line"))
