"""Tool calls of conversations, linked to their results and written as canonical JSON.

Calls and results are joined by conversation and the call's identifier, checked against the
tools' parameters and numbered in topological order, so that every call comes
after the calls whose results it uses. No step gathers a conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrascreen.llm.tables import stored


KEY = ["conv_id", "call_id"]


def _join(left: DataFrame, right: DataFrame, how: str, on: str = "call_id") -> DataFrame:
    """Join ``on`` of ``left`` with ``call_id`` of ``right`` in the same conversation; a null conversation is one too."""
    right = right.withColumnsRenamed({"conv_id": "_conv", "call_id": "_call"})
    return left.join(right, left["conv_id"].eqNullSafe(right["_conv"]) & (left[on] == right["_call"]), how).drop("_conv", "_call")


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for a call that needs no other, else one more than the latest call it needs.

    ``calls`` has ``conv_id``, ``call_id`` and ``needs``, an array of call ids of the same conversation. A call that waits for itself, in a circle or for
    an unknown call gets no row. There is a round of joins for each level, on the calls still waiting.
    """
    waits = stored(calls.select(*KEY, F.explode("needs").alias("need")).where("need is not null").distinct(), "waits")
    free = _join(calls.select(*KEY), waits.select(*KEY), "left_anti").distinct()
    free = stored(free.withColumn("level", F.lit(0)), "level")
    out, level = free, 0
    while not waits.isEmpty():
        level += 1
        left = stored(_join(waits, free.select(*KEY), "left_anti", "need"), "waits")
        free = stored(_join(waits.select(*KEY).distinct(), left.select(*KEY), "left_anti").withColumn("level", F.lit(level)), "level")
        if free.isEmpty():
            break
        out, waits = out.unionByName(free), left
    return out


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, with its result, its place in the order, what is wrong with it, and canonical JSON.

    - ``calls``: ``conv_id, call_id, name, arguments`` (JSON text) and ``needs`` (array of call ids).
    - ``results``: ``conv_id, call_id, content``.
    - ``tools``: ``name`` and ``parameters``, an array of structs ``name, type, required`` where the type is a JSON
      type: string, integer, number, boolean, array or object.

    Returns ``conv_id, call_id, level, errors, json``. Sorting a conversation by ``level, call_id`` is a topological
    order; ``level`` is null where a circle or an unknown call allows none. ``errors`` names invalid arguments, an
    unknown tool and a missing result; it is empty for a sound call. The JSON has sorted keys and no spare white
    space. Of calls or results that repeat an identifier in a conversation the smallest row counts. A null identifier links to nothing
    and is left out. Other columns are ignored.
    """
    first = lambda df, *cols: df.where("call_id is not null").groupBy(*KEY).agg(F.min(F.struct(*cols)).alias("x")).select(*KEY, "x.*")
    calls = stored(first(calls, "name", "arguments", "needs"), "calls")
    levels = call_levels(calls.select(*KEY, F.coalesce("needs", F.array().cast("array<string>")).alias("needs")))
    linked = _join(_join(calls, levels, "left"), first(results, "content"), "left")
    linked = linked.join(tools.select("name", "parameters").dropDuplicates(["name"]), "name", "left")

    given = F.expr("try_cast(try_parse_json(arguments) as map<string, variant>)")
    linked = linked.withColumn("given", given)
    kind = lambda value: F.schema_of_variant(value)
    fits = lambda p, k: (
        ((p["type"] == "string") & (k == "STRING")) | ((p["type"] == "integer") & (k == "BIGINT"))
        | ((p["type"] == "number") & k.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")) | ((p["type"] == "boolean") & (k == "BOOLEAN"))
        | ((p["type"] == "array") & k.startswith("ARRAY")) | ((p["type"] == "object") & k.startswith("OBJECT")))
    has = lambda p: F.map_contains_key("given", p["name"])
    missing = F.transform(F.filter("parameters", lambda p: p["required"] & ~has(p)), lambda p: F.concat(F.lit("missing "), p["name"]))
    wrong = F.transform(
        F.filter("parameters", lambda p: has(p) & ~fits(p, kind(F.element_at("given", p["name"])))),
        lambda p: F.concat(F.lit("not "), p["type"], F.lit(": "), p["name"]))
    unknown = F.transform(
        F.array_except(F.map_keys("given"), F.transform("parameters", lambda p: p["name"])), lambda n: F.concat(F.lit("unknown "), n))
    none = F.array().cast("array<string>")
    arguments = (F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
                 .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(F.concat(missing, wrong, unknown)))
    errors = F.concat(arguments, F.when(F.col("content").isNull(), F.array(F.lit("no result"))).otherwise(none),
                      F.when(F.col("level").isNull(), F.array(F.lit("no order"))).otherwise(none))
    # Objects of the variant type keep their keys sorted, and these fields are in order too.
    json = F.to_json(F.struct(F.expr("try_parse_json(arguments)").alias("arguments"), F.col("call_id").alias("id"), "name",
                              F.col("content").alias("result")))
    return linked.select("conv_id", "call_id", "level", F.array_sort(errors).alias("errors"), json.alias("json"))
