"""Tool calls of chats, linked to their results, put in order, checked and written as canonical JSON.

Everything is a join or an expression on columns: a long conversation is never gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import frozen

#: What Spark calls the values that each JSON schema type allows.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def _chain_starts(needs: DataFrame) -> DataFrame:
    """(call_id, start, steps) of calls with a single need: the first call back along such needs that has none or several.

    Each round doubles how far a call looks back. Calls in or behind a circle of single needs end at a call of that circle.
    """
    single = needs.groupBy("call_id").agg(F.min("need").alias("start"), F.count("need").alias("n")).where("n = 1")
    chains, reach = frozen(single.select("call_id", "start", F.lit(1).cast("long").alias("steps")), "chains"), 1
    longest, moved = chains.count(), True
    while moved and reach <= longest:
        further = chains.toDF("start", "next", "more")
        chains = frozen(chains.join(further, "start", "left").select("call_id", F.coalesce("next", "start").alias("start"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("more").isNotNull().alias("moved")), "chains")
        moved, reach = not chains.where("moved").isEmpty(), 2 * reach
        chains = chains.drop("moved")
    return chains


def call_levels(calls: DataFrame) -> DataFrame:
    """(call_id, level): 0 for calls that need no other call, else one more than the highest level needed.

    Ids in ``needs`` that no call has are ignored. An id may have any type that can be compared, such as a struct with
    the conversation. Calls that need themselves, directly or in a circle, and calls that need those get no row. Chains
    of calls with one need each take a few rounds however long they are; there is one more for each level of calls with several.
    """
    ids = calls.select("call_id").distinct()
    needs = calls.select("call_id", F.explode("needs").alias("need")).distinct().join(ids.withColumnRenamed("call_id", "need"), "need", "left_semi")
    needs = frozen(needs.select("call_id", "need"), "needs")
    chains = _chain_starts(needs)
    several = needs.join(chains, "call_id", "left_anti").join(chains.toDF("need", "start", "steps"), "need", "left")
    several = several.select("call_id", F.coalesce("start", "need").alias("need"), F.coalesce("steps", F.lit(0)).alias("steps"))
    # One row per need that is still open; those of a call whose needs are all placed carry its own level.
    state = ids.join(chains, "call_id", "left_anti").join(several, "call_id", "left")
    state = state.select("call_id", "need", "steps", F.lit(None).cast("long").alias("known"), F.when(F.col("need").isNull(), F.lit(0).cast("long")).alias("level"))
    placed = []
    while True:
        state = frozen(state, "levels")
        placed.append(state.where("level is not null").select("call_id", "level").distinct())
        found, left = state.agg(F.count("level"), F.count_if(F.col("level").isNull())).first()
        if not found or not left:
            break
        rest = state.where("level is null").join(placed[-1].toDF("need", "new"), "need", "left")
        rest = rest.select("call_id", "need", "steps", F.coalesce("known", F.col("new") + F.col("steps")).alias("known"))
        of_call = Window.partitionBy("call_id")
        level = F.when(F.count("known").over(of_call) == F.count("need").over(of_call), F.max("known").over(of_call) + 1)
        state = rest.withColumn("level", level)
    levels = frozen(reduce(DataFrame.union, placed), "placed")
    chained = chains.join(levels.toDF("start", "level"), "start").select("call_id", F.col("level") + F.col("steps"))
    return levels.union(chained).select("call_id", F.col("level").cast("int").alias("level"))


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call with its place, what is wrong with it, and its canonical JSON.

    ``calls`` holds conv_id, turn, call_id, name, arguments (JSON text) and needs (ids of calls whose results it
    uses); ``results`` conv_id, call_id and content; ``tools`` name and parameters (name, type, required), one row per name.
    Ids count within their conversation, so others may use them again; calls and results without a conv_id form one.
    Sorting a conversation by (level, turn, call_id) puts each call after those it needs. ``problem`` is null or the
    first that applies of: no id, unknown tool, arguments aren't an object, wrong arguments (one missing, unknown
    or of another type), circular, no result. ``json`` has its keys in order and no spare white space; arguments
    that aren't JSON appear as null. Of several results of a call the smallest text counts; repeated rows of a
    call stay. Columns other than these are ignored.
    """
    key = lambda call_id: F.struct("conv_id", call_id.alias("call_id"))
    needs = F.transform(F.coalesce("needs", F.array().cast("array<string>")), key)
    levels = call_levels(calls.where("call_id is not null").select(key(F.col("call_id")).alias("call_id"), needs.alias("needs"))).withColumnRenamed("call_id", "key")
    answers = results.where("call_id is not null").groupBy(key(F.col("call_id")).alias("key")).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    # The list of tools is joined without a hint: it is broadcast only if Spark measures it to be small.
    rows = calls.select("conv_id", "turn", "call_id", "name", key(F.col("call_id")).alias("key"), F.try_parse_json("arguments").alias("parsed"))
    rows = rows.join(tools.select("name", "parameters"), "name", "left").join(levels, "key", "left").join(answers, "key", "left")
    rows = rows.withColumn("given", F.expr("if(schema_of_variant(parsed) like 'OBJECT%', try_variant_get(parsed, '$', 'map<string,variant>'), null)"))
    pattern = F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair))

    def fits(p):
        kind = F.schema_of_variant(F.col("given")[p["name"]])
        missing = ~F.array_contains(F.map_keys("given"), p["name"])
        return F.when(missing, ~F.coalesce(p["required"], F.lit(False))).otherwise(F.coalesce(F.regexp_like(kind, F.concat(F.lit("^("), pattern[p["type"]], F.lit(")$"))), F.lit(False)))

    known = F.transform("parameters", lambda p: p["name"])
    right = F.forall("parameters", fits) & (F.size(F.array_except(F.map_keys("given"), known)) == 0)
    problem = (
        F.when(F.col("call_id").isNull(), "no id")
        .when(F.col("parameters").isNull(), "unknown tool")
        .when(F.col("given").isNull(), "arguments aren't an object")
        .when(~right, "wrong arguments")
        .when(F.col("level").isNull(), "circular")
        .when(F.col("answered").isNull(), "no result")
    )
    # Variant objects keep their keys sorted, so equal arguments give equal text.
    text = lambda c: F.coalesce(F.to_json(F.struct(F.col(c).alias("v"))).substr(F.lit(6), F.length(F.to_json(F.struct(F.col(c).alias("v")))) - 6), F.lit("null"))
    quoted = lambda c: F.when(F.col(c).isNull(), "null").otherwise(text(c))
    json = F.concat(F.lit('{"arguments":'), F.coalesce(F.to_json("parsed"), F.lit("null")), F.lit(',"id":'), quoted("call_id"), F.lit(',"name":'), quoted("name"), F.lit(',"result":'), quoted("content"), F.lit("}"))
    return rows.select("conv_id", "level", "turn", "call_id", problem.alias("problem"), json.alias("json"))
