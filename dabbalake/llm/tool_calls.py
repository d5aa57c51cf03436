"""Tool calls of conversations, linked to their results.

Calls and results meet by identifier. A call may need the result of another;
its depth is the number of calls it rests on one after the other, so that rows
in order of conversation, depth and turn never put a call before what it needs.
Arguments are checked against the tool's fields, and each call is written as
canonical JSON: keys in order, no white space.

Only DataFrame functions are used. Of several results for a call the earliest
turn counts; of several calls with one identifier others can rest on the
earliest, and each keeps a row. A null identifier, tool or argument text gives
the status that names what is missing, as does a needed call that is not there.
A result whose identifier no call has keeps a row too. Extra columns are
ignored, and empty tables give an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabbalake.llm.tables import stored

#: JSON type of each kind of value that ``schema_of_variant`` names.
JSON_TYPES = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "DECIMAL": "number", "DOUBLE": "number", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth) for each distinct identifier; depth is null on a cycle.

    Each step doubles how far a call has looked back, so the number of steps
    grows with the logarithm of the longest chain.
    """
    known = calls.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.min_by("needs", F.struct("turn", "needs")).alias("up"))
    parents = known.select(F.col("conv_id").alias("p_conv"), F.col("call_id").alias("p_call"))
    found = (F.col("conv_id").eqNullSafe(F.col("p_conv"))) & (F.col("up") == F.col("p_call"))
    state = known.join(parents, found, "left").select("conv_id", "call_id", F.col("p_call").alias("up"), F.when(F.col("p_call").isNotNull(), 1).otherwise(0).cast("long").alias("depth"))
    state = stored(state, "depths")
    looked, total = 1, state.count()
    while looked <= total and not state.where("up is not null").isEmpty():
        above = state.select(F.col("conv_id").alias("p_conv"), F.col("call_id").alias("p_call"), F.col("up").alias("next_up"), F.col("depth").alias("more"))
        state = stored(state.join(above, found, "left").select("conv_id", "call_id", F.col("next_up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "depths")
        looked *= 2
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])[kind]


def link(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, in an order that respects what calls need.

    ``calls``: conv_id, turn, call_id, tool, arguments (JSON text), needs (a
    call_id or null). ``results``: conv_id, turn, call_id, content.
    ``schemas``: tool, field, type, required. Returns conv_id, turn, call_id,
    depth, status and record; status is ``ok`` or the first fault found. Results
    without a call follow with their own turn, no depth and status ``no_call``.
    """
    fields = schemas.groupBy("tool").agg(F.map_from_entries(F.collect_list(F.struct("field", F.struct("type", "required")))).alias("fields"))
    answers = results.groupBy("conv_id", "call_id").agg(F.min_by("content", F.struct("turn", "content")).alias("result"), F.lit(True).alias("answered"))
    answers = answers.select(F.col("conv_id").alias("a_conv"), F.col("call_id").alias("a_call"), "result", "answered")
    known = calls.where("call_id is not null").select(F.col("conv_id").alias("k_conv"), F.col("call_id").alias("k_call")).distinct().withColumn("known", F.lit(True))
    order = depths(calls).select(F.col("conv_id").alias("d_conv"), F.col("call_id").alias("d_call"), "depth")
    rows = (
        calls.select("conv_id", "turn", "call_id", "tool", "arguments", "needs")
        .join(answers, F.col("conv_id").eqNullSafe(F.col("a_conv")) & (F.col("call_id") == F.col("a_call")), "left")
        .join(order, F.col("conv_id").eqNullSafe(F.col("d_conv")) & (F.col("call_id") == F.col("d_call")), "left")
        .join(known, F.col("conv_id").eqNullSafe(F.col("k_conv")) & (F.col("needs") == F.col("k_call")), "left")
        .join(fields, "tool", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("given", F.from_json(F.when(F.schema_of_variant("parsed").startswith("OBJECT"), F.col("arguments")), "map<string,variant>"))
    )
    kinds = F.transform_values("given", lambda _, value: _json_type(value))
    names = F.map_keys("fields")
    missing = F.exists(names, lambda f: F.col("fields")[f]["required"] & ~F.array_contains(F.map_keys("given"), f))
    unknown = F.exists(F.map_keys("given"), lambda f: ~F.array_contains(names, f))

    def wrong(field: Column) -> Column:
        wanted, got = F.col("fields")[field]["type"], F.col("kinds")[field]
        return got.isNotNull() & (got != wanted) & ~((wanted == "number") & (got == "integer"))

    status = (
        F.when(F.col("call_id").isNull(), "no_identifier")
        .when(F.col("fields").isNull(), "unknown_tool")
        .when(F.col("given").isNull(), "malformed_arguments")
        .when(missing, "missing_field")
        .when(unknown, "unknown_field")
        .when(F.exists(names, wrong), "wrong_type")
        .when(F.col("depth").isNull(), "circular")
        .when(F.col("needs").isNotNull() & F.col("known").isNull(), "unknown_dependency")
        .when(F.col("answered").isNull(), "unanswered")
        .otherwise("ok")
    )
    record = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), "needs", "result"))
    linked = rows.withColumn("kinds", kinds).select("conv_id", "turn", "call_id", "depth", status.alias("status"), record.alias("record"))
    called = F.col("conv_id").eqNullSafe(F.col("k_conv")) & (F.col("call_id") == F.col("k_call"))
    alone = results.select("conv_id", "turn", "call_id", "content").join(known, called, "left_anti").select(
        "conv_id", "turn", "call_id", F.lit(None).cast("long").alias("depth"), F.lit("no_call").alias("status"),
        F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result"))).alias("record"),
    )
    return linked.union(alone).orderBy("conv_id", F.asc_nulls_last("depth"), "turn", "call_id")
