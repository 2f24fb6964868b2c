"""Links tool calls in chats to their results and writes them as canonical JSON.

An assistant's message may carry ``{"tool_calls": [{"id", "name",
"arguments"}]}``; a tool's message answers with ``{"tool_call_id",
"content"}``. Calls and results are joined by conversation and identifier. An
argument of the form ``{"$result": id}`` uses the result of another call; calls
are ordered so that each comes after those it uses. Chats may number their calls
anew in every turn, so calls that share an identifier are told apart by ``nth``.
"""

from __future__ import annotations

import json
import operator
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspan.llm.common import map_batches, store

_CALLS = "struct<tool_calls: array<struct<id: string, name: string, arguments: string>>>"
_RESULT = "struct<tool_call_id: string, content: string>"
_TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "array": list,
    "object": dict,
    "null": type(None),
}


#: Limits on numbers and on the size of texts and lists: what is compared, and how it must compare.
_LIMITS = {
    "minimum": (float, operator.ge),
    "maximum": (float, operator.le),
    "exclusiveMinimum": (float, operator.gt),
    "exclusiveMaximum": (float, operator.lt),
    "minLength": (str, operator.ge),
    "maxLength": (str, operator.le),
    "minItems": (list, operator.ge),
    "maxItems": (list, operator.le),
}
_KNOWN = {
    *_LIMITS, "type", "enum", "const", "pattern", "anyOf", "properties", "required", "additionalProperties", "items",
    "title", "description", "default", "examples", "format", "$schema",
}


def check_schema(schema: dict | bool, at: str = "$") -> None:
    """Refuse a schema with a constraint that :func:`schema_errors` would overlook."""
    if isinstance(schema, bool):
        return
    if unknown := schema.keys() - _KNOWN:
        raise ValueError(f"{at}: constraints not supported: {', '.join(sorted(unknown))}")
    parts = [*schema.get("properties", {}).items(), *enumerate(schema.get("anyOf", []))]
    parts += [(name, schema[name]) for name in ("items", "additionalProperties") if name in schema]
    for name, part in parts:
        check_schema(part, f"{at}.{name}")


def _is_type(value: object, kind: str) -> bool:
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, _TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool))


def schema_errors(value: object, schema: dict | bool, at: str = "$") -> list[str]:
    """Where ``value`` departs from a JSON schema (see :func:`check_schema` for what it may hold).

    A reference to another call's result fits any schema.
    """
    if isinstance(value, dict) and value.keys() == {"$result"}:
        return []
    if isinstance(schema, bool):
        return [] if schema else [f"{at}: unknown"]
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_type(value, kind) for kind in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    said = canonical(value)  # tells true from 1
    allowed = schema.get("enum", []) + [schema[k] for k in ("const",) if k in schema]
    errors = [f"{at}: not one of the allowed values"] if allowed and said not in map(canonical, allowed) else []
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        errors.append(f"{at}: does not match the pattern")
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    for name, (kind, holds) in _LIMITS.items():
        if name in schema and (number if kind is float else isinstance(value, kind)):
            if not holds(value if number else len(value), schema[name]):
                errors.append(f"{at}: {name} is {schema[name]}")
    if "anyOf" in schema and all(schema_errors(value, part, at) for part in schema["anyOf"]):
        errors.append(f"{at}: fits none of the alternatives")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, part in value.items():
            if name in known:
                errors += schema_errors(part, known[name], f"{at}.{name}")
            else:
                errors += schema_errors(part, schema.get("additionalProperties", True), f"{at}.{name}")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, part in enumerate(value) for e in schema_errors(part, schema["items"], f"{at}[{i}]")]
    return errors


def canonical(value: object) -> str:
    """JSON with sorted names and no spaces; equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse_json(text: str | None) -> object:
    """The value of a JSON text; raises ValueError for anything else, NaN included."""
    return json.loads(text or "", parse_constant=_not_json)


def used_calls(value: object) -> set[str]:
    """Identifiers of the calls whose results an argument uses."""
    if isinstance(value, dict):
        if value.keys() == {"$result"}:
            return {str(value["$result"])}
        value = list(value.values())
    return set().union(*map(used_calls, value)) if isinstance(value, list) else set()


_CALL = ["conv_id", "call_id", "nth"]


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``nth`` and ``level``: 0 for calls that use none, else one above those used.

    A reference means the last call with that identifier up to the same turn.
    Each round settles the calls whose used calls are settled. Calls in a
    circle are never settled and have no row.
    """
    nodes = calls.select(_CALL)
    named = calls.select("conv_id", F.col("call_id").alias("used"), F.col("nth").alias("used_nth"), F.col("turn").alias("used_turn"))
    uses = calls.select(*_CALL, "turn", F.explode("uses").alias("used")).join(named, ["conv_id", "used"])
    before = F.max(F.when(F.col("used_turn") <= F.col("turn"), F.col("used_nth")))
    meant = uses.groupBy(*_CALL, "used").agg(F.coalesce(before, F.min("used_nth")).alias("used_nth"))
    open_uses = store(meant, "call-uses")
    settled = nodes.join(open_uses, _CALL, "left_anti").withColumn("level", F.lit(0))
    left, level = open_uses.count(), 0
    while left:
        done = settled.where(F.col("level") == level).select("conv_id", F.col("call_id").alias("used"), F.col("nth").alias("used_nth"))
        rest = store(open_uses.join(done, ["conv_id", "used", "used_nth"], "left_anti"), "call-uses")
        level += 1
        freed = open_uses.select(_CALL).distinct().join(rest, _CALL, "left_anti")
        settled = store(settled.union(freed.withColumn("level", F.lit(level))), "call-levels")
        before, left = left, rest.count()
        if left == before:
            break
        open_uses = rest
    return settled


def _numbered(calls: DataFrame, results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Calls and results with ``nth``: which of the calls with its identifier each one is, or answers."""
    place = Window.partitionBy("conv_id", "call_id").orderBy("turn", "position")
    said = calls.select("conv_id", "call_id", "turn", "position", F.struct("name", "arguments").alias("call"), F.lit(None).cast("string").alias("content"))
    heard = results.select("conv_id", "call_id", "turn", F.lit(1 << 30).alias("position"), F.lit(None).alias("call"), "content")
    both = said.union(heard).withColumn("nth", F.count("call").over(place))
    answers = both.where("call is null and nth > 0").groupBy(_CALL).agg(F.min(F.struct(F.col("turn").alias("result_turn"), "content")).alias("r"))
    return both.where("call is not null").select(*_CALL, "turn", "call.*"), answers.select(*_CALL, "r.*")


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``call_id``, ``turn``, ``level``, ``name``,
    ``result_turn``, ``errors`` and ``record``, the call with its arguments and
    result as canonical JSON. Ordered by ``level``, ``turn`` and ``call_id``
    the calls of a conversation come after those whose results they use; calls
    that use each other in a circle have a null level. ``schemas`` gives each
    tool's JSON schema; calls of other tools, and arguments that aren't JSON,
    are errors. A call gets the first result with its identifier that comes
    before another call takes the identifier over. Calls without a result keep
    their row. So do calls without an identifier, with an error, and with a null
    level if they use others. A result without a call has none. Messages with a null or other text hold no calls.
    """
    for name, schema in schemas.items():
        check_schema(schema, name)
    said = messages.where("role = 'assistant'").select(
        "conv_id", "turn", F.posexplode(F.from_json("text", _CALLS)["tool_calls"]).alias("position", "call")
    )
    said = store(said.where("call is not null").select("conv_id", "turn", "position", F.col("call.id").alias("call_id"), "call.name", "call.arguments"), "said-calls")
    answers = messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", _RESULT).alias("r"))
    answers = answers.where("r.tool_call_id is not null").select("conv_id", "turn", F.col("r.tool_call_id").alias("call_id"), "r.content")
    calls, results = _numbered(said.where("call_id is not null"), answers)
    linked = calls.join(results, _CALL, "left")
    nameless = said.where("call_id is null").select(
        "conv_id", "call_id", F.lit(0).cast("long").alias("nth"), "turn", "name", "arguments",
        F.lit(None).cast("long").alias("result_turn"), F.lit(None).cast("string").alias("content"),
    )

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        errors, records, uses = [], [], []
        for row in rows.to_pylist():
            arguments, own = None, [] if row["call_id"] is not None else ["no identifier"]
            try:
                arguments = parse_json(row["arguments"])
                schema = schemas.get(row["name"])
                own += ["unknown tool"] if schema is None else schema_errors(arguments, schema)
            except ValueError:
                own.append("arguments are not JSON")
            errors.append(own)
            uses.append(sorted(used_calls(arguments)))
            record = {"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]}
            records.append(canonical(record))
        lists = pa.list_(pa.string())
        kept = [rows.column(n) for n in names[:6]]
        return pa.RecordBatch.from_arrays(
            [*kept, pa.array(errors, lists), pa.array(records, pa.string()), pa.array(uses, lists)], names
        )

    names = ["conv_id", "call_id", "nth", "turn", "name", "result_turn", "errors", "record", "uses"]
    schema = (
        "conv_id long, call_id string, nth long, turn long, name string, result_turn long, "
        "errors array<string>, record string, uses array<string>"
    )
    found = store(map_batches(linked.unionByName(nameless), batch, schema), "tool-calls")
    columns = ["conv_id", "call_id", "turn", "level", "name", "result_turn", "errors", "record"]
    named = found.where("call_id is not null")
    alone = found.where("call_id is null").withColumn("level", F.when(F.size("uses") == 0, 0))
    return named.join(_levels(named), _CALL, "left").select(columns).union(alone.select(columns))
