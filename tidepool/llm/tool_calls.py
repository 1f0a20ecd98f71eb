"""Linking the tool calls of conversations to their results.

Calls and results meet in a hash join on their identifier.  A call may use the
result of another by naming it in its arguments, so calls are put in levels:
each level uses results of earlier levels only.  Arguments are checked against
the tool's schema, and every linked call becomes one line of canonical JSON.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import stored

#: Python types of the JSON Schema types that arguments may have.
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool,
         "array": list, "object": dict, "null": type(None)}
#: The key under which an argument names the call whose result it takes.
REFERENCE = "$result"


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces, so that equal values give equal text."""
    return escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def escaped(text: str) -> str:
    """The text with halves of surrogate pairs escaped, since no UTF-8 text can hold them."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def not_json(name: str) -> None:
    """NaN and the infinities are no JSON, though Python reads them."""
    raise ValueError(f"{name} is not JSON")


def is_of_type(value: object, kinds: str | list[str]) -> bool:
    """Whether a value has one of the JSON Schema types; a number without a fraction is an integer too."""
    return any(isinstance(value, TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))
               or kind == "integer" and isinstance(value, float) and value.is_integer()
               for kind in ([kinds] if isinstance(kinds, str) else kinds))


def references(value: object) -> Iterator[str]:
    """The calls whose results an argument value uses, at any depth."""
    stack = [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            if isinstance(value.get(REFERENCE), str):
                yield value[REFERENCE]
            stack += value.values()
        elif isinstance(value, list):
            stack += value


def argument_error(arguments: object, schema: dict | None) -> str | None:
    """What is wrong with the arguments of a call; None if they fit the schema."""
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    if missing := sorted(set(schema.get("required", ())) - arguments.keys()):
        return f"missing {missing[0]}"
    for name, value in sorted(arguments.items()):
        if (rule := schema.get("properties", {}).get(name)) is None:
            if schema.get("additionalProperties", True) is False:
                return f"unexpected {name}"
        elif isinstance(value, dict) and REFERENCE in value:
            continue
        elif "type" in rule and not is_of_type(value, rule["type"]):
            kinds = rule["type"]
            return f"{name} is not of type {kinds if isinstance(kinds, str) else ' or '.join(kinds)}"
        elif "enum" in rule and value not in rule["enum"]:
            return f"{name} is not an allowed value"
    return None


def _checked(calls: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Calls with parsed arguments: ``error``, canonical ``arguments`` and ``uses``."""
    def checked(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            rows = []
            for tool, text in zip(batch["tool"].to_pylist(), batch["arguments"].to_pylist()):
                try:
                    value = json.loads(text or "", parse_constant=not_json)
                    line = canonical(value)
                except (ValueError, RecursionError):
                    rows.append((None, "arguments are not JSON", []))
                    continue
                error = argument_error(value, schemas.get(tool))
                rows.append((line, error and escaped(error), sorted(set(map(escaped, references(value))))))
            arguments, errors, uses = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["call_id"], batch["turn"], batch["tool"],
                 pa.array(arguments, pa.string()), pa.array(errors, pa.string()),
                 pa.array(uses, pa.list_(pa.string()))],
                names=["conv_id", "call_id", "turn", "tool", "arguments", "error", "uses"])

    kinds = {f.name: f.dataType.simpleString() for f in calls.schema}
    return calls.select("conv_id", "call_id", "turn", "tool", "arguments").mapInArrow(
        checked, f"conv_id {kinds['conv_id']}, call_id string, turn {kinds['turn']}, tool string,"
                 " arguments string, error string, uses array<string>")


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for calls that use no result, else one above those used.

    One round places one level, so there are as many rounds as the longest chain
    of calls.  Calls that use an unknown call, or each other in a circle, have
    no level.
    """
    ids = ["conv_id", "call_id"]
    needs = stored(calls.filter(F.size("uses") > 0).select(*ids, F.explode("uses").alias("use"))
                   .distinct(), "call-uses")
    placed = stored(calls.filter(F.size("uses") == 0).select(*ids, F.lit(0).alias("level")),
                    "call-levels")
    done, newest, level = placed, placed, 0
    while not newest.isEmpty() and not needs.isEmpty():
        level += 1
        open_needs = needs.join(done.select("conv_id", F.col("call_id").alias("use")),
                                ["conv_id", "use"], "left_anti").select(ids).distinct()
        newest = stored(needs.select(ids).distinct().join(open_needs, ids, "left_anti")
                        .withColumn("level", F.lit(level)), "call-levels")
        needs = stored(needs.join(newest, ids, "left_anti").select("conv_id", "call_id", "use"),
                       "call-uses")
        done = done.unionByName(newest)
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: ``conv_id, call_id, turn, level, status, line``.

    ``calls`` has ``conv_id, turn, call_id, tool, arguments`` (JSON text) and
    ``results`` has ``conv_id, turn, call_id, content``.  Repeated deliveries
    count once: the earliest call and the earliest result of an identifier hold.
    ``status`` is ``linked``, ``no result``, ``no order`` (uses an unknown call
    or a circle) or what is wrong with the arguments.  ``line`` is the canonical
    JSON of a linked call, else null.  Rows without an identifier are left out;
    results without a call have no row.  Sort by ``level, turn, call_id`` to
    replay a conversation.
    """
    ids = ["conv_id", "call_id"]
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    call = calls.filter(known).groupBy(ids).agg(
        F.min(F.struct("turn", "tool", "arguments")).alias("c")).select(*ids, "c.*")
    result = results.filter(known).groupBy(ids).agg(
        F.min(F.struct("turn", "content")).alias("r")).select(*ids, F.col("r.content").alias("content"),
                                                              F.lit(True).alias("answered"))
    checked = stored(_checked(call, schemas), "checked-calls")
    status = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("level").isNull(), "no order")
              .when(F.col("answered").isNull(), "no result").otherwise("linked"))
    quoted = lambda c: F.coalesce(F.regexp_extract(F.to_json(F.struct(F.col(c).alias("x"))),
                                                   r'(?s)^\{"x":(.*)\}$', 1), F.lit("null"))
    value = lambda c: F.when(F.col(c).isNull(), "null").otherwise(quoted(c))
    line = F.concat(F.lit('{"arguments":'), F.col("arguments"), F.lit(',"id":'), value("call_id"),
                    F.lit(',"result":'), value("content"), F.lit(',"tool":'), value("tool"), F.lit("}"))
    return (checked.join(_levels(checked), ids, "left").join(result, ids, "left")
            .withColumn("status", status)
            .select(*ids, "turn", "level", "status", F.when(F.col("status") == "linked", line).alias("line")))
