"""Which JSON fields and types devices really send, compared with the event contract.

Bodies nest to any depth, which column expressions cannot follow, so Arrow
batches of them are walked in Python; counting is left to Spark.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .contracts import CONTRACT_1_0_0, DEFAULT_VERSION, Contract

JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _without_repeats(pairs: list[tuple[str, object]]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated key")
    return found


def _not_json(literal: str):
    raise ValueError(literal)


def _number(literal: str) -> float:
    return 0.0


def _as_text(text: str) -> str:
    """Text that UTF-8 can hold: half a surrogate pair, which JSON can escape, becomes a question mark."""
    return text.encode("utf-8", "replace").decode()


def body_fields(body: bytes | None) -> tuple[str, list[str]] | None:
    """The schema version of a body and, once each, the "type path" of all its values; null if it is not strict JSON."""
    try:
        root = json.loads((body or b"").decode(), object_pairs_hook=_without_repeats, parse_constant=_not_json,
                          parse_int=_number, parse_float=_number)
    except (ValueError, RecursionError):
        return None
    found, waiting = set(), [("", root)]
    while waiting:
        path, value = waiting.pop()
        found.add(f"{JSON_TYPES[type(value)]} {path}")
        if isinstance(value, dict):
            waiting += [(f"{path}/{key.replace('~', '~0').replace('/', '~1')}", v) for key, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}/*", v) for v in value]
    version = root.get("schema_version") if isinstance(root, dict) else None
    version = version if isinstance(version, str) else DEFAULT_VERSION
    return _as_text(version), sorted(map(_as_text, found))


def contract_fields(contract: Contract) -> list[str]:
    """The "type path" of every value that a contract knows."""
    return (["object ", "object /payload"] + [f"string /{name}" for name in contract.root_text]
            + [f"number /payload/{name}" for name in contract.payload_numbers]
            + [f"{kind}{name}{rest}" for name in contract.payload_text_arrays
               for kind, rest in (("array /payload/", ""), ("string /payload/", "/*"))])


def schema_drift(messages: DataFrame, contract: Contract = CONTRACT_1_0_0) -> DataFrame:
    """Messages per schema version, path and JSON type, when they came, and whether the contract knows that field.

    A path is the keys from the root, each after a ``/``, with ``~0`` for ``~``
    and ``~1`` for ``/``; all elements of an array share the step ``/*``.
    Redelivered copies count once.  Null bodies, invalid UTF-8, anything but
    one JSON value, and bodies in which an object repeats a key are left out.
    """
    def run(batches):
        for batch in batches:
            fields = [body_fields(body) for body in batch.column("body").to_pylist()]
            kept = pa.array([i for i, f in enumerate(fields) if f], pa.int64())
            versions, entries = zip(*filter(None, fields)) if len(kept) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("sequence_number").take(kept), batch.column("enqueued_time").take(kept),
                 pa.array(versions, pa.string()), pa.array(entries, pa.list_(pa.string()))],
                names=["sequence_number", "enqueued_time", "schema_version", "fields"])

    read = messages.select("sequence_number", "enqueued_time", "body").mapInArrow(
        run, "sequence_number long, enqueued_time timestamp, schema_version string, fields array<string>")
    field = F.col("field")
    return (read.dropDuplicates(["sequence_number"]).select("enqueued_time", "schema_version", F.explode("fields").alias("field"))
            .groupBy("schema_version", "field")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("enqueued_time").alias("first_seen_at"),
                 F.max("enqueued_time").alias("last_seen_at"))
            .select("schema_version", F.substr(field, F.instr(field, " ") + 1).alias("path"),
                    F.substring_index(field, " ", 1).alias("json_type"), "messages", "first_seen_at", "last_seen_at",
                    field.isin(contract_fields(contract)).alias("in_contract")))
