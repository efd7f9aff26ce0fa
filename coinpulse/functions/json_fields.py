"""Typed reads of JSON payload fields held as Spark VARIANT values.

A payload is parsed once per row into a VARIANT and every output column is a
``variant_get`` path read, so Spark evaluates the whole projection inside one
codegen stage with no Python.  Paths are case-sensitive; an absent key, a JSON
null or a null parent all read as SQL null.  Quoted numbers such as ``"1.5"``
convert, and whole-valued numbers such as ``12.0`` become integers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output type name -> the Spark type a JSON value is read as.
_READ_TYPES = {
    "string": "string",
    "double": "double",
    # Integers pass through decimal(38,0) so that 12.0 and "12" become 12 and a
    # fractional value rounds half up instead of truncating.
    "bigint": "decimal(38,0)",
    "timestamp_ntz": "timestamp_ntz",
}


@dataclass(frozen=True)
class FieldSpec:
    """One output column read from a JSON path below some payload root."""

    column: str
    path: str
    dtype: str


def json_field(payload: Column, path: str, dtype: str) -> Column:
    """Read ``path`` (``$.a.b``) of a VARIANT column as ``dtype``.

    The read is strict: a value that cannot convert (``"x"`` as a double)
    fails the job, as a typed cast would.
    """
    value = F.variant_get(payload, path, _READ_TYPES[dtype])
    if dtype == "bigint":
        value = value.cast("bigint")
    return value


def typed_fields(payload: Column, specs: list[FieldSpec]) -> list[Column]:
    """One aliased column per spec, read from ``payload``."""
    return [json_field(payload, s.path, s.dtype).alias(s.column) for s in specs]


def parse_payload(text: Column) -> Column:
    """JSON text to VARIANT; invalid JSON or duplicate keys give null."""
    return F.try_parse_json(text)


def poll_time(meta_text: Column) -> Column:
    """``meta.fetched_at`` as a zone-less timestamp: wall-clock time kept, zone dropped."""
    return json_field(parse_payload(meta_text), "$.fetched_at", "timestamp_ntz")
