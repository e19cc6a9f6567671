"""Decoding of message-bus records whose value is one event as UTF-8 JSON."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.schemas import WEB_EVENT


def value_text(col: str = "value") -> Column:
    """Binary payload decoded as UTF-8 text."""
    return F.col(col).cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object (false for arrays,
    scalars, truncated or malformed text, and text after the object)."""
    return F.ltrim(text, F.lit(" \t\n\r")).startswith("{") & is_json(text)


def is_json(text: Column) -> Column:
    """True when the text is exactly one JSON value: as the only entry of an
    array it still parses, and makes an array of length one."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def parse_event(text: Column) -> Column:
    """The event struct parsed with the declared layout; absent fields are
    null and unknown fields are ignored."""
    return F.from_json(text, WEB_EVENT)


def _ill_typed_case(value: str, key: str) -> str:
    branches = []
    for field in WEB_EVENT.fields:
        branches.append(
            f"WHEN '{field.name}' THEN try_variant_get({value}, '$', '{field.dataType.simpleString()}') IS NULL"
        )
    return f"(NOT is_variant_null({value}) AND CASE {key} {' '.join(branches)} ELSE FALSE END)"


def _as_text(kind: T.DataType) -> T.DataType:
    """The same layout with every single value as text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in kind.fields])
    return T.ArrayType(_as_text(kind.elementType)) if isinstance(kind, T.ArrayType) else T.StringType()


def _loses(typed: Column, text: Column, kind: T.DataType) -> Column:
    """True when a value that reads as text became null as its type, at any depth."""
    if isinstance(kind, T.StructType):
        return reduce(or_, [_loses(typed[f.name], text[f.name], f.dataType) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        both = F.zip_with(typed, text, lambda a, b: _loses(a, b, kind.elementType))
        return F.coalesce(F.exists(both, lambda lost: lost), F.lit(False))
    return text.isNotNull() & typed.isNull()


def with_rescued_fields(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Replace the column ``text`` by ``name``: JSON object text of the top-level
    fields that do not fit the event layout. These are unknown names, and known names
    whose value cannot be read as the declared type, also in parts of it. Each keeps
    its original JSON value. Null when nothing is rescued or the text is not a JSON
    object."""
    parsed = F.struct(
        F.from_json(text, "map<string,variant>").alias("fields"), F.from_json(text, _as_text(WEB_EVENT)).alias("text"), parse_event(F.col(text)).alias("typed")
    )
    # Filters move below a projection and would parse again for every use; they don't move below explode.
    once = rows.select(*[c for c in rows.columns if c != text], F.explode(F.array(parsed)).alias("_parsed"))
    layout = ", ".join(f"'{f.name}'" for f in WEB_EVENT.fields)
    misfits = F.map_keys(F.expr(f"map_filter(_parsed.fields, (k, v) -> NOT array_contains(array({layout}), k) OR {_ill_typed_case('v', 'k')})"))
    typed, plain = F.col("_parsed.typed"), F.col("_parsed.text")
    lost = F.array(*[F.when(_loses(typed[f.name], plain[f.name], f.dataType), F.lit(f.name)) for f in WEB_EVENT.fields])
    going = once.withColumn("_names", F.array_compact(F.concat(misfits, lost)))
    kept = F.map_filter("_parsed.fields", lambda k, v: F.array_contains("_names", k))
    return going.withColumn(name, F.when(F.size("_names") > 0, F.to_json(kept))).drop("_parsed", "_names")
