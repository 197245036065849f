"""Strict JSON reading and writing with built-in expressions.

Members are read as Spark VARIANT values, which keep their JSON type, so a
quoted number or a numeric symbol can be told apart from the real thing. The
tokens NaN and Infinity count as numbers, as Python and Jackson write them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickforge.functions.columns import col_of

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("FLOAT", "DOUBLE")


def read_object(text: str | Column, *names: str) -> Column:
    """The named members of a JSON object text as a struct of VARIANT values.

    NULL unless the whole text is one JSON object: text before or after it,
    single quotes and arrays don't count. The text is read inside an outer
    object whose last member only comes out if nothing before it broke off.
    """
    members = ", ".join(f"{n} variant" for n in names)
    outer = F.from_json(
        F.concat(F.lit('{"object":'), col_of(text), F.lit(',"complete":true}')),
        f"object struct<{members}>, complete boolean", {"allowSingleQuotes": "false"},
    )
    # The filter reads the parsed text twice without parsing it twice, as a condition on it would.
    return F.get(F.filter(F.array(outer), lambda parsed: parsed["complete"]), F.lit(0))["object"]


def member(doc: Column, name: str) -> Column:
    """The member ``name`` of a VARIANT object, as a VARIANT (NULL if absent)."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON type of a VARIANT value: 'STRING', 'BIGINT', 'DECIMAL(7,2)', 'OBJECT<...>', 'VOID', ..."""
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL")


def is_integer(value: Column) -> Column:
    return kind(value).isin(*_INTEGER_KINDS)


def is_string(value: Column) -> Column:
    return kind(value) == F.lit("STRING")


def typed(value: Column, json_type: str) -> Column:
    """A VARIANT value when it has the JSON type wanted, else NULL.

    json_type is 'string', 'boolean', 'number' (read as double) or 'integer' (read as long).
    """
    if json_type == "string":
        return F.when(is_string(value), F.try_variant_get(value, "$", "string"))
    if json_type == "boolean":
        return F.when(kind(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    if json_type == "number":
        return F.when(is_number(value), F.try_variant_get(value, "$", "double"))
    if json_type == "integer":
        return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))
    raise ValueError(f"unknown JSON type {json_type!r}")


def json_scalar(c: str | Column, data_type: str) -> Column:
    """JSON text of one value; NULL in, NULL out.

    Numbers use Spark's shortest spelling, and NaN and infinities stay bare
    tokens (NaN, Infinity, -Infinity) as a Python or Jackson reader expects.
    Strings are escaped, and timestamps become ISO-8601 UTC text.
    """
    c = col_of(c)
    if data_type in ("double", "float", "long", "int", "bigint", "boolean"):
        return c.cast("string")
    text = F.to_json(F.array(c), {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"})
    return F.when(c.isNotNull(), text.substr(F.lit(2), F.length(text) - 2))


def json_object(members: list[tuple[str, Column, str]], keep_nulls: bool) -> Column:
    """A JSON object text with the given (name, column, type) members in order.

    With keep_nulls a NULL member is written as null; otherwise it is left out.
    """
    parts = []
    for name, c, data_type in members:
        value = json_scalar(c, data_type)
        if keep_nulls:
            value = F.coalesce(value, F.lit("null"))
        parts.append(F.concat(F.lit(f'"{name}": '), value))
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))
