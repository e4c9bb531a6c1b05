"""Column expressions over JSON event payloads.

Payloads are parsed into Spark's variant type, which keeps each value's JSON
type, so that ``5`` and ``"5"`` read alike while ``1.5``, ``true`` or malformed
text can be told apart and rejected. Every function returns a ``Column`` and
runs inside the JVM, so it stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Follows a payload while it is parsed, to show where the JSON value ends.
END_MARK = "end-of-payload"
# What stands between two numbers, strings included, and the number after it.
BARE_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def empty_variant_array() -> Column:
    return F.array().cast("array<variant>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _single_value(parsed: Column, otherwise: Column) -> Column:
    """The value from an array of it and the end mark, if that is what was parsed."""
    items = F.variant_get(parsed, "$", "array<variant>")
    end = F.try_variant_get(F.get(items, F.lit(1)), "$", "string")
    return F.when((F.size(items) == 2) & (end == END_MARK), F.get(items, F.lit(0))).otherwise(otherwise)


def _with_end(payload: Column) -> Column:
    # The parser stops after the first value; inside an array, text that follows it
    # is an error or one more element.
    return F.concat(F.lit("["), payload, F.lit(f',"{END_MARK}"]'))


def parse_payload(payload: Column | str) -> Column:
    """Payload text as a variant; null stays null and malformed JSON fails the query.

    Text after the JSON value makes it malformed.
    """
    p = _col(payload)
    fail = F.raise_error(F.concat(F.lit("malformed JSON payload: "), F.substring(p, 1, 200))).cast("variant")
    return F.when(p.isNotNull(), _single_value(F.parse_json(_with_end(p)), fail))


def payload_is_valid(payload: Column | str) -> Column:
    """Null for a null payload, else whether the text is one well-formed JSON value."""
    p = _col(payload)
    value = _single_value(F.try_parse_json(_with_end(p)), F.lit(None).cast("variant"))
    return F.when(p.isNotNull(), value.isNotNull())


def json_type(value: Column) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def json_member(doc: Column, path: str) -> Column:
    """The variant at ``path``, or null when the path is missing."""
    return F.variant_get(doc, path, "variant")


def json_path_text(doc: Column, path: str) -> Column:
    """Text at a nested path: strings unquoted, numbers and booleans as written.

    Null when the path is missing, leads through a non-object or holds JSON null.
    """
    return _number_as_written(F.variant_get(doc, path, "variant"))


def _number_as_written(value: Column) -> Column:
    """A variant as text. A short number of a fraction type was written with a fraction."""
    text = F.variant_get(value, "$", "string")
    fraction = F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE|FLOAT)") & text.rlike("^-?[0-9]{1,18}$")
    return F.when(fraction, F.concat(text, F.lit(".0"))).otherwise(text)


def with_quoted_numbers(payload: Column | str) -> Column:
    """JSON text whose numbers are strings, so that they keep the form they were written in."""
    return F.regexp_replace(_col(payload), BARE_NUMBER, '$1"$2"')


def item_text(item: Column, field: str) -> Column:
    """The ``field`` member of an array element as text; null if the element has none."""
    return _number_as_written(F.try_variant_get(item, f"$.{field}", "variant"))


def json_array_or_empty(doc: Column, path: str) -> Column:
    """The value at ``path`` as an array of variants when it is a JSON array, else ``[]``."""
    return F.coalesce(F.try_variant_get(doc, path, "array<variant>"), empty_variant_array())


def strict_int(text: Column, kind: str, what: str) -> Column:
    """``text`` as an integer of type ``kind``; null stays null, other junk fails.

    Accepts optional sign and outer spaces. Fails the query naming ``what`` and the
    offending value for anything else, whatever the session's ANSI setting.
    """
    parsed = text.try_cast(kind)
    return F.when(text.isNull(), F.lit(None).cast(kind)).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what}: '"), text, F.lit("'"))).cast(kind)
    )


def json_item_int(item: Column, field: str) -> Column:
    """The ``field`` member of an array element as an int.

    Null when the element is not an object, lacks the member or holds JSON null;
    a JSON integer and integer text read alike; any other value fails the query.
    """
    return strict_int(_number_as_written(F.variant_get(item, f"$.{field}", "variant")), "int", field)


def strict_amount(text: Column) -> Column:
    """An amount as a 64-bit integer: null or ``''`` is 0, integer text its value, else failure."""
    return F.coalesce(strict_int(F.nullif(text, F.lit("")), "bigint", "amount"), F.lit(0).cast("bigint"))


def event_points(doc: Column, paths: tuple[str, ...]) -> Column:
    """Sum of the strict amounts found at every path, as an exact decimal(20,0)."""
    total = F.lit(0).cast("decimal(20,0)")
    for path in paths:
        total = total + strict_amount(json_path_text(doc, path)).cast("decimal(20,0)")
    return total.cast("decimal(20,0)")


def count_matching_items(items: Column, field: str, value: int) -> Column:
    """Number of array elements whose ``field`` equals ``value``; every element is checked."""
    return F.size(F.filter(items, lambda x: json_item_int(x, field) == F.lit(value)))
