"""JSON decoding of topic records into typed columns.

Records are parsed once into a ``variant`` (``try_parse_json``), which keeps
every field as given; typed values are then read with ``try_variant_get``. A
record is a JSON *object* when it parses and its first non-blank byte is ``{``;
text starting with a byte-order mark does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An object between JSON's insignificant white space, and a JSON number.
_OBJECT = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*\z"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_variant(payload: Column | str) -> Column:
    """Variant of a JSON text; null when the text is null or not valid JSON.

    The parser stops after the first value. So the text is parsed as the first element of an
    array whose second one is the text's own hash: only with nothing else behind its value is
    the hash found in its place.
    """
    seal = F.xxhash64(_c(payload))
    listed = F.try_parse_json(F.concat(F.lit("["), _c(payload), F.lit(","), seal.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "long") == seal, F.try_variant_get(listed, "$[0]", "variant"))


def is_json_object(payload: Column | str, parsed: Column) -> Column:
    """True when ``payload`` parsed and is a JSON object (not an array or scalar)."""
    return parsed.isNotNull() & F.regexp_like(_c(payload), F.lit(_OBJECT))


def text_field(parsed: Column, name: str) -> Column:
    """A top-level field as text: strings unquoted, other values as their JSON text."""
    return F.try_variant_get(parsed, f"$.{name}", "string")


def array_field(parsed: Column, name: str) -> Column:
    """A top-level field as ``array<variant>``; null when missing, null or not an array."""
    return F.try_variant_get(parsed, f"$.{name}", "array<variant>")


def number_field(parsed: Column, name: str) -> Column:
    """A field as double: a JSON number, or the number inside a quoted string, else null.

    Booleans, and names such as ``NaN`` or ``1.5d``, are not numbers even though casts take them.
    """
    as_text = F.try_variant_get(parsed, f"$.{name}", "string")
    as_double = F.try_variant_get(parsed, f"$.{name}", "double")
    return F.when(F.regexp_like(F.trim(as_text), F.lit(_NUMBER)), as_double)


def int32_field_ok(text: Column) -> Column:
    """Absent/null, or an integer (JSON number or quoted) that fits in 32 bits."""
    return text.isNull() | (F.regexp_like(text, F.lit(r"^-?[0-9]+\z"))
                            & text.try_cast("int").isNotNull())


# Classification of envelope records, in order of precedence.
NULL_PAYLOAD = "null_payload"
NOT_JSON = "not_json"
NO_DATA = "no_data"


def envelope_columns(payload: Column | str = "payload", parsed: Column | None = None
                     ) -> dict[str, Column]:
    """Columns describing a nested-event envelope.

    ``reason`` is null for a usable record (its ``data`` is an array, possibly
    empty) and otherwise one of ``null_payload``, ``not_json`` or ``no_data``.
    """
    p = _c(payload)
    v = parse_variant(p) if parsed is None else parsed
    obj = is_json_object(p, v)
    data = array_field(v, "data")
    reason = (F.when(p.isNull(), F.lit(NULL_PAYLOAD))
              .when(~obj, F.lit(NOT_JSON))
              .when(data.isNull(), F.lit(NO_DATA)))
    return {
        "doc": F.when(obj, v),
        "reason": reason,
        "data": F.when(obj, data),
        "dt": F.when(obj, text_field(v, "dt")),
        "country_code": F.when(obj, text_field(v, "countryCode")),
    }


def element_columns(element: Column) -> dict[str, Column]:
    """Typed fields of one ``data`` element (null when absent or not an object)."""
    return {
        "type": text_field(element, "type"),
        "score": number_field(element, "score"),
        "level": text_field(element, "level"),
    }


def student_columns(payload: Column | str = "payload", parsed: Column | None = None
                    ) -> dict[str, Column]:
    """Typed student record with the record class's defaults (0 for missing numbers).

    A record is ``ok`` when it is a JSON object whose ``id`` and ``age`` are each
    absent, null or a 32-bit integer (possibly quoted). Other records get
    ``ok = false`` and null fields.
    """
    p = _c(payload)
    v = parse_variant(p) if parsed is None else parsed
    obj = is_json_object(p, v)
    id_text = text_field(v, "id")
    age_text = text_field(v, "age")
    ok = F.coalesce(obj & int32_field_ok(id_text) & int32_field_ok(age_text), F.lit(False))
    return {
        "id": F.when(ok, F.coalesce(id_text.try_cast("int"), F.lit(0))),
        "name": F.when(ok, text_field(v, "name")),
        "age": F.when(ok, F.coalesce(age_text.try_cast("int"), F.lit(0))),
        "create_date": F.when(ok, text_field(v, "createDate")),
        "ok": ok,
    }
