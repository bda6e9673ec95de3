"""Reading JSON documents with exact shape rules.

Documents are parsed once into Spark's binary ``VARIANT`` form and fields are
read from it.  A property only counts when it is a non-empty JSON array whose
items are all strings; a bare string, an empty list, a list holding a number or
a null, or a missing member all read as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A parsed document is an object exactly when its text starts with "{" after
# JSON white space; checking the text avoids walking the whole variant.
_OBJECT_START = r"^[\t\n\r ]*\{"


def parse_document(text: Column) -> Column:
    """JSON text to a variant; null when the text is null or not exactly one valid JSON value.

    The parser ignores what follows a value, so the text is parsed as the first
    item of a list whose second one is a digest of the text; a text that closes
    the list itself cannot name its own digest.  An object with a repeated key
    is not valid: which of its values counts is not defined.
    """
    digest = F.xxhash64(text).cast("string")
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))

    def only_value(v: Column) -> Column:
        alone = (F.try_variant_get(v, "$[1]", "string") == digest) & F.variant_get(v, "$[2]", "variant").isNull()
        return F.when(alone, F.variant_get(v, "$[0]", "variant"))

    return F.get(F.transform(F.array(items), only_value), F.lit(0))  # parses once


def is_object(text: Column, doc: Column) -> Column:
    """True when the text parsed and its top-level value is a JSON object."""
    return F.coalesce(doc.isNotNull() & F.regexp_like(text, F.lit(_OBJECT_START)), F.lit(False))


def member_path(*names: str) -> str:
    return "$" + "".join("['" + n.replace("'", "\\'") + "']" for n in names)


def variant_at(doc: Column, path: str) -> Column:
    return F.variant_get(doc, path, "variant")


def json_kind(value: Column) -> Column:
    """Kind of a variant value: string, number, boolean, null, object or array."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def json_string(doc: Column, path: str) -> Column:
    """The member at ``path`` when it is a JSON string, else null."""
    value = variant_at(doc, path)
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def strict_string_list(value: Column) -> Column:
    """A variant holding a non-empty array of strings as ARRAY<STRING>, else null."""
    items = F.try_variant_get(value, "$", "array<string>")
    ok = (F.schema_of_variant(value) == "ARRAY<STRING>") & ~F.exists(items, lambda x: x.isNull())
    return F.when(ok, items)


def string_list(doc: Column, prop: str) -> Column:
    """Property ``prop`` of ``doc.properties`` as a non-empty list of strings, else null."""
    return strict_string_list(variant_at(doc, member_path("properties", prop)))


def string_lists(doc: Column, props: list[str]) -> Column:
    """:func:`string_list` of each of ``props``, as one array in their order."""
    values = F.array(*[variant_at(doc, member_path("properties", prop)) for prop in props])
    return F.transform(values, lambda v: F.when(v.isNotNull(), strict_string_list(v)))


def first(items: Column) -> Column:
    """First element of an array, null for a null array (never raises)."""
    return F.get(items, 0)


def property_map(doc: Column) -> Column:
    """The ``properties`` object as MAP<STRING, VARIANT>; null when missing or not an object."""
    return F.try_variant_get(doc, member_path("properties"), "map<string,variant>")


def is_string_list(value: Column) -> Column:
    """True when a variant is a non-empty array of strings."""
    return strict_string_list(value).isNotNull()


def string_items(value: Column) -> Column:
    """String items of a variant array (other items skipped); null when not an array."""
    items = F.try_variant_get(value, "$", "array<variant>")
    strings = F.filter(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.transform(strings, lambda x: F.variant_get(x, "$", "string"))


def shape_violation(value: Column) -> Column:
    """Kind of a property value that is not a list of strings; null when it is one.

    Empty arrays are not violations; an array holding any non-string is 'array'.
    """
    schema = F.schema_of_variant(value)
    ok = (schema == "ARRAY<VOID>") | is_string_list(value)
    return F.when(~ok, json_kind(value))
