"""Strict JSON parsing and editing with built-in functions."""

import secrets
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# The sentinel key is random so that input data cannot spoof it.
_END_SENTINEL = secrets.token_hex(6)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, regardless of how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _parse(text: Column, data_type: str) -> Column:
    """Parse the text as exactly one JSON value of the given type, or return null.

    On its own, `from_json` ignores trailing content, accepts an object as a one-element array and
    cannot distinguish `{}` from malformed input. Wrapping the text in an outer object avoids all three.
    Text that closes the wrapper or adds members is rejected, as the sentinel is no longer the second key.
    """
    wrapped = F.concat(F.lit('{"":'), text, F.lit(f',"{_END_SENTINEL}":null}}'))

    def unwrap_value(members: Column) -> Column:
        return F.when(F.map_keys(members) == F.lit(["", _END_SENTINEL]), members[""])

    return _let(
        F.from_json(wrapped, f"map<string, {data_type}>", _STRICT), unwrap_value
    )


def parse_object(text: Column, schema: str) -> Column:
    """Parse one complete JSON object into a struct with the given schema, or return null.

    A type mismatch nulls only the affected field, except that string fields receive non-string
    values as JSON text. Field names are case-sensitive and fields outside the schema are ignored.
    """
    return _parse(text, f"struct<{schema}>")


def parse_object_array(text: Column, schema: str) -> Column:
    """Parse one complete JSON array of objects into an array of structs, or return null."""
    return _let(
        _parse(text, f"array<struct<{schema}>>"),
        lambda elements: F.when(F.forall(elements, F.isnotnull), elements),
    )


def lines_as_array(text: Column) -> Column:
    """Convert JSON Lines text to a JSON array string, or return null if it is not valid UTF-8."""
    lines = F.regexp_extract_all(F.try_validate_utf8(text), F.lit(r"\S[^\n]*"), 0)
    return F.concat(F.lit("["), F.array_join(lines, ","), F.lit("]"))


def element_texts(text: Column) -> Column:
    """Return the JSON text of each object in a JSON array."""
    return _parse(text, "array<string>")


def unescape_surrogates(text: Column) -> Column:
    """Unescape surrogate pairs, such as emoji, which Spark escapes when it copies nested JSON."""
    double_encoded = F.to_json(F.array(text))
    return element_texts(
        F.regexp_replace(double_encoded, r"(\\{4})|\\(\\uD[89A-F])", "$1$2")
    )[0]


def is_object(text: Column) -> Column:
    """Return whether the text is one complete JSON object."""
    return parse_object(text, "unused string").isNotNull()


def expand_struct(struct: Column) -> Column:
    """Select every field of a parsed struct as a column.

    Unlike `struct.*`, this is a generator, so predicate pushdown cannot duplicate the parsing
    expression. A null struct produces a row of nulls.
    """
    return F.inline(F.array(struct))


def serialize(struct: Column) -> Column:
    """Serialize a struct to JSON, keeping null fields and leaving non-ASCII text unescaped."""
    return F.to_json(struct, {"ignoreNullFields": "false"})


def add_type_tags(text: Column) -> Column:
    """Prefix JSON keys and strings with `s`, and convert numbers to strings prefixed with `n`.

    Parsing the result into string fields distinguishes "4" from 4 and preserves numeric precision.
    The result is valid JSON if and only if the input is.
    """
    with_string_tags = F.regexp_replace(text, _STRING_LITERAL, '"s$1"')
    return F.regexp_replace(
        with_string_tags,
        rf'\G((?:{_STRING_LITERAL}|[^"\d-]++)*+)({_NUMBER})(?!\s*+:)',
        '$1"n$3"',
    )


def tagged_to_text(tagged_value: Column) -> Column:
    """Strip the tags added by `add_type_tags`, returning the value as a string field would parse it."""
    untagged_json = F.regexp_replace(
        tagged_value, r'"n([^"]*+)"|(")s((?:[^"\\]++|\\.)*+")', "$1$2$3"
    )
    has_tag = F.substring(tagged_value, 1, 1).isin("s", "n")
    return F.when(has_tag, F.substr(tagged_value, F.lit(2))).otherwise(untagged_json)


def tagged_to_json(tagged_value: Column) -> Column:
    """Convert a value parsed from `add_type_tags` output back to JSON, preserving number formatting."""
    text = tagged_to_text(tagged_value)
    return F.when(tagged_value.startswith("s"), _quote_json_string(text)).otherwise(
        F.coalesce(text, F.lit("null"))
    )


def _parse_tagged_members(text: Column) -> Column:
    """Add type tags to an object and return its top-level members in order, including duplicate keys."""
    return F.map_entries(_parse(add_type_tags(text), "map<string, string>"))


def _json_type(tagged_value: Column) -> Column:
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(tagged_value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _deduplicate_members(members: Column) -> Column:
    keys = members["key"]

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(keys, index + 2, F.size(members)), member["key"]
        )

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(members)
    return F.when(has_unique_keys, members).otherwise(
        F.filter(members, is_last_occurrence)
    )


def field_kinds(text: Column) -> Column:
    """Return an array of (`field_name`, `json_kind`) for an object's top-level fields, or null.

    `json_kind` is string, number, boolean, null, object or array. For duplicate keys, only the
    last value is used.
    """
    return F.transform(
        _let(_parse_tagged_members(text), _deduplicate_members),
        lambda member: F.struct(
            F.substr(member["key"], F.lit(2)).alias("field_name"),
            _json_type(member["value"]).alias("json_kind"),
        ),
    )


def _quote_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def with_null_fields(text: Column, field_names: Collection[str]) -> Column:
    """Set the given top-level fields of a JSON object to null, if present.

    No fields are added and all others keep their values. Non-object input is returned unchanged.
    """

    def rewrite_member(member: Column) -> Column:
        is_target_field = member["key"].isin(*(f"s{name}" for name in field_names))
        value = F.when(is_target_field, "null").otherwise(
            tagged_to_json(member["value"])
        )
        return F.concat(tagged_to_json(member["key"]), F.lit(":"), value)

    members = F.transform(_parse_tagged_members(text), rewrite_member)
    return F.coalesce(
        F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")), text
    )
