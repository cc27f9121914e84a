"""Strict parsing and typed accessors for untrusted JSON.

Spark's JSON functions are lenient: they accept single quotes, ignore content after the first value
and return "1" and 1 as the same string. This module rejects invalid JSON and preserves each field's
JSON type.

To do so, every string, including keys, is prefixed with a space *marker* before parsing. Values are
then represented as text: strings keep the marker, and other types use their JSON form, which never
starts with a space. JSON null becomes SQL null. For duplicate keys, the last value is used.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmon.functions.expressions import as_column, let

_STRING_MARKER = " "
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
# Order matters: replace escape sequences first so that all remaining quotes are string delimiters.
_MARKER_REPLACEMENTS = {"\\\\": "\\u005c", '\\"': "\\u0022", '"': '"' + _STRING_MARKER}


def json_object(
    text: Column | str,
    fields: Iterable[str],
    transform: Callable[[Column], Column] = lambda parsed: parsed,
) -> Column:
    """Parse the named top-level fields into a struct and apply ``transform`` to it.

    Returns null unless ``text`` is a single valid JSON object. Use it as a top-level expression in
    ``select``: it is a single-row generator, which prevents the optimizer from repeating the parse
    in every downstream filter and projection.
    """
    text = as_column(text)
    names = list(dict.fromkeys(fields))
    for search, replacement in _MARKER_REPLACEMENTS.items():
        text = F.replace(text, F.lit(search), F.lit(replacement))
    # Wrap the text in an array and append a sentinel, whose unmarked key the input cannot forge.
    # The sentinel is the second element only if the text is one value with no trailing content.
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(',{"seal":true}]}'))
    fields_ddl = "".join(f"`{_STRING_MARKER}{name}`: string, " for name in names)
    schema = f"items array<struct<{fields_ddl}seal: boolean>>, malformed string"

    def unwrap(document: Column) -> Column:
        payload, sentinel = (F.get(document["items"], index) for index in (0, 1))
        is_valid = (
            document["malformed"].isNull() & payload.isNotNull() & sentinel["seal"]
        )
        return F.when(
            is_valid,
            transform(
                F.struct([payload[_STRING_MARKER + name].alias(name) for name in names])
            ),
        )

    return F.explode(
        F.transform(F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap)
    )


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def json_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return F.when(value.isin("true", "false"), value == "true")


def json_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit integer with no fraction or exponent, otherwise null."""
    return F.when(~value.startswith(_STRING_MARKER), value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    # The parser returns numbers that overflow a double as "Infinity", including the quotes.
    return F.when(
        ~value.startswith(_STRING_MARKER), F.btrim(value, F.lit('"')).try_cast("double")
    )


def is_json_list(value: Column) -> Column:
    return value.startswith("[")


def is_json_object(value: Column) -> Column:
    return value.startswith("{")


def is_json_falsy(value: Column) -> Column:
    """Return true for null, false, zero, or an empty string, array or object."""
    return value.isNull() | value.isin(
        "false", "0", "0.0", "-0.0", _STRING_MARKER, "[]", "{}"
    )


def parse_json_array(value: Column) -> Column:
    """Parse a JSON array into an array column."""
    return F.from_json(value, "array<string>")


def parse_json_map(value: Column) -> Column:
    """Parse a JSON object into a map column, keeping the last value for duplicate keys."""

    def deduplicate_keys(entries: Column) -> Column:
        deduplicated = F.filter(
            entries, lambda entry, i: ~entry.key.eqNullSafe(F.get(entries, i + 1).key)
        )
        return F.map_from_arrays(
            F.transform(deduplicated["key"], json_string), deduplicated["value"]
        )

    indexed_entries = F.transform(
        F.map_entries(F.from_json(value, "map<string,string>")),
        lambda entry, i: F.struct(
            entry["key"].alias("key"), i, entry["value"].alias("value")
        ),
    )
    return let(F.sort_array(indexed_entries), deduplicate_keys)
