"""Column expressions for decoding HTML5 character references, which Spark has no built-in for."""

import json
import sys
import zlib
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmon.functions.expressions import let

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# Patterns for the text after an ampersand. Only legacy entity names may omit the semicolon.
_NUMERIC_REF_PATTERN = r"^#(?:[0-9]++|[xX][0-9a-fA-F]++);?"
_NAMED_REF_PATTERN = r"^[A-Za-z0-9]{1,32};"
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if name[-1] != ";"), key=len, reverse=True
)
_LEGACY_ENTITY_PATTERN = f"^(?:{'|'.join(_LEGACY_ENTITY_NAMES)})"

# Spark scans map literals linearly, so entity names are hashed into buckets by CRC32.
_N_LOOKUP_BUCKETS = 128


def decode_references(text: Column) -> Column:
    """Decode named and numeric references in a single pass, following the HTML5 rules for text.

    Unknown references are left unchanged. Invalid code points become U+FFFD, and numeric references
    to control codes or noncharacters are dropped. Null input returns null.
    """

    def decode_unless_first(segment: Column, number: Column) -> Column:
        return F.when(number > 0, _decode_segment(segment)).otherwise(segment)

    def split_and_decode(raw_text: Column) -> Column:
        segments = F.transform(F.split(raw_text, "&"), decode_unless_first)
        return F.when(raw_text.contains("&"), F.array_join(segments, "")).otherwise(
            raw_text
        )

    return let(text, split_and_decode)


def _decode_segment(segment: Column) -> Column:
    """Decode the ``segment`` after an ampersand, restoring the ampersand if no reference matches."""

    def replace_prefix(pattern: str, decoder: Callable[[Column], Column]) -> Column:
        # Pass the segment in the array: Spark cannot plan a Python UDF whose argument contains a
        # lambda that captures an outer lambda's variable.
        return let(
            F.array(F.regexp_extract(segment, pattern, 0), segment),
            lambda pair: F.concat(
                decoder(pair[0]), F.substr(pair[1], F.length(pair[0]) + 1)
            ),
        )

    decoded_named = F.coalesce(
        replace_prefix(_NAMED_REF_PATTERN, _lookup_named_entity),
        replace_prefix(_LEGACY_ENTITY_PATTERN, _lookup_named_entity),
    )
    decoded = F.when(
        segment.startswith("#"),
        replace_prefix(_NUMERIC_REF_PATTERN, _decode_numeric_reference),
    ).otherwise(decoded_named)
    return F.coalesce(decoded, F.concat(F.lit("&"), segment))


def _lookup_named_entity(name: Column) -> Column:
    buckets = [""] * _N_LOOKUP_BUCKETS
    for entity_name, characters in html5.items():
        buckets[
            zlib.crc32(entity_name.encode()) % _N_LOOKUP_BUCKETS
        ] += f" {entity_name}={characters}"
    lookup_table = F.from_json(F.lit(json.dumps(buckets)), "array<string>")
    bucket = F.get(
        lookup_table, (F.crc32(name.cast("binary")) % _N_LOOKUP_BUCKETS).cast("int")
    )
    after_key = F.split_part(bucket, F.concat(F.lit(" "), name, F.lit("=")), F.lit(2))
    return let(
        F.substring_index(after_key, " ", 1), lambda value: F.when(value != "", value)
    )


def _decode_numeric_reference(reference: Column) -> Column:
    # Eight significant digits already exceed the Unicode range, so further digits can be ignored.
    digits = F.regexp_extract(reference, "^#[xX]?0*([0-9a-fA-F]{1,8})", 1)
    decimal = F.when(reference.rlike("^#[xX]"), F.conv(digits, 16, 10)).otherwise(
        digits
    )
    return let(decimal.try_cast("bigint"), _decode_code_point)


def _decode_code_point(number: Column) -> Column:
    is_invalid = (
        (number == 0) | number.between(0xD800, 0xDFFF) | (number > sys.maxunicode)
    )
    is_control = (
        number.between(1, 8) | number.between(0x0E, 0x1F) | number.isin(0x0B, 0x7F)
    )
    is_noncharacter = number.between(0xFDD0, 0xFDEF) | (number % 0x10000 >= 0xFFFE)
    # Map C1 control codes to their Windows-1252 characters, where defined.
    cp1252_chars = "".join(
        bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(0x80, 0xA0)
    )
    # Prepend a byte order mark (BOM) so that U+FEFF itself is not consumed as one.
    encoded = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(number), 8, "0")))
    return (
        F.when(is_invalid, REPLACEMENT_CHARACTER)
        .when(is_control | is_noncharacter, "")
        .when(
            number.between(0x80, 0x9F),
            F.lit(cp1252_chars).substr(number - 0x7F, F.lit(1)),
        )
        .otherwise(F.decode(encoded, "UTF-32"))
    )
