"""Parse CSV records whose schema is only known from the file header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmon.functions.statistics import is_finite

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_NUMBER_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?\s*\z"


def parse_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, or return null if malformed. Quotes are escaped by doubling."""
    terminated = F.concat(record, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        terminated.rlike(rf"^(?:(?:{_FIELD_PATTERN}),)++\z"),
        F.transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def find_column_position(header: Column, *names: Column | str) -> Column:
    """Return the 1-based position of the first of ``names`` found in the header, or null."""
    return F.coalesce(
        *[F.nullifzero(F.array_position(header, name)) for name in names]
    ).cast("int")


def get_field(fields: Column, position: Column) -> Column:
    """Return the field at ``position``, or null if it is missing or empty."""
    return F.nullif(F.try_element_at(fields, position), F.lit(""))


def finite_number(field: Column) -> Column:
    """Cast the field to double, or return null if it is not a finite decimal number."""
    number = field.try_cast("double")
    return F.when(field.rlike(_NUMBER_PATTERN) & is_finite(number), number)
