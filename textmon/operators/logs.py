"""Filter container logs and extract JSON event fields into columns."""

import functools
import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.functions.events import SENTIMENT_SERVICE, SPAM_SERVICE
from textmon.functions.json_values import (
    json_boolean,
    json_integer,
    json_number,
    json_object,
    json_string,
)
from textmon.operators.requests import PREDICT_ENDPOINT

# Any other name refers to a field of the JSON event in ``line``.
LOG_COLUMNS = ("entry_id", "ts", "container", "log_stream", "line")
# Stored logs include this struct of pre-parsed event fields, which avoids re-parsing ``line``.
STORED_FIELDS = "_stored"
JSON_TYPES = {
    "string": json_string,
    "integer": json_integer,
    "number": json_number,
    "boolean": json_boolean,
}
# JSON types of the event fields that the services emit. Unlisted fields default to string.
FIELD_TYPES = {
    **dict.fromkeys(("version", "replica_id", "sample_size", "label"), "integer"),
    **dict.fromkeys(("total_predictions", "low_confidence_count"), "integer"),
    **dict.fromkeys(("positive_predictions", "negative_predictions"), "integer"),
    **dict.fromkeys(("p_value", "threshold", "value", "probability"), "number"),
    **dict.fromkeys(("positive_ratio", "avg_confidence", "confidence_std"), "number"),
    "prediction_drift_detected": "boolean",
}
# Alternative field names used by producers.
FIELD_ALIASES = {"detector": ("detector_type",)}

# Captures the HTTP status class in an access log line; 1xx and 3xx codes are ignored.
STATUS_CLASS_PATTERN = r'HTTP/1\.1" ([245])[0-9]{2}'


def normalize_container_names(logs: DataFrame) -> DataFrame:
    """Strip the leading slash that the collector adds to container names."""
    name = F.col("container")
    normalized_name = F.when(name.startswith("/"), F.substr(name, F.lit(2))).otherwise(
        name
    )
    return logs.withColumn("container", normalized_name)


def split_into_batches(logs: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split logs into up to ``n_batches`` fixed-width entry ID ranges to mimic collector batches."""
    min_id, max_id = logs.agg(F.min("entry_id"), F.max("entry_id")).first()
    if min_id is None:
        return []
    width = (max_id - min_id) // n_batches + 1
    id_ranges = [
        (start, min(start + width - 1, max_id))
        for start in range(min_id, max_id + 1, width)
    ]
    return [logs.filter(F.col("entry_id").between(*bounds)) for bounds in id_ranges]


def looks_like_event() -> Column:
    line = F.col("line")
    has_braces = line.startswith("{") & line.endswith("}")
    return has_braces & line.contains('"event"') & ~line.contains("\n")


def add_event_fields(
    logs: DataFrame,
    fields: Sequence[str],
    types: Mapping[str, str] = FIELD_TYPES,
    flag: str | None = None,
) -> DataFrame:
    """Extract the given JSON event fields into columns.

    A value is null if the field is missing, has the wrong type, or the line is not an event.
    If given, ``flag`` names an extra boolean column indicating whether the line is an event.
    """
    if not fields:
        return logs
    keys_by_field = {name: (name, *FIELD_ALIASES.get(name, ())) for name in fields}
    json_keys = [key for keys in keys_by_field.values() for key in keys]

    def to_typed_struct(raw_fields: Column) -> Column:
        parsers = {name: JSON_TYPES[types.get(name, "string")] for name in fields}
        values = {
            name: [parsers[name](raw_fields[key]) for key in keys_by_field[name]]
            for name in fields
        }
        return F.struct(*[F.coalesce(*values[name]).alias(name) for name in fields])

    event = json_object(
        F.when(looks_like_event(), F.col("line")), json_keys, to_typed_struct
    )
    flag_cols = [F.col("_event").isNotNull().alias(flag)] if flag else []
    return logs.select("*", event.alias("_event")).select(
        *logs.columns, "_event.*", *flag_cols
    )


@dataclass(frozen=True)
class Selector:
    """Filter criteria for log entries. All conditions must hold, and matching is case-sensitive.

    ``equals``, ``contains`` and ``matches`` map ``container``, ``log_stream``, ``line`` or an event
    field to an exact value, a substring or a full-match regular expression, respectively. ``types``
    assigns one of the ``JSON_TYPES`` to additional fields, whether filtered on or only selected.
    ``above`` and ``below`` are exclusive bounds on numeric event fields; nulls never match.
    """

    equals: Mapping[str, str] = field(default_factory=dict)
    contains: Mapping[str, str] = field(default_factory=dict)
    matches: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)
    above: Mapping[str, float] = field(default_factory=dict)
    below: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in (*self.above, *self.below):
            if self.field_types().get(name) not in ("integer", "number"):
                raise ValueError(
                    f"{name} has a bound, so its type must be integer or number"
                )

    def event_fields(self) -> list[str]:
        filters = {
            **self.equals,
            **self.contains,
            **self.matches,
            **self.above,
            **self.below,
        }
        return [name for name in filters if name not in LOG_COLUMNS]

    def field_types(self) -> dict[str, str]:
        return {**FIELD_TYPES, **self.types}

    def condition(self) -> Column:
        """Return the full filter predicate. Requires the event fields as columns."""
        return _all_of(predicate for _, predicate in self._tests())

    def precondition(self, parsed_fields: Collection[str] = ()) -> Column:
        """Return a prefilter that needs no JSON parsing and never drops a matching entry.

        ``parsed_fields`` are already columns, so their predicates are applied in full.
        """
        predicates = [
            predicate
            for name, predicate in self._tests()
            if name in LOG_COLUMNS or name in parsed_fields
        ]
        if any(name not in parsed_fields for name in self.event_fields()):
            line, types = F.col("line"), self.field_types()
            text_filters = [*self.equals.items(), *self.contains.items()]
            contains_literals = _all_of(
                line.contains(text)
                for name, text in text_filters
                if types.get(name, "string") == "string"
            )
            # Keep lines with a backslash, since a substring check can miss JSON-escaped values.
            predicates += [looks_like_event(), contains_literals | line.contains("\\")]
        return _all_of(predicates)

    def _tests(self) -> list[tuple[str, Column]]:
        return [
            *[(name, F.col(name) == text) for name, text in self.equals.items()],
            *[
                (name, F.col(name).contains(text))
                for name, text in self.contains.items()
            ],
            *[
                (name, F.col(name).rlike(rf"\A(?:{pattern})\z"))
                for name, pattern in self.matches.items()
            ],
            *[(name, F.col(name) > bound) for name, bound in self.above.items()],
            *[(name, F.col(name) < bound) for name, bound in self.below.items()],
        ]


def select_entries(
    logs: DataFrame, selector: Selector, fields: Sequence[str] = ()
) -> DataFrame:
    """Return the entries matching ``selector``, with the event ``fields`` as columns."""
    return _prefilter_entries(logs, [selector], fields).filter(selector.condition())


def classify_entries(
    logs: DataFrame,
    selectors: Collection[tuple[str, Selector]],
    output_col: str,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Apply multiple named selectors in a single scan.

    Returns one row per entry and matching selector, with the selector's name in ``output_col``.
    """
    matched_names = F.array(
        *[F.when(selector.condition(), name) for name, selector in selectors]
    )
    candidates = _prefilter_entries(
        logs, [selector for _, selector in selectors], fields
    )
    return candidates.withColumn(output_col, F.explode(matched_names)).filter(
        F.col(output_col).isNotNull()
    )


def deduplicate_entries(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select distinct rows of ``entry_id``, ``ts`` and ``columns``.

    Partial aggregation removes most duplicates before the shuffle.
    """
    return entries.select("entry_id", "ts", *columns).distinct()


def extract_app_name(col_name: str) -> Column:
    """Extract the API name from a container or service name column, or null if none matches."""
    apps = (SPAM_SERVICE, SENTIMENT_SERVICE)
    return F.coalesce(*[F.when(F.col(col_name).contains(app), app) for app in apps])


def extract_call_status() -> Column:
    """Return ``ok`` (2xx only) or ``error`` for ``/predict`` lines, and null for other lines."""
    is_success = F.regexp_extract("line", STATUS_CLASS_PATTERN, 1) == "2"
    status = F.when(is_success, "ok").otherwise("error")
    return F.when(F.col("line").contains(PREDICT_ENDPOINT), status)


def _prefilter_entries(
    logs: DataFrame, selectors: list[Selector], fields: Sequence[str]
) -> DataFrame:
    required_fields = dict.fromkeys(
        [*fields, *[name for selector in selectors for name in selector.event_fields()]]
    )
    types = FIELD_TYPES | {
        name: json_type
        for selector in selectors
        for name, json_type in selector.types.items()
    }
    parsed_fields = [
        name for name in _get_stored_fields(logs, types) if name in required_fields
    ]
    prefilter = functools.reduce(
        operator.or_, [selector.precondition(parsed_fields) for selector in selectors]
    )
    candidates = logs.select(
        "*", *[f"{STORED_FIELDS}.{name}" for name in parsed_fields]
    ).filter(prefilter)
    return add_event_fields(
        candidates,
        [name for name in required_fields if name not in parsed_fields],
        types,
    )


def _get_stored_fields(logs: DataFrame, types: Mapping[str, str]) -> list[str]:
    """Return the pre-parsed fields whose stored type matches the requested type."""
    names = (
        logs.schema[STORED_FIELDS].dataType.names
        if STORED_FIELDS in logs.columns
        else []
    )
    return [
        name
        for name in names
        if types.get(name, "string") == FIELD_TYPES.get(name, "string")
    ]


def _all_of(predicates: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, predicates, F.lit(True))
