"""Normalize chat and instruction records from different JSON layouts into a list of turns.

A record's fingerprint is the hash of its nested field paths. A corpus has few distinct
fingerprints, so a layout is selected once per fingerprint and records are converted row by row.
Mappings are declarative: they specify the role and text paths and compile to column expressions.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.llm.expressions import coalesce_empty_array


@dataclass(frozen=True)
class TurnMapping:
    """Concatenate the texts at ``paths`` into one ``role`` turn, or no turn if all are null."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        texts = F.array_compact(
            F.array(*[_get_variant_string(record, path) for path in self.paths])
        )
        joined_text = F.array_join(F.array_remove(texts, ""), "\n\n")
        return coalesce_empty_array(
            F.when(
                F.size(texts) > 0, F.array(_make_turn(F.lit(self.role), joined_text))
            )
        )


@dataclass(frozen=True)
class MessageListMapping:
    """Map each element of the list at ``path`` to a turn, applying the aliases in ``roles``.

    If ``text`` points to a list of content parts, their texts are concatenated.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            raw_role = _get_variant_string(message, self.role)
            role_cases = [
                F.when(raw_role == alias, canonical)
                for alias, canonical in self.roles.items()
            ]
            parts = F.transform(
                _get_variant_array(message, self.text),
                lambda part: _get_variant_string(part, "text"),
            )
            text = F.coalesce(
                F.array_join(parts, ""),
                _get_variant_string(message, self.text),
                F.lit(""),
            )
            return _make_turn(F.coalesce(*role_cases, raw_role, F.lit("")), text)

        return coalesce_empty_array(
            F.transform(_get_variant_array(record, self.path), parse_message)
        )


@dataclass(frozen=True)
class ChatLayout:
    """The mapping ``steps`` that extract turns from records with all ``required`` field paths."""

    name: str
    required: tuple[str, ...]
    steps: tuple[TurnMapping | MessageListMapping, ...]


_SYSTEM_TURN = TurnMapping("system", ("system",))
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_TURN, MessageListMapping("messages", "role", "content")),
    ),
    ChatLayout(
        "conversations",
        ("conversations[].from",),
        (
            _SYSTEM_TURN,
            MessageListMapping("conversations", "from", "value", _ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "dialogue",
        ("dialogue.turns[].speaker",),
        (MessageListMapping("dialogue.turns", "speaker", "utterance"),),
    ),
    ChatLayout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM_TURN,
            TurnMapping("user", ("instruction", "input")),
            TurnMapping("assistant", ("output",)),
        ),
    ),
    ChatLayout(
        "prompt",
        ("prompt", "completion"),
        (
            _SYSTEM_TURN,
            TurnMapping("user", ("prompt",)),
            TurnMapping("assistant", ("completion",)),
        ),
    ),
    ChatLayout(
        "question",
        ("question", "answer"),
        (
            _SYSTEM_TURN,
            TurnMapping("user", ("context", "question")),
            TurnMapping("assistant", ("answer",)),
        ),
    ),
)


def parse_canonical_turns(
    records_df: DataFrame,
    column: str = "record",
    layouts: tuple[ChatLayout, ...] = LAYOUTS,
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (role and text) for the JSON in ``column``.

    The first layout that matches a fingerprint is used. Records that are null, are not strict JSON
    objects (NaN is not JSON) or match no layout are kept with null layout and turns. For duplicate
    keys, the last value is used. A null message role or text becomes an empty string. Duplicate
    records are preserved, and input columns with the same names as the new ones are overwritten.
    No shuffle is needed, so this also works on streaming DataFrames.
    """
    annotated_df = records_df.select(
        F.struct("*"), column, _infer_record_structure(column, layouts)
    )

    def extract_turns(record: Column) -> Column:
        layout_name = F.col("shape.layout")
        layout_cases = [
            F.when(
                layout_name == layout.name,
                F.concat(*[step.turns(record) for step in layout.steps]),
            )
            for layout in layouts
        ]
        return F.when(record.isNotNull(), F.coalesce(*layout_cases))

    record = F.try_parse_json(F.coalesce("shape.without_repeats", "json"))
    # Use a generator (explode) so Spark does not recompute the turns for every derived column.
    turns = F.explode(F.transform(F.array(record), extract_turns)).alias("turns")
    parsed_df = annotated_df.toDF("row", "json", "shape").select("row", "shape", turns)
    row = F.col("row").withField("fingerprint", F.col("shape.fingerprint"))
    row = row.withField(
        "layout", F.when(F.col("turns").isNotNull(), F.col("shape.layout"))
    )
    return parsed_df.select(row.withField("turns", F.col("turns")).alias("row")).select(
        "row.*"
    )


def group_turns_into_conversations(turns_df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into a ``turns`` array per ``conv_id``.

    Rows are sorted by turn (nulls last), then by role and text. A null role or text becomes an
    empty string, duplicate rows become duplicate turns, rows with a null id form one conversation,
    and other columns are ignored. Each conversation becomes one text, so it must fit in one task.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )
    turns = F.transform(
        sorted_rows, lambda turn: _make_turn(turn["role"], turn["text"])
    )
    return turns_df.groupBy("conv_id").agg(turns.alias("turns"))


def summarize_layouts(
    records_df: DataFrame,
    column: str = "record",
    layouts: tuple[ChatLayout, ...] = LAYOUTS,
) -> DataFrame:
    """Return ``paths``, ``n_records`` and ``layout`` (null if unmatched) per ``fingerprint``."""
    structures_df = records_df.select(
        _infer_record_structure(column, layouts).alias("shape")
    ).select("shape.*")
    counts_df = structures_df.groupBy("fingerprint", "paths", "layout").agg(
        F.count("*").alias("n_records")
    )
    return counts_df.select("fingerprint", "paths", "n_records", "layout")


def _infer_record_structure(column: str, layouts: tuple[ChatLayout, ...]) -> Column:
    """Return a record's sorted ``paths`` (e.g. ``messages[].role``), their hash and its ``layout``.

    These are independent of values, key order and list lengths. Records with duplicate keys also
    get a deduplicated copy in ``without_repeats``, because Spark's handling of duplicate keys
    depends on the session.
    """
    required_by_layout = {layout.name: set(layout.required) for layout in layouts}

    def infer_structures(records: pa.Array) -> pa.Array:
        layout_cache, structures = {}, []
        for paths, deduplicated_json in map(_inspect_record, records.to_pylist()):
            fingerprint = hashlib.sha256(json.dumps(paths).encode()).hexdigest()
            if fingerprint not in layout_cache:
                matches = (
                    name
                    for name, required in required_by_layout.items()
                    if required <= set(paths)
                )
                layout_cache[fingerprint] = next(matches, None)
            structures.append(
                (paths, fingerprint, layout_cache[fingerprint], deduplicated_json)
            )
        string_fields = dict.fromkeys(
            ("fingerprint", "layout", "without_repeats"), pa.string()
        )
        return pa.array(
            structures, pa.struct({"paths": pa.list_(pa.string()), **string_fields})
        )

    schema = (
        "paths array<string>, fingerprint string, layout string, without_repeats string"
    )
    return F.arrow_udf(infer_structures, schema)(column)


def _inspect_record(record: str | None) -> tuple[list[str], str | None]:
    n_duplicates = 0

    def deduplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
        nonlocal n_duplicates
        deduplicated = dict(pairs)
        n_duplicates += len(pairs) - len(deduplicated)
        return deduplicated

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        value = json.loads(
            record or "null",
            object_pairs_hook=deduplicate_keys,
            parse_constant=reject_constant,
        )
        return sorted(set(_iter_field_paths(value, ""))), (
            json.dumps(value) if n_duplicates else None
        )
    except (ValueError, RecursionError):
        return [], None


def _iter_field_paths(value: Any, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            name = name.encode(errors="replace").decode()
            yield (child_path := f"{path}.{name}" if path else name)
            yield from _iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _get_variant_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _get_variant_array(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")
