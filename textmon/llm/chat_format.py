"""Render conversations with a reversible chat template and compute their loss masks."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    parse_canonical_turns,
    group_turns_into_conversations,
)
from textmon.llm.words import sizes_to_offsets


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Roles and texts are escaped to prevent injection of markers or other templates' ``reserved``
    strings: a backslash is inserted after the first character of each, and backslashes are doubled.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        markers = self.controls[:3]
        suffixes = {marker[i:] for marker in markers for i in range(1, len(marker))}
        has_overlap = any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        )
        if (
            has_overlap
            or sum(marker in other for marker in markers for other in markers) > 3
        ):
            raise ValueError("the markers must not overlap or contain one another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def escaped_turns(self, turns: Column | str) -> Column:
        """Escape each turn into a struct of ``head`` (role header), ``text`` and a ``trained`` flag."""

        def escape_turn(turn: Column) -> Column:
            role, text = (
                F.coalesce(turn[name], F.lit("")) for name in ("role", "text")
            )
            header = F.concat(
                F.lit(self.start), self.escape(role), F.lit(self.separator)
            )
            is_trained = role.isin(*self.trained_roles).alias("trained")
            return F.struct(
                header.alias("head"), self.escape(text).alias("text"), is_trained
            )

        return F.transform(turns, escape_turn)

    def render(self, escaped_turns: Column | str) -> tuple[Column, Column]:
        """Return the formatted text and the loss spans for turns in ``trained_roles``."""

        def get_loss_span(turn: Column, turn_end: Column) -> Column:
            text_end = turn_end - len(self.end)
            span = F.struct(
                (text_end - F.length(turn["text"])).alias("start"),
                text_end.alias("end"),
            )
            return F.when(turn["trained"], span)

        end_marker = F.lit(self.end)
        rendered = F.transform(
            escaped_turns, lambda turn: F.concat(turn["head"], turn["text"], end_marker)
        )
        turn_ends = F.arrow_udf(_cumulative_sums, "array<int>")(
            F.transform(rendered, lambda x: F.length(x))
        )
        return F.array_join(rendered, ""), F.array_compact(
            F.zip_with(escaped_turns, turn_ends, get_loss_span)
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(rendered: Column) -> Column:
            role = F.substring_index(
                F.substring_index(rendered, self.separator, 1), self.start, -1
            )
            text = F.substring_index(rendered, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def masked_texts(self, formatted: Column | str, spans: Column | str) -> Column:
        """Extract and unescape the text covered by each loss span."""
        extract_spans_udf = F.arrow_udf(_extract_spans, "array<string>")
        return F.transform(
            extract_spans_udf(formatted, spans), lambda text: self.unescape(text)
        )

    def digests(
        self, formatted: str = "formatted", spans: str = "loss_spans"
    ) -> list[Column]:
        """Compute sizes and SHA-256 digests for round-trip validation against the source.

        ``turns_sha256`` covers each role and text, each followed by a newline. ``loss_sha256``
        covers all text within the loss spans.
        """
        turns = self.parse(formatted)
        loss_text = F.array_join(self.masked_texts(formatted, spans), "")
        lines = F.transform(
            turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        )
        return [
            F.array_size(turns).cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length(loss_text).cast("bigint").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            F.length(formatted).cast("bigint").alias("formatted_chars"),
        ]


def format_chats(
    records: DataFrame,
    column: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: tuple[ChatLayout, ...] = LAYOUTS,
) -> DataFrame:
    """Apply the chat template to JSON records in ``column`` that match any of ``layouts``.

    Adds the ``parse_canonical_turns`` columns, ``formatted`` and ``loss_spans`` (code point offsets,
    end exclusive), with one span per trained turn, including empty turns. The last two columns are
    null if the record is null, malformed or in an unknown layout. All rows are kept, including
    duplicates. Texts may be empty or of any length. Input columns with the same name as an output
    column are overwritten.
    """
    return _apply_chat_template(
        parse_canonical_turns(records, column, layouts), template
    )


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply ``group_turns_into_conversations`` to turn rows; add ``formatted`` and ``loss_spans``."""
    return _apply_chat_template(group_turns_into_conversations(turns), template)


def _apply_chat_template(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    # Use a generator expression so escaping is not re-evaluated for every derived column.
    escaped_turns = F.explode(F.array(template.escaped_turns("turns")))
    text, spans = template.render("formatted")
    escaped_df = conversations.withColumn("formatted", escaped_turns)
    return escaped_df.withColumns({"formatted": text, "loss_spans": spans})


def _cumulative_sums(lists: pa.Array) -> pa.Array:
    """Compute cumulative sums per list. Column expressions would be quadratic in list length."""
    totals = sizes_to_offsets(lists.flatten().to_numpy())
    offsets = _list_offsets(lists)
    sums = totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))
    return pa.ListArray.from_arrays(
        offsets, sums.astype(np.int32), mask=lists.is_null()
    )


def _extract_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Extract substrings for each text's ascending spans in a single pass over the batch's bytes.

    Spark's ``substring`` would count code points from the start of the text for every span.
    """
    filled_texts = texts.fill_null("")
    list_offsets = _list_offsets(spans)
    flat_spans = spans.flatten()
    data = pc.binary_join(
        pa.ListArray.from_arrays([0, len(filled_texts)], filled_texts), ""
    )[0].as_buffer()
    text_starts = np.repeat(
        sizes_to_offsets(pc.utf8_length(filled_texts).to_numpy())[:-1],
        np.diff(list_offsets),
    )
    span_bounds = [
        flat_spans.field(name).to_numpy() + text_starts for name in ("start", "end")
    ]
    offsets = np.r_[0, np.column_stack(span_bounds).ravel()]
    continuation_indices = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
    offsets += np.searchsorted(
        continuation_indices - np.arange(len(continuation_indices)),
        offsets,
        side="right",
    )
    segments = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), data
    )
    span_texts = segments.take(np.arange(1, len(segments), 2))
    return pa.ListArray.from_arrays(list_offsets, span_texts, mask=texts.is_null())


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()).astype(
        np.int32
    )
