"""Text cleaning and tokenization. All functions return null for null text."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmon.functions.character_references import decode_references
from textmon.functions.expressions import as_column, let

TAG_PATTERN = r"<[^>]+>"
# An unclosed "<" and the rest of its line are captured and restored to avoid rescanning them.
DRAFT_TAG_PATTERN = r"<[^>\n]*+>|(<[^>\n]*+)"
WORD_CHARACTERS = r"\p{L}\p{N}_"
MIN_WORD_LENGTH = 2
# Unicode whitespace and the four ASCII separators, excluding the plain space. Rejecting printable
# ASCII first short-circuits the remaining checks for most characters.
OTHER_WHITESPACE_PATTERN = r"[[^ -~]&&[\t-\r\x1c-\x1f\x85\p{Z}]]"


@dataclass(frozen=True)
class Cleaning:
    """Flags for the ``clean_text`` steps, listed in execution order."""

    lowercase: bool = True
    strip_tags: bool = True
    decode_references: bool = True
    collapse_whitespace: bool = True

    def for_words(self) -> "Cleaning":
        """Keep only the steps that affect ``tokenize_words``, for jobs that only need tokens."""
        return replace(self, collapse_whitespace=False)


def clean_text(text: Column | str, cleaning: Cleaning = Cleaning()) -> Column:
    """Lowercase, replace tags with spaces, decode character references and normalize whitespace.

    References are decoded once, after tags are stripped, so ``&lt;b&gt;`` becomes a literal
    ``<b>``. Whitespace is collapsed and trimmed, and a space before ``?`` or ``!`` is removed.
    """
    text = as_column(text).cast("string")
    if cleaning.lowercase:
        text = F.lower(text)
    if cleaning.strip_tags:
        text = let(text, _replace_tags_with_spaces)
    if cleaning.decode_references:
        text = decode_references(text)
    if cleaning.collapse_whitespace:
        text = _normalize_whitespace(text, no_space_before="?!")
    return text


def draft_clean_text(text: Column | str) -> Column:
    """Lightly clean text for exploration: lowercase, strip single-line tags, collapse whitespace."""
    return _normalize_whitespace(
        F.regexp_replace(F.lower(text), DRAFT_TAG_PATTERN, "$1")
    )


def _replace_tags_with_spaces(text: Column) -> Column:
    """Replace tags, skipping text after the last ">", where each "<" would scan to the end."""
    tail = F.substring_index(text, ">", -1)
    head = F.left(text, F.length(text) - F.length(tail))
    stripped = F.concat(F.regexp_replace(head, TAG_PATTERN, " "), tail)
    return F.when(text.contains(">"), stripped).otherwise(text)


def _normalize_whitespace(text: Column, no_space_before: str = "") -> Column:
    normalized = F.regexp_replace(text, OTHER_WHITESPACE_PATTERN, " ")
    return F.trim(F.regexp_replace(normalized, f" (?=[ {no_space_before}])", ""))


def tokenize_words(text: Column | str) -> Column:
    """Extract maximal sequences of two or more letters, numbers or underscores."""
    return F.regexp_extract_all(
        text, F.lit(f"[{WORD_CHARACTERS}]{{{MIN_WORD_LENGTH},}}"), 0
    )


def tokenize_on_whitespace(text: Column | str) -> Column:
    """Split on whitespace, keeping punctuation and dropping empty tokens."""
    return F.array_remove(
        F.split(F.regexp_replace(text, OTHER_WHITESPACE_PATTERN, " "), " "), ""
    )


def ngrams(tokens: Column, min_n: int, max_n: int) -> Column:
    """Return all n-grams of ``min_n`` to ``max_n`` tokens as space-separated strings."""

    def build_ngrams(items: Column, length: int) -> Column:
        if length == 1:
            return items
        count = F.greatest(F.size(items) - (length - 1), F.lit(0))
        joined = F.slice(items, 1, count)
        for offset in range(2, length + 1):
            shifted = F.slice(items, offset, count)
            joined = F.zip_with(
                joined, shifted, lambda a, b: F.concat(a, F.lit(" "), b)
            )
        return joined

    lengths = range(min_n, max_n + 1)
    return let(
        tokens,
        lambda items: F.concat(*[build_ngrams(items, length) for length in lengths]),
    )


def pad_or_truncate(ids: Column, length: int, pad_id: int) -> Column:
    """Truncate or right-pad an array of IDs to ``length``."""
    return F.slice(
        F.concat(ids, F.array_repeat(F.lit(pad_id).cast("long"), length)), 1, length
    )
