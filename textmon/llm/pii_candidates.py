"""Candidate PII span extraction, with format and context features for classification."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmon.functions.expressions import let
from textmon.llm.expressions import extract_matches

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for candidate spans. Matches that pass the ``proof`` validator are always kept."""

    kind: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = "^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?$"
    return F.forall(F.split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(extract_matches(F.reverse(value), "[0-9]"), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), passes_luhn
    ).otherwise(False)


_OBFUSCATED_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot )"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]++(?:{_OBFUSCATED_AT_PATTERN}[\w-]++(?:{_OBFUSCATED_DOT_PATTERN}[\w-]++)++"
        r"|(?: ?[\[(]at[\])] ?| @ )[\w-]++(?:\.[\w-]++)++)",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?!\w)"
    ),
    CandidateGenerator("card", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"),
    CandidateGenerator(
        "phone", r"(?<![0-9])(?:\([0-9]{2,5}\) ?)?[0-9]{2,11}(?:[ ./-][0-9]{2,8}){0,4}"
    ),
    CandidateGenerator(
        "national_id", r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+"),
)

# Keywords that typically precede PII, and keywords that precede non-PII numbers.
PII_CONTEXT_KEYWORDS = (
    *(
        "phone",
        "tel",
        "mobile",
        "call",
        "fax",
        "contact",
        "email",
        "mail",
        "ip",
        "host",
        "card",
    ),
    *("visa", "ssn", "iban", "account", "token", "key", "secret", "password", "bearer"),
)
NON_PII_CONTEXT_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "sku",
        "ref",
        "version",
        "build",
    ),
    *("section", "commit", "sha", "checksum", "total", "page", "timestamp"),
)

# Text that does not match this pattern cannot match any generator.
_PREFILTER_PATTERN = r"[0-9@]|:\p{XDigit}|(?i:[\[(](?:at|dot)[\])]| dot )"
_CONTEXT_CHARS = 32


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return the matches of all generators in (``key``, ``text``) rows. Matches may overlap.

    Each has a ``generator`` index, ``kind``, ``value``, ``start`` and ``end`` in code points, the
    context ``before`` and ``after`` it, and ``proven`` (whether it passed format validation). Spark
    does not expose match offsets, so they are derived from a running sum of match and gap lengths.
    """

    def extract_candidates(generator_id: int, generator: CandidateGenerator) -> Column:
        def build_spans(gaps: Column) -> Column:
            return F.transform(
                extract_matches("text", generator.pattern),
                lambda value, i: F.struct(
                    F.lit(generator_id).alias("generator"),
                    F.lit(generator.kind).alias("kind"),
                    i.alias("number"),
                    value.alias("value"),
                    (F.length(gaps[i]) + F.length(value)).alias("advance"),
                    F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                    (generator.proof(value) if generator.proof else F.lit(False)).alias(
                        "proven"
                    ),
                ),
            )

        return let(F.split("text", generator.pattern), build_spans)

    candidates = F.concat(
        *[extract_candidates(*pair) for pair in enumerate(CANDIDATE_GENERATORS)]
    )
    matches = texts.filter(F.col("text").rlike(_PREFILTER_PATTERN)).select(
        "key", F.inline(candidates)
    )
    end = F.sum("advance").over(
        Window.partitionBy("key", "generator").orderBy("number")
    )
    spans = matches.distinct().withColumn("end", end.cast("int"))
    return spans.withColumn("start", F.col("end") - F.length("value")).drop(
        "advance", "number"
    )


def build_span_features() -> dict[str, Column]:
    """Build numeric format and context features for the output of ``find_candidate_spans``."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def is_preceded_by(words: tuple[str, ...]) -> Column:
        return before.rlike(
            rf"(?i)(?<![a-z])(?:{'|'.join(words)})(?:\W+(?:no|number|id|is))?\W*\z"
        )

    features = {
        f"from_{i}": F.col("generator") == i for i in range(len(CANDIDATE_GENERATORS))
    }
    features |= {
        "is_proven": F.col("proven"),
        "n_chars": F.length(value),
        "n_digits": count_matches("[0-9]"),
        "n_letters": count_matches("[A-Za-z]"),
        "n_groups": count_matches("[A-Za-z0-9]+"),
        "n_dots": count_matches(r"\."),
        "n_switches": count_matches("[0-9][A-Za-z]|[A-Za-z][0-9]"),
        "first_group": F.length(F.regexp_extract(value, "[A-Za-z0-9]+", 0)),
        "passes_luhn": _is_card_number(value),
        "like_a_date": value.rlike(
            r"^((19|20)\d\d[./-]\d\d|\d\d?[./-]\d\d?[./-](19|20)\d\d)"
        ),
        "glued_left": before.rlike(r"(?:[\w+]|[0-9][ .,:/)-]{1,2})\z"),
        "glued_right": after.rlike(r"^(?:\w|[ .,:/(-]{1,2}[0-9])"),
        "personal_cue": is_preceded_by(PII_CONTEXT_KEYWORDS),
        "impersonal_cue": is_preceded_by(NON_PII_CONTEXT_KEYWORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
