"""Extract labels and probabilities from scoring service responses with varying schemas.

``response`` is the struct that ``json_object`` parses from a body. A null response yields nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmon.functions.expressions import let
from textmon.functions.json_values import (
    is_json_falsy,
    is_json_list,
    is_json_object,
    json_boolean,
    parse_json_array,
    json_integer,
    parse_json_map,
    json_number,
    json_string,
)
from textmon.functions.labels import DECISION_THRESHOLD, sentiment_name, serving_label

SPAM_FIELDS = ("label", "prediction", "class", "probability")
SENTIMENT_FIELDS = ("sentiment", "label", "probability", "proba", "score")

# Lowercase label aliases that services use for each class.
SPAM_WORDS = ("spam", "1", "true")
POSITIVE_WORDS = ("positive", "pos", "1", "true")
NEGATIVE_WORDS = ("negative", "neg", "0", "false")


def extract_spam_probability(response: Column) -> Column:
    return _probability(response["probability"], "spam")


def extract_spam_label(response: Column, probability: Column) -> Column:
    """Return the lowercase label, or infer ``spam`` or ``ham`` from the probability if missing."""
    raw_label = let(
        _first_truthy_field(response, "label", "prediction", "class"), _first_element
    )
    inferred = F.when(probability >= DECISION_THRESHOLD, "spam").when(
        probability < DECISION_THRESHOLD, "ham"
    )
    return F.coalesce(let(raw_label, _normalize_label_text), inferred)


def is_spam(label: Column, probability: Column) -> Column:
    """Classify by the probability, falling back to the label if the probability is null."""
    return F.coalesce(probability >= DECISION_THRESHOLD, label.isin(*SPAM_WORDS))


def extract_sentiment_probability(response: Column) -> Column:
    return _probability(
        _first_truthy_field(response, "probability", "proba", "score"), "positive"
    )


def sentiment(response: Column, probability: Column) -> Column:
    """Derive ``positive`` or ``negative`` from sentiment, label or probability, in that order."""
    polarities = [
        let(_first_element(response[name]), _parse_polarity)
        for name in ("sentiment", "label")
    ]
    return let(F.coalesce(*polarities, serving_label(probability)), sentiment_name)


def _first_truthy_field(response: Column, *names: str) -> Column:
    """Return the first truthy field, falling back to the last field even if it is falsy."""
    *preferred, fallback = [response[name] for name in names]
    candidates = [F.when(~is_json_falsy(value), value) for value in preferred]
    return F.coalesce(*candidates, fallback)


def _first_element(value: Column) -> Column:
    return F.when(is_json_list(value), F.get(parse_json_array(value), 0)).otherwise(
        value
    )


def _normalize_label_text(value: Column) -> Column:
    scalars = [
        accessor(value).cast("string")
        for accessor in (json_string, json_integer, json_boolean)
    ]
    return F.lower(F.coalesce(*scalars))


def _parse_polarity(value: Column) -> Column:
    def encode_label(label: Column) -> Column:
        return F.when(label.isin(*POSITIVE_WORDS), 1).when(
            label.isin(*NEGATIVE_WORDS), 0
        )

    return F.coalesce(
        serving_label(json_number(value)),
        let(_normalize_label_text(value), encode_label),
    )


def _probability(raw_value: Column, positive_class: str) -> Column:
    """Parse a number, first array element or per-class object. Values above 1 are percentages."""

    def get_class_score(scores: Column) -> Column:
        has_positive_class = F.map_contains_key(scores, positive_class)
        max_score = F.array_max(F.transform(F.map_values(scores), json_number))
        return F.when(
            has_positive_class, json_number(scores[positive_class])
        ).otherwise(max_score)

    def parse_score(value: Column) -> Column:
        scalar = let(_first_element(value), json_number)
        return F.when(
            is_json_object(value), let(parse_json_map(value), get_class_score)
        ).otherwise(scalar)

    return let(
        let(raw_value, parse_score),
        lambda score: F.when(score > 1, score / 100).otherwise(score),
    )
