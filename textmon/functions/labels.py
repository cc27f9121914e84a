"""Derive class labels from raw label strings and probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmon.functions.expressions import as_column, map_lookup

DECISION_THRESHOLD = 0.5

# Map each corpus's label values to class indices.
SENTIMENT_CLASSES = {0: 0, 1: 1}
SPAM_CLASSES = {"not_spam": 0, "spam": 1}

SENTIMENT_NAMES = {0: "negative", 1: "positive"}

# Lowercase label aliases used by external spam datasets.
SPAM_LABEL_WORDS = {
    "1": "spam",
    "spam": "spam",
    "0": "not_spam",
    "ham": "not_spam",
    "not_spam": "not_spam",
    "legitimate": "not_spam",
}


def serving_label(
    probability: Column | str, threshold: Column | float = DECISION_THRESHOLD
) -> Column:
    """Return the predicted class for serving: 1 if at or above the threshold."""
    return (as_column(probability) >= threshold).cast("int")


def evaluation_label(
    probability: Column | str, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return the predicted class for evaluation: 1 only if strictly above the threshold."""
    return (as_column(probability) > threshold).cast("int")


def sentiment_name(label: Column | str) -> Column:
    return map_lookup(label, SENTIMENT_NAMES)


def normalize_spam_label(raw_label: Column | str) -> Column:
    """Map a label to ``spam`` or ``not_spam``, ignoring case. Unknown labels become null."""
    return map_lookup(F.lower(raw_label), SPAM_LABEL_WORDS)
