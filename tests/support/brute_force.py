"""Naive row-by-row reference implementations of the jobs, used as test oracles."""

import csv
import html
import json
import math
import re
import statistics
from collections import Counter, defaultdict, deque

import numpy as np

from tests.support.tables import read_deduplicated_feed, read_table_rows

csv.field_size_limit(2**30)


def clean(text, lowercase=True, strip_tags=True, decode=True, spacing=True):
    text = text.lower() if lowercase else text
    text = " ".join(re.split("<[^>]+>", text)) if strip_tags else text
    text = html.unescape(text) if decode else text
    return (
        " ".join(text.split()).replace(" ?", "?").replace(" !", "!")
        if spacing
        else text
    )


def terms(text):
    words = re.findall(r"\w{2,}", text)
    return words + [f"{first} {second}" for first, second in zip(words, words[1:])]


def read_valid_rows(data_dir, table, *splits):
    labels = (0, 1) if table == "reviews" else ("spam", "not_spam")
    rows = sorted(read_table_rows(data_dir, table), key=lambda row: row[0])
    splits = splits or ("train", "test")
    return [
        r
        for r in rows
        if r.split in splits and r.text is not None and r.label in labels
    ]


def fit_vocabulary(texts, max_terms=10_000):
    """Return (term, index, document frequency, corpus frequency, IDF) rows."""
    corpus_freq, doc_freq = Counter(), Counter()
    for doc_terms in map(terms, texts):
        corpus_freq.update(doc_terms)
        doc_freq.update(set(doc_terms))
    candidates = [term for term, n in doc_freq.items() if 2 <= n <= 0.95 * len(texts)]
    vocab = sorted(
        sorted(candidates, key=lambda term: (-corpus_freq[term], term))[:max_terms]
    )
    idf = {
        term: math.log((1 + len(texts)) / (1 + doc_freq[term])) + 1 for term in vocab
    }
    return [
        (t, index, doc_freq[t], corpus_freq[t], idf[t]) for index, t in enumerate(vocab)
    ]


def weights(text, idf):
    tfidf = {
        term: n * idf[term] for term, n in Counter(terms(text)).items() if term in idf
    }
    l2_norm = math.hypot(*tfidf.values()) or 1
    return {term: weight / l2_norm for term, weight in tfidf.items()}


class PackagedModel:
    def __init__(self, data_dir):
        rows = read_table_rows(data_dir, "model_terms")
        self.coefficients = {row.term: row.coefficient for row in rows}
        self.intercept = self.coefficients.pop("<intercept>", 0.0)
        self.idf = {row.term: row.idf for row in rows if row.term in self.coefficients}

    def answer(self, text):
        """Return the positive-class probability, predicted label and class name."""
        features = weights(clean(text), self.idf)
        score = self.intercept + sum(
            w * self.coefficients[term] for term, w in features.items()
        )
        probability = 1 / (1 + math.exp(-score))
        return (
            (probability, 1, "positive")
            if probability >= 0.5
            else (probability, 0, "negative")
        )


class LogisticProblem:
    """L2-regularised logistic regression on TF-IDF weights; the intercept is the last parameter."""

    def __init__(self, texts, labels):
        vocabulary = fit_vocabulary(texts)
        self.idf = {row[0]: row[4] for row in vocabulary}
        self.index = {
            **{row[0]: row[1] for row in vocabulary},
            "<intercept>": len(vocabulary),
        }
        self._entries = self._matrix(texts)
        self._labels = np.array(labels)

    def objective(self, parameters):
        margins = (2 * self._labels - 1) * self._scores(self._entries, parameters)
        return parameters[:-1] @ parameters[:-1] / 2 + np.logaddexp(0, -margins).sum()

    def probabilities(self, texts, parameters):
        return 1 / (1 + np.exp(-self._scores(self._matrix(texts), parameters)))

    def minimiser(self):
        """Run accelerated gradient descent to convergence and return the parameters."""
        rows, columns, values = self._entries
        curvature = len(self._labels) / 2 + 1
        momentum = 1 - 2 / (math.sqrt(curvature) + 1)
        current = lookahead = np.zeros(len(self.index))
        while True:
            errors = (
                1 / (1 + np.exp(-self._scores(self._entries, lookahead))) - self._labels
            )
            gradient = np.bincount(columns, values * errors[rows]) + np.append(
                lookahead[:-1], 0
            )
            if np.abs(gradient).max() < 1e-6:
                return lookahead
            current, previous = lookahead - gradient / curvature, current
            lookahead = current + momentum * (current - previous)

    def _matrix(self, texts):
        entries = [
            (row, self.index[term], weight)
            for row, text in enumerate(texts)
            for term, weight in {**weights(text, self.idf), "<intercept>": 1.0}.items()
        ]
        return [np.array(column) for column in zip(*entries)]

    @staticmethod
    def _scores(entries, parameters):
        rows, columns, values = entries
        return np.bincount(rows, values * parameters[columns])


def build_spam_vocabulary(data_dir):
    """Return a mapping from token to (ID, frequency)."""
    train = read_valid_rows(data_dir, "messages", "train")
    counts = Counter(token for row in train for token in clean(row.text).split())
    by_frequency = sorted(counts, key=lambda token: -counts[token])
    tokens = dict.fromkeys(["<PAD>", "<UNK>", *by_frequency])
    return {token: (token_id, counts[token]) for token_id, token in enumerate(tokens)}


def compute_classification_metrics(pairs):
    """Return TN, FP, FN, TP, accuracy, precision, recall and F1 for (actual, predicted) pairs."""
    counts = Counter(pairs)
    tn = counts[0, 0]
    fp = counts[0, 1]
    fn = counts[1, 0]
    tp = counts[1, 1]
    ratios = [
        (tp + tn, counts.total()),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    ]
    return (tn, fp, fn, tp, *[num / denom if denom else 0.0 for num, denom in ratios])


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def csv_record(line):
    try:
        return next(csv.reader([line], strict=True)) or [""]
    except csv.Error:
        return None


def extract_request_text(request):
    text = (parse_json_object(request.body) or {}).get("text")
    return text if request.endpoint == "/predict" and isinstance(text, str) else None


def read_service_requests(data_dir, service):
    return [
        row
        for row in read_deduplicated_feed(data_dir, "api_requests")
        if row.service == service
    ]


def read_valid_requests(data_dir, service):
    """Return (request, text) pairs for the service's valid prediction requests."""
    pairs = [
        (request, extract_request_text(request))
        for request in read_service_requests(data_dir, service)
    ]
    return [(request, text) for request, text in pairs if text is not None]


def replay_buffers(data_dir, size):
    """Return each sentiment replica's final (request, text) buffer and a snapshot per check."""
    buffers = defaultdict(lambda: deque(maxlen=size))
    snapshots = []
    for request in read_service_requests(data_dir, "sentiment-api"):
        buffer = buffers[request.replica_id]
        if (text := extract_request_text(request)) is not None:
            buffer.append((request, text))
        elif request.endpoint == "/monitoring/reset":
            buffer.clear()
        elif request.endpoint == "/monitoring/drift":
            snapshots.append((request, list(buffer)))
    return buffers, snapshots


def is_probability(value):
    return value is not None and 0 <= value <= 1


def is_prediction(record):
    is_valid = is_probability(record.probability) and record.label in (0, 1)
    return record.kind == "prediction" and is_valid


def replay_monitors(data_dir, size=1000):
    """Return each monitor's final window of records and a snapshot per check."""
    windows = defaultdict(lambda: deque(maxlen=size))
    snapshots = []
    for record in read_deduplicated_feed(data_dir, "monitor_feed"):
        window = windows[record.service, record.replica_id]
        if is_prediction(record):
            window.append(record)
        elif record.kind == "reset":
            window.clear()
        elif record.kind == "check":
            snapshots.append((record, list(window)))
    return windows, snapshots


def ks_test(reference, current):
    """Return the KS statistic and p-value, evaluating both empirical CDFs at every value."""
    points = np.concatenate([reference, current])
    reference_cdf, current_cdf = (
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (reference, current)
    )
    statistic = float(np.abs(reference_cdf - current_cdf).max())
    return statistic, kolmogorov_sf(
        statistic * math.sqrt(1 / (1 / len(reference) + 1 / len(current)))
    )


def kolmogorov_sf(x):
    if x == 0:
        return 1.0
    k = np.arange(1, 10 / x + 2)
    tail = math.fsum(2 * (-1) ** (k - 1) * np.exp(-2 * (k * x) ** 2))
    return tail if tail >= 1e-300 else 0.0


def chi2_sf(statistic, dof):
    """Evaluate the closed-form chi-squared survival function for integer degrees of freedom."""
    if dof == 0 or statistic == 0:
        return 1.0
    half = statistic / 2
    powers = np.arange(dof % 2 / 2, dof / 2)
    tail = sum(math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in powers)
    tail += math.erfc(math.sqrt(half)) if dof % 2 else 0
    return tail if tail >= 1e-300 else 0.0


def summarize_drift_tests(results):
    """Return the mean, minimum, median and standard deviation of p-values, and the mean score."""
    scores, p_values = zip(*results)
    aggregations = (statistics.fmean, min, statistics.median, np.std)
    return (*[float(agg(p_values)) for agg in aggregations], statistics.fmean(scores))


def compute_weights_by_term(texts, idf):
    """Return each term's rounded TF-IDF weight in every text, including zeros."""
    columns = {term: np.zeros(len(texts)) for term in idf}
    for row, text in enumerate(texts):
        for term, weight in weights(text, idf).items():
            columns[term][row] = round(weight, 9)
    return columns


class TextDriftOracle:
    def __init__(self, data_dir, review_ids=None):
        self.idf = PackagedModel(data_dir).idf
        train = read_valid_rows(data_dir, "reviews", "train")
        self.texts = [
            clean(r.text) for r in train if review_ids is None or r[0] in review_ids
        ]
        self._reference = compute_weights_by_term(self.texts, self.idf)

    def tests(self, texts):
        current = compute_weights_by_term(texts, self.idf)
        return {
            term: ks_test(self._reference[term], current[term]) for term in self.idf
        }

    def report(self, buffer):
        if len(buffer) < 50:
            return ("insufficient_data", len(buffer), *[None] * 5)
        summary = summarize_drift_tests(
            self.tests([text for _, text in buffer]).values()
        )
        has_drift = summary[1] < 0.05 / len(self.idf)
        return ("drift_detected" if has_drift else "no_drift", len(buffer), *summary)


class OutputDriftOracle:
    def __init__(self, data_dir):
        scores = read_table_rows(data_dir, "holdout_scores")
        reference = [
            r for r in scores if (r.task, r.model_name) == ("sentiment", "production")
        ]
        self._values = [
            row.probability for row in reference if is_probability(row.probability)
        ]

    def test(self, service, window):
        """Return the drift status, KS statistic and p-value."""
        if service != "sentiment-api" or not self._values:
            return "no_reference", None, None
        if len(window) < 50:
            return "insufficient_data", None, None
        statistic, p_value = ks_test(
            self._values, [record.probability for record in window]
        )
        return "drift_detected" if p_value < 0.05 else "no_drift", statistic, p_value

    def ratio_level(self, service, window):
        if len(window) < 50:
            return "insufficient_data"
        has_reference = service == "sentiment-api" and self._values
        expected = (
            statistics.fmean(p >= 0.5 for p in self._values) if has_reference else 0.5
        )
        shift = abs(statistics.fmean(record.label for record in window) - expected)
        return "critical" if shift >= 0.2 else "ok"
