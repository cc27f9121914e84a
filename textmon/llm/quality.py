"""Rule-based document quality filtering and host-level blocking.

A host is blocked if most of its documents fail the rules. Its failure rates are first shrunk
towards the global rates with an empirical Bayes beta prior, so that a host is not blocked on the
basis of a small sample. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.functions.expressions import let
from textmon.llm.documents import join_results, document_key
from textmon.llm.expressions import extract_matches
from textmon.llm.scratch import Scratch
from textmon.operators.lookups import skew_safe_join
from textmon.sources.workspace import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
ANY_RULE = "any"
QUALITY_METRICS = (
    *("n_words", "word_chars", "n_symbols", "n_shouted_words"),
    *("n_lines", "n_dup_lines", "n_repeat_words"),
)

_UPPERCASE_WORD_PATTERN = r"(?<![^\x20\x09-\x0D])\p{Lu}{2}"
_URL_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. Document-level ratios are given as percentages.

    ``min_prior_documents`` is the minimum weight of the prior, in documents.
    """

    min_words: int = 50
    max_repeated_words: int = 50
    max_symbols: int = 10
    max_duplicate_lines: int = 50
    max_shouted_words: int = 60
    max_host_failure_rate: float = 0.5
    min_prior_documents: float = 5.0

    def broken(self) -> dict[str, Column]:
        """Map each rule name to its failure predicate over the quality metric columns."""

        def exceeds(numerator: str, percent: int, denominator: str) -> Column:
            return 100 * F.col(numerator) > percent * F.col(denominator)

        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": exceeds("n_repeat_words", self.max_repeated_words, "n_words"),
            "symbols": exceeds("n_symbols", self.max_symbols, "word_chars"),
            "duplicate_lines": exceeds(
                "n_dup_lines", self.max_duplicate_lines, "n_lines"
            ),
            "shouting": exceeds("n_shouted_words", self.max_shouted_words, "n_words"),
        }


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """Evaluate the rules for each document and host. ``origin`` names a URL or hostname column.

    Adds the ``QUALITY_METRICS``, ``failed_rules``, ``host``, ``host_failure_rate`` (smoothed),
    ``host_blocked`` and ``kept``, which is true if no rule fails and the host is not blocked. Null
    or empty text gets metrics of 0 and fails ``too_short``. A null or blank origin gives a null
    host and rate, so only document-level rules apply. Duplicate rows count once per host.
    """
    with Scratch(docs.sparkSession, "quality") as scratch:
        metrics = F.inline(F.array(compute_quality_metrics(F.col("text"))))
        doc_metrics = docs.select(
            document_key().alias("key"), extract_host(origin).alias("host"), metrics
        )
        failed = F.array_compact(
            F.array(*[F.when(c, name) for name, c in rules.broken().items()])
        )
        evaluated = scratch.table(
            doc_metrics.distinct().withColumn("failed_rules", failed)
        )
        host_rates = scratch.table(compute_host_failure_rates(evaluated, rules))
        host_rates = host_rates.select("host", F.col("rates")[ANY_RULE].alias("rate"))
        with_rates = skew_safe_join(
            evaluated, host_rates, ["host"], spread_by=["key"], how="left"
        )
        # The same document may have come from several hosts.
        rates = F.collect_list(
            F.when(F.col("host").isNotNull(), F.struct("host", "rate"))
        )
        by_document = with_rates.groupBy("key", *QUALITY_METRICS, "failed_rules")
        results = checkpoint(by_document.agg(F.map_from_entries(rates).alias("rates")))

    host = extract_host(f"doc.{origin}")
    rate = F.try_element_at("found.rates", host)
    is_blocked = F.coalesce(rate > rules.max_host_failure_rate, F.lit(False))
    columns = {
        name: F.col(f"found.{name}") for name in (*QUALITY_METRICS, "failed_rules")
    }
    columns |= {"host": host, "host_failure_rate": rate, "host_blocked": is_blocked}
    return join_results(
        docs,
        results,
        {**columns, "kept": (F.size("found.failed_rules") == 0) & ~is_blocked},
    )


def compute_host_failure_rates(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``n_documents`` and smoothed ``rates`` for each ``host`` from ``failed_rules``."""
    failures = {name: F.array_contains("failed_rules", name) for name in rules.broken()}
    failures[ANY_RULE] = F.size("failed_rules") > 0
    counts = [F.count_if(condition).alias(name) for name, condition in failures.items()]
    hosts = (
        docs.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("n"), *counts)
    )

    n = F.col("n").cast("double")
    moments = [
        F.struct(
            F.count(n), F.sum(n), F.sum(n * n), F.sum(name), F.sum(F.col(name) ** 2 / n)
        )
        for name in failures
    ]
    rates = []
    for name, sums in zip(failures, hosts.agg(*moments).first()):
        prior_mean, prior_weight = estimate_beta_prior(*sums)
        prior_weight = max(prior_weight, rules.min_prior_documents)
        rates += [
            F.lit(name),
            (F.col(name) + prior_mean * prior_weight) / (n + prior_weight),
        ]
    return hosts.select(
        "host", F.col("n").alias("n_documents"), F.create_map(rates).alias("rates")
    )


def estimate_beta_prior(
    n_hosts: int,
    n_docs: float,
    sum_sq_doc_counts: float,
    n_failures: int,
    sum_sq_rates: float,
) -> tuple[float, float]:
    """Estimate the failure rate prior's mean and weight (alpha + beta) by the method of moments.

    The arguments are sums over hosts; ``sum_sq_rates`` is weighted by document count. The expected
    sampling variance is subtracted first (Kleinman, 1973). If there is no overdispersion, the
    hosts are treated as homogeneous and the prior weight is the total document count.
    """
    if not n_hosts:
        return 0.0, 0.0
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    scale = n_docs - sum_sq_doc_counts / n_docs - (n_hosts - 1)
    excess_sum_sq = sum_sq_rates - n_docs * mean**2 - (n_hosts - 1) * variance
    if min(excess_sum_sq, scale, variance) <= 0:
        return mean, n_docs
    return mean, min(variance * scale / excess_sum_sq - 1, n_docs)


def extract_host(origin: str) -> Column:
    """Extract the lowercase host from a URL or bare hostname, stripping any leading ``www.``."""
    host = F.regexp_extract(F.lower(F.trim(origin)), _URL_HOST_PATTERN, 1)
    return F.when(host != "", host)


def compute_quality_metrics(text: Column) -> Column:
    """Return the ``QUALITY_METRICS`` of ``text`` as a struct. Blank lines are not counted."""
    text = F.coalesce(text, F.lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_shouted_words": F.regexp_count(text, F.lit(_UPPERCASE_WORD_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
        }
        return F.struct(
            *[counts[name].cast("bigint").alias(name) for name in QUALITY_METRICS]
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = F.struct(
        extract_matches(text, WORD_PATTERN).alias("words"), lines.alias("lines")
    )
    return let(parts, lambda bound: build_metrics(bound["words"], bound["lines"]))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated n-grams. Sort by hash to find candidates, then by text to verify."""

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def pack_hash(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32) + start

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    candidates = _filter_to_duplicates(
        F.transform(start_words, pack_hash), lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_to_duplicates(
        F.transform(candidates, resolve_ngram), lambda x: x["window"]
    )
    positions = F.transform(
        repeated["start"], lambda i: F.sequence(i, i + (REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate ``key``. Sorting the items must order them by that key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
