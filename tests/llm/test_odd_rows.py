"""Tests for behavior shared by all document operators on edge-case rows and tables."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, generate_text
from tests.support.tables import collect_rows
from textmon.llm.decontamination import find_contamination
from textmon.llm.jaccard_join import similarity_classes
from textmon.llm.language_id import fit_language_model
from textmon.llm.licenses import scan_licenses
from textmon.llm.line_dedup import deduplicate_lines
from textmon.llm.pii import find_personal_data
from textmon.llm.quality import apply_quality_rules
from textmon.llm.substring_dedup import deduplicate_substrings

PLAIN = generate_text(1, 80)
LONG = "\n".join(generate_text(seed, 400) for seed in range(100, 250))
EDGE_CASE_ROWS = [
    (None, PLAIN, None, None),
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \n\t!?\n", None, ""),
    (4, LONG, "en", "a"),
    (5, "x" * 300_000, "en", "a"),
    (6, "1 " * 20_000, "en", "a"),
    *[(7, generate_text(7, 80), "en", "b")] * 3,
    (8, generate_text(8, 80), "en", "b"),
    (8, generate_text(9, 80), "en", "b"),
    (9, PLAIN, "en", "b"),
]
# Column names that the operators also use internally, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "key",
    "found",
    "doc",
    "id",
    "count",
    "lines",
    "place",
    "spans",
    "size",
    "a.b",
)

# Each case is (operator, output column, expected values by doc_id).
OPERATOR_CASES = {
    "lines": (
        deduplicate_lines,
        "n_removed_lines",
        {None: 0, 1: 0, 3: 0, 4: 0, 7: 0, 9: 1},
    ),
    "licenses": (
        scan_licenses,
        "n_words",
        {None: 80, 1: 0, 2: 0, 3: 0, 4: 60_000, 5: 1},
    ),
    "quality": (
        apply_quality_rules,
        "kept",
        {None: True, 1: False, 2: False, 6: False, 7: True},
    ),
    "join": (
        similarity_classes,
        "n_links",
        {None: 1, 1: 0, 2: 0, 3: 0, 4: 0, 7: 2, 8: 0, 9: 1},
    ),
    "substrings": (
        deduplicate_substrings,
        "has_repeats",
        {None: False, 1: False, 2: False, 4: False, 6: True, 7: False, 9: True},
    ),
    "decontamination": (
        lambda docs_df: find_contamination(
            docs_df, create_documents_df(docs_df.sparkSession, [PLAIN], "item_id")
        ),
        "n_hit",
        {None: 80, 1: 0, 2: 0, 4: 0, 9: 80},
    ),
    "language": (
        lambda docs_df: fit_language_model(docs_df).predict(docs_df),
        "lang_pred",
        {None: "en", 1: "und", 2: "und", 3: "und", 4: "en", 6: "und"},
    ),
    "pii": (
        find_personal_data,
        "redacted_text",
        {None: PLAIN, 1: None, 2: "", 4: LONG},
    ),
}


def table(spark, rows):
    column_types = {
        "doc_id": pa.int32(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(arrow_table).withColumns(
        {name: F.lit(name) for name in PASSTHROUGH_COLUMNS}
    )


@pytest.fixture(params=OPERATOR_CASES)
def case(request):
    operator, column, expected = OPERATOR_CASES[request.param]
    extra_args = (
        [request.getfixturevalue("span_classifier")] if request.param == "pii" else []
    )
    return lambda docs_df: operator(docs_df, *extra_args), column, expected


def test_empty_input_returns_empty_output(spark, case):
    operator, column, _ = case
    result_df = operator(table(spark, []))
    assert column in result_df.columns and collect_rows(result_df) == []


def test_null_id_documents_stay_distinct_on_32_bit_hash_collision(spark):
    texts_df = spark.range(400_000).select(
        F.format_string("word%d word", "id").alias("text")
    )
    texts_by_hash_df = texts_df.groupBy(F.hash("text")).agg(
        F.collect_list("text").alias("texts")
    )
    colliding_texts = texts_by_hash_df.filter("size(texts) > 1").first().texts
    result_df = apply_quality_rules(
        table(spark, [(None, text, None, None) for text in colliding_texts])
    )
    assert sorted(row.text for row in collect_rows(result_df)) == sorted(
        colliding_texts
    )
