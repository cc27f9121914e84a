import html
import json
import math
import random
import re
import sys
import time

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force, odd_rows
from textmon.functions import clock, csv_values, json_values, statistics, text
from textmon.functions.character_references import decode_references
from textmon.functions.expressions import bucketize
from textmon.functions.labels import evaluation_label, serving_label
from textmon.operators.logs import add_event_fields


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def generate_random_texts(fragments, n=400):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(n)]


def test_cleaning_examples(spark):
    examples = {
        "\tA <em>Slow</em>\r\nSecond&emsp;Act ": "a slow second act",
        "Worth <a href='x'>the Ticket</a> ?! ": "worth the ticket?!",
        "3 < 4, and <> stays": "3 stays",
        "5 > 4 <> 3 < 9": "5 > 4 <> 3 < 9",
        "&lt;b&gt; &#65; &amp;amp;": "<b> A &amp;",
        f"&#{'0' * 5000}65; &#{'9' * 5000}; &#0;": "A \ufffd \ufffd",
        "<br>": "",
        None: None,
    }
    assert evaluate_expression(spark, text.clean_text("x"), examples) == list(
        examples.values()
    )


def test_cleaning_is_noop_with_all_steps_disabled(spark):
    noop_expr = text.clean_text("x", text.Cleaning(False, False, False, False))
    assert (
        evaluate_expression(spark, noop_expr, odd_rows.EDGE_CASE_TEXTS)
        == odd_rows.EDGE_CASE_TEXTS
    )


def test_cleaning_matches_brute_force_on_fuzzed_markup(spark):
    fragments = [
        *"<>&;# \n\t?!aΣİ x",
        "amp",
        "lt",
        "&#",
        "32",
        "&nbsp",
        "&amp;",
        "&quot;",
        "&gt;",
    ]
    texts = generate_random_texts(fragments, 3000)
    assert evaluate_expression(spark, text.clean_text("x"), texts) == list(
        map(brute_force.clean, texts)
    )


def test_decodes_all_named_character_references(spark):
    texts = [
        f"&{name} x&{name}y &{name[:-1]}&{name.upper()}" for name in html.entities.html5
    ]
    assert evaluate_expression(spark, decode_references(F.col("x")), texts) == list(
        map(html.unescape, texts)
    )


def test_decodes_numeric_character_references_at_range_boundaries(spark):
    boundaries = [
        0xD800,
        0xDFFF,
        0xFDD0,
        0xFDEF,
        0xFEFF,
        0x1F600,
        *range(0x10000, 0x130000, 0x10000),
    ]
    code_points = [
        *range(0x200),
        *(boundary + offset for boundary in boundaries for offset in range(-3, 3)),
        10**30,
    ]
    texts = [f"&#{n};&#{n}z&#x{n:x};&#X00{n:X}g" for n in code_points] + [
        "&#;&#x;&#xg&# &&&"
    ]
    assert evaluate_expression(spark, decode_references(F.col("x")), texts) == list(
        map(html.unescape, texts)
    )


def test_unclosed_tags_take_linear_time(spark):
    texts = ["<" * 1_000_000, "a>" + "<" * 1_000_000]
    for clean_expr in (text.clean_text("x"), text.draft_clean_text("x")):
        start_time = time.monotonic()
        assert evaluate_expression(spark, clean_expr, texts) == texts
        # Scanning to the end from every "<" would take hours.
        assert time.monotonic() - start_time < 30


def test_nested_duplicate_keys_do_not_affect_other_fields(spark):
    line = '{"event":"x","service":"s","status":{"a":1,"a":[{"b":2,"b":3}]}}'
    logs_df = spark.range(1).select(F.lit(line).alias("line"))
    assert add_event_fields(logs_df, ["event", "service", "status"]).first()[1:] == (
        "x",
        "s",
        None,
    )


def test_tokenizer_splits_exactly_on_unicode_whitespace(spark):
    code_points = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF]
    all_chars = "a".join(map(chr, code_points))
    assert evaluate_expression(
        spark, text.tokenize_on_whitespace("x"), [all_chars]
    ) == [all_chars.split()]


def test_terms_are_unigrams_and_bigrams(spark):
    texts = odd_rows.EDGE_CASE_TEXTS[1:]
    actual = evaluate_expression(
        spark, text.ngrams(text.tokenize_words("x"), 1, 2), texts
    )
    assert actual == list(map(brute_force.terms, texts))


def test_longer_ngrams(spark):
    actual = evaluate_expression(
        spark, text.ngrams(text.tokenize_on_whitespace("x"), 2, 3), ["a b c", "a", ""]
    )
    assert actual == [["a b", "b c", "a b c"], [], []]


def test_only_strictly_valid_json_objects_are_parsed(spark):
    fragments = [
        '{"text":',
        '"a"',
        '"',
        "}",
        "{",
        "[",
        "]",
        ",",
        "1",
        " ",
        "\t",
        '"b":',
        "null",
        "}]}",
    ]
    wrapped = [
        f'{{"text":"a",{content}}}'
        for content in generate_random_texts(fragments, 3000)
    ]
    bodies = [
        *odd_rows.INVALID_BODIES,
        *odd_rows.EDGE_CASE_BODIES,
        *generate_random_texts(fragments, 3000),
        *wrapped,
    ]
    parsed = evaluate_expression(
        spark, json_values.json_object("x", ["text", "b"]), bodies
    )
    accepted = [
        body for body, fields in zip(bodies, parsed, strict=True) if fields is not None
    ]
    assert accepted == [
        body for body in bodies if brute_force.parse_json_object(body) is not None
    ]


def test_pathological_json_does_not_fail_job(spark):
    values = [
        "[" * 50_000,
        "[" * 900 + "]" * 900,
        "9" * 5000,
        "1e99999999999",
        '"\\ud800"',
    ]

    def extract_values(fields):
        return F.struct(
            json_values.json_string(fields["a"]), json_values.json_number(fields["a"])
        )

    bodies = [f'{{"a": {value}}}' for value in values]
    assert len(
        evaluate_expression(
            spark, json_values.json_object("x", ["a"], extract_values), bodies
        )
    ) == len(values)


def test_json_values_are_not_coerced_between_types(spark):
    def extract_typed_values(fields):
        readers = ("json_string", "json_integer", "json_number", "json_boolean")
        return F.struct(
            *[getattr(json_values, reader)(fields["a"]) for reader in readers]
        )

    values = [
        '"1"',
        "1",
        "1.0",
        "1e0",
        "true",
        "null",
        "[1]",
        '"true"',
        str(2**63),
        "-1e999",
    ]
    bodies = [f'{{"a": {value}}}' for value in values]
    assert evaluate_expression(
        spark, json_values.json_object("x", ["a"], extract_typed_values), bodies
    ) == [
        ("1", None, None, None),
        (None, 1, 1.0, None),
        (None, None, 1.0, None),
        (None, None, 1.0, None),
        (None, None, None, True),
        (None, None, None, None),
        (None, None, None, None),
        ("true", None, None, None),
        (None, None, 2.0**63, None),
        (None, None, -math.inf, None),
    ]


def test_json_strings_round_trip(spark):
    texts = generate_random_texts([*'"\\ :,{}\né😀', "u0022", '" ', "\\\\"], 2000)
    bodies = [
        json.dumps({" a": 1, "a": value}, ensure_ascii=len(value) % 2)
        for value in texts
    ]
    parse_expr = json_values.json_object(
        "x", ["a"], lambda fields: json_values.json_string(fields["a"])
    )
    assert evaluate_expression(spark, parse_expr, bodies) == texts


def test_duplicate_json_keys_keep_last_value_without_changing_spark_conf(spark):
    def extract_numeric_map(fields):
        values = json_values.parse_json_map(fields["a"])
        return F.transform_values(
            values, lambda _, value: json_values.json_number(value)
        )

    original_conf = spark.conf.getAll
    body = '{"a": 0, "a": {"b": 9, "c": 2, "b": 1, "d": 3, "d": null}}'
    parsed = evaluate_expression(
        spark, json_values.json_object("x", ["a"], extract_numeric_map), [body]
    )
    assert parsed == [{"b": 1, "c": 2, "d": None}]
    assert spark.conf.getAll == original_conf and not any(
        "variant" in name for name in original_conf
    )


def test_csv_fields(spark):
    bare_quote = re.compile(r'(^|,)[^",]+"')
    lines = [
        line
        for line in generate_random_texts('a ,,""\\', 2000)
        if not bare_quote.search(line)
    ]
    lines.append('"' + 'long "" field,' * 20_000 + '",x')
    actual = evaluate_expression(spark, csv_values.parse_csv_fields(F.col("x")), lines)
    assert actual == list(map(brute_force.csv_record, lines))


def test_ks_p_value_is_accurate_across_full_range(spark):
    distances = [
        0.0,
        1e-5,
        0.001,
        0.003,
        0.005,
        0.00999,
        0.01,
        0.0136,
        0.05,
        0.185,
        0.187,
        1.0,
    ]
    p_value = statistics.ks_p_value("x", F.lit(20_000), F.lit(20_000))
    expected = [brute_force.kolmogorov_sf(100 * distance) for distance in distances]
    actual = evaluate_expression(spark, p_value, distances, "double")
    assert actual == pytest.approx(expected, rel=1e-11, abs=0)


@pytest.mark.parametrize("dof", [0, 1, 2, 7, 5000])
def test_chi2_p_value(spark, dof):
    values = [0.0, 1e-9, 0.5, 3.84, 100.0, 1300.0, 5000.0, 1e6]
    expected = [brute_force.chi2_sf(value, dof) for value in values]
    actual = evaluate_expression(
        spark, statistics.chi2_p_value("x", F.lit(dof)), values, "double"
    )
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)


def test_serving_and_evaluation_labels_differ_only_at_threshold(spark):
    labels = F.array(serving_label("x"), evaluation_label("x"))
    assert evaluate_expression(spark, labels, [0.4, 0.5, 0.6], "double") == [
        [0, 0],
        [1, 0],
        [1, 1],
    ]


def test_bucketize_uses_inclusive_lower_bounds(spark):
    colour = bucketize(F.col("x"), "green", {1: "yellow", 10: "red"})
    assert evaluate_expression(spark, colour, [0, 1, 9, 10], "int") == [
        "green",
        "yellow",
        "yellow",
        "red",
    ]


def test_parses_timestamps_with_utc_offset(spark):
    examples = {
        "2025-03-09T02:30:59.9+01:00": "2025-03-09 01:30:59 UTC",
        "2025-03-09T02:30Z": "2025-03-09 02:30:00 UTC",
        "20250309T023000-0130": "2025-03-09 04:00:00 UTC",
        "2025-03-09T02:30:00+02": "2025-03-09 00:30:00 UTC",
        "2025-03-09T02:30:00": None,
        "2025-03-09": None,
        "2025-13-09T02:30:00Z": None,
        "2025-03-09T02:30:00+99:00": None,
    }
    formatted_time = clock.format_utc_time(clock.parse_offset_time(F.col("x")))
    assert evaluate_expression(spark, formatted_time, examples) == list(
        examples.values()
    )
