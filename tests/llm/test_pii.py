"""Tests for PII detection. All addresses, numbers and secrets in this file are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
)
from tests.support.tables import collect_rows, read_table_rows
from textmon.llm import queries
from textmon.llm.pii import find_personal_data, fit_span_classifier
from textmon.llm.pii_examples import generate_synthetic_examples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def luhn(value):
    terms = [
        sum(divmod(d * (1 + pos % 2), 10))
        for pos, d in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(terms) <= 19 and sum(terms) % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_to_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_job_matches_brute_force_and_ignores_plain_prose(spark, sample_dir):
    rows = collect_sorted_by_doc_id(queries.personal_data(spark, sample_dir))
    for row, document in zip(
        rows, sorted(read_table_rows(sample_dir, "documents")), strict=True
    ):
        spans = find_validated_spans(document.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_FORMATS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search(r"@|[0-9][0-9a-fA-F.]{3}", document.text)


def test_detects_validated_spans_in_random_and_long_texts(spark, span_classifier):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "0",
        "7",
        "255",
        "256",
        "0012.",
    ]
    fragments += ["1.2.", "x@y.z", "4111 1111 1111 1111", "+12 345 678 903"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        "9" * 3000 + " a@" + "b." * 20_000 + "c",
        "1-" * 20_000,
        "a@b.cd 😀 " * 3000,
    ]
    for row in collect_sorted_by_doc_id(
        find_personal_data(create_documents_df(spark, texts), span_classifier)
    ):
        assert spans_to_tuples(
            span for span in row.pii_spans if span["proven"]
        ) == find_validated_spans(row.text)
        redacted_positions = {
            pos for span in row.pii_spans for pos in range(span["start"], span["end"])
        }
        remaining_text = "".join(
            char for pos, char in enumerate(row.text) if pos not in redacted_positions
        )
        assert re.sub("<[A-Z_]+>", "", row.redacted_text) == remaining_text


def test_classifies_unvalidated_spans_by_format_and_context(
    spark, span_classifier, written_plans
):
    digest = "9f2b7c1e4a6d8035b1c9e7f3a2d4c6e8f0a1b3c5"
    redactions = {
        "Ring 415-555-0134 after noon": "Ring <PHONE> after noon",
        "write to kim [at] example [dot] org soon": "write to <EMAIL> soon",
        "pay with 4111 1111 1111 1112 today": "pay with <CARD> today",
        f'token = "{digest}"': 'token = "<SECRET>"',
        "SSN 123-45-6789, +1 (202) 555-0117": "SSN <NATIONAL_ID>, <PHONE>",
    }
    non_pii_texts = [
        "SKU 415-555-0134 is sold out",
        "your order 4111 1111 1111 1112 has shipped",
        f"fixed in commit {digest}",
        "from 2019-03-14 to 2021, 1250 people paid 19.99",
    ]
    result_df = find_personal_data(
        create_documents_df(spark, [*redactions, *non_pii_texts]), span_classifier
    )
    assert [row.redacted_text for row in collect_sorted_by_doc_id(result_df)] == [
        *redactions.values(),
        *non_pii_texts,
    ]
    assert not re.search("Python|Arrow|Pandas|UDF", written_plans(result_df))


def test_held_out_precision_recall_and_calibration(spark, span_classifier):
    corpus_df = create_documents_df(
        spark, [generate_text(seed, 40) for seed in range(1000, 1020)]
    )
    rows = collect_rows(
        find_personal_data(
            generate_synthetic_examples(corpus_df, 2000), span_classifier
        )
    )
    true_spans = {
        (row.doc_id, *span) for row in rows for span in spans_to_tuples(row.spans)
    }
    predictions = {
        (row.doc_id, *span_key): span["probability"]
        for row in rows
        for span_key, span in zip(spans_to_tuples(row.pii_spans), row.pii_spans)
    }
    n_true_positives = len(true_spans & predictions.keys())
    assert (
        n_true_positives / len(true_spans) > 0.97
        and n_true_positives / len(predictions) > 0.95
    )
    assert sum(predictions.values()) == pytest.approx(n_true_positives, rel=0.03)


def test_generalizes_to_unseen_formats(spark, span_classifier):
    """Square brackets mark the hand-annotated PII spans."""
    annotated_texts = [
        "Reach Dana on [020-7946-0958] before Friday.",
        "Her landline is [0049 30 901820], his pager [555 0199 2277].",
        "Questions go to [j.doe {at} example {dot} net] or [pat_lee+news@mail.example.co.uk].",
        "The gateway answers at [2a00:1450:4001:81b::200e] and [10.0.0.254].",
        "Charge my Diners [3056 930902 5904] please.",
        "Wire it to [NL91ABNA0417164300] or [FR14 2004 1010 0505 0001 3M02 606].",
        "Taxpayer [078 05 1120] filed late; NI number [QQ123456C].",
        "export PASSPHRASE=[Zq8-xT4v_Lm2Kp9Rw7Yb3Nc6]",
        "Meet at gate 12 at 14:35 on 3/7/24; the fare is 1 249,00.",
        "Engine 4G63-T7, chassis batch 2231-9087, made 12 400 rpm.",
        "See doi 10.1000/182 and RFC 9110, sections 15.5.1 to 15.5.22.",
        "The population rose from 8,175,133 to 8 804 190 between 2010 and 2020.",
    ]
    true_spans = {
        (doc_id, match.start() - 2 * n_preceding, match.end() - 2 * n_preceding - 2)
        for doc_id, text in enumerate(annotated_texts)
        for n_preceding, match in enumerate(re.finditer(r"\[.*?]", text))
    }
    docs_df = create_documents_df(
        spark, [re.sub(r"[][]", "", text) for text in annotated_texts]
    )
    rows = collect_rows(find_personal_data(docs_df, span_classifier))
    predicted_spans = {
        (row.doc_id, *span[1:])
        for row in rows
        for span in spans_to_tuples(row.pii_spans)
    }
    assert (
        predicted_spans <= true_spans and len(predicted_spans) / len(true_spans) > 0.8
    )


def test_fit_raises_on_empty_training_set(spark):
    training_df = generate_synthetic_examples(create_documents_df(spark, []), 10).limit(
        0
    )
    with pytest.raises(ValueError, match="too few"):
        fit_span_classifier(training_df)
