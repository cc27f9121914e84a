import math
import random
from collections import Counter

import pytest

from tests.llm.support import (
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
    sliding_windows,
    words,
)
from tests.support.tables import read_table_rows
from textmon.llm import queries
from textmon.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from textmon.llm.licenses import LicenseSettings, scan_licenses

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
}
LICENSE_PHRASES["cc by nc"] = "cc-by-nc"


def test_job_reports_all_core_license_mentions(spark, sample_dir):
    rows = collect_sorted_by_doc_id(queries.license_scan(spark, sample_dir))
    for row, document in zip(
        rows, sorted(read_table_rows(sample_dir, "documents")), strict=True
    ):
        doc_words = words(document.text)
        ngrams = [
            (pos, " ".join(ngram))
            for n in (3, 4)
            for pos, ngram in enumerate(sliding_windows(doc_words, n))
        ]
        starts = [pos for pos, ngram in ngrams if ngram in LICENSE_PHRASES]
        labels = {
            LICENSE_PHRASES[ngram] for _, ngram in ngrams if ngram in LICENSE_PHRASES
        }
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(doc_words),
            len(starts),
            *start_bounds,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
    assert {"gpl-3", "mit"} <= {row.labels for row in rows}


def test_reworded_notices_require_key_phrases(spark, written_plans):
    mit, gpl = NOTICES[0].text, NOTICES[3].text
    expected = {
        f"{generate_text(1, 30)}\n# {mit.upper().replace(' ', '\n# ')}": [(30, "mit")],
        mit.replace("person", "natural or legal person").replace("files", "x"): [
            (0, "mit")
        ],
        mit.replace("free of charge", "for a fee"): [],
        f"free of charge {generate_text(2, 10)} without restriction": [],
        " ".join(reversed(mit.split())): [],
        gpl: [(0, "gpl-3")],
        gpl.replace("version 3", "version 2"): [(0, "gpl-2")],
        "released under the": [],
        "MIT license, cc by nc CC-BY-NC": [
            (0, "mit"),
            (2, "cc-by-nc"),
            (5, "cc-by-nc"),
        ],
    }
    scanned_df = scan_licenses(create_documents_df(spark, list(expected)))
    rows = collect_sorted_by_doc_id(scanned_df)
    actual_labels = [[match["label"] for match in row.license_matches] for row in rows]
    assert actual_labels == [
        [label for _, label in matches] for matches in expected.values()
    ]
    for row, matches in zip(rows, expected.values()):
        assert all(
            abs(m["start"] - pos) <= 3
            for m, (pos, _) in zip(row.license_matches, matches)
        )
    assert (
        0.7
        < rows[1].license_matches[0]["score"]
        < rows[0].license_matches[0]["score"]
        == 1
    )
    assert "Exchange" not in written_plans(scanned_df)


def test_custom_templates_allow_overlapping_matches_and_require_words(spark):
    docs_df = create_documents_df(spark, ["free free free use", "free"])
    rows = collect_sorted_by_doc_id(
        scan_licenses(docs_df, LicenseSettings((LicenseTemplate("own", "free free"),)))
    )
    assert [[match["start"] for match in row.license_matches] for row in rows] == [
        [0, 1],
        [],
    ]
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(docs_df, LicenseSettings((LicenseTemplate("own", "..."),)))


def test_detects_headings_abbreviations_and_spdx_tags(spark):
    tags = {
        "LGPL-2.1-only": "lgpl",
        "AGPL-3.0-or-later": "agpl",
        "MPL-2.0": "mpl-2",
        "ISC": "isc",
    }
    expected = {
        f"// SPDX-License-Identifier: {tag}": label for tag, label in tags.items()
    }
    expected |= {"# MIT License": "mit", "(GPLv3)": "gpl-3", "CC BY-ND 4.0": "cc-by-nd"}
    rows = collect_sorted_by_doc_id(
        scan_licenses(create_documents_df(spark, list(expected)))
    )
    assert [row.licenses for row in rows] == [[label] for label in expected.values()]


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(0)
    texts = []
    slack = LicenseSettings.slack
    for seed in range(120):
        sampled_words = [
            word for word in rng.choice(NOTICES).text.split() if rng.random() > 0.08
        ]
        reworded = [
            generate_text(rng.random(), 2) if rng.random() < 0.08 else word
            for word in sampled_words
        ]
        texts.append(
            f"{generate_text(seed, seed % 5)} {' '.join(reworded)} {generate_text(-seed, 3)}"
        )
    doc_frequency = Counter(word for text in texts for word in set(words(text)))

    def matches_template(template, doc_words):
        template_words = words(template.text)
        max_shift = slack if template.key_phrases else 0
        idf_weights = [
            math.log((1 + len(texts)) / (1 + doc_frequency[word])) + 1
            for word in template_words
        ]
        phrases = [
            tuple(words(phrase)) for phrase in template.key_phrases or [template.text]
        ]
        for start in range(-len(template_words), len(doc_words)):
            segment = doc_words[
                max(start - max_shift, 0) : start + len(template_words) + max_shift
            ]
            if all(
                phrase in sliding_windows(segment, len(phrase)) for phrase in phrases
            ):
                positions = range(start, start + len(template_words))
                windows = (
                    doc_words[max(pos - max_shift, 0) : max(pos + max_shift + 1, 0)]
                    for pos in positions
                )
                score = sum(
                    w
                    for w, word, window in zip(idf_weights, template_words, windows)
                    if word in window
                )
                if score >= LicenseSettings.min_coverage * sum(idf_weights):
                    return True
        return False

    expected = [
        sorted({t.label for t in TEMPLATES if matches_template(t, words(text))})
        for text in texts
    ]
    assert [
        row.licenses
        for row in collect_sorted_by_doc_id(
            scan_licenses(create_documents_df(spark, texts))
        )
    ] == expected
    assert 20 < sum(map(bool, expected)) < 100
