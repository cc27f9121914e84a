"""Edge-case rows for every input table.

All texts, bodies and log lines are synthetic, and some are intentionally malformed.
"""

import json
import random
from datetime import UTC, datetime, timedelta

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 3, 8, 23, 0, tzinfo=UTC)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "<br /><p>",
    '"',
    '""',
    'she said "good", twice\r\nand left\r',
    "\nback\\slash\\",
    '\\"',
    "#not a comment",
    "null",
    "  GREAT <b>Film</b> ! ? ",
    "a <b\nbroken> <> tag < open",
    "&lt;b&gt; &amp;amp; &#65; &#x27; &#150; &copy 2 &zzz; &notit; R&D &nbsp;!",
    "&lt;&#80;&#65;&#68;&gt; good &lt;&#85;&#78;&#75;&gt; <PAD>",
    "İstanbul ΟΔΟΣ Straße café x² 映画館 😀😀 \U00020000\U00020001 ａｂ",
    "good film bad plot\x1f\x85　dull​cast\x00end",
    "good a film, good_film 42",
    "good film " * 60,
]
GOOD_WORDS = ["good", "great", "fine", "Good"]
BAD_WORDS = ["bad", "dull", "awful"]
NEUTRAL_WORDS = ["the", "film", "plot", "cast", "was", "not", "very", "a"]

INVALID_BODIES = [
    None,
    "",
    "null",
    '"text"',
    "[]",
    '[{"text": "good"}]',
    "{}",
    '{"text": 4}',
    '{"text": null}',
    '{"text": ["good"]}',
    '{"text": {"text": "good"}}',
    '{"Text": "good"}',
    "{'text': 'good'}",
    '{"text": "good",}',
    '{"text": "good"} and more',
    '{"text": "good"}{"text": "bad"}',
    '{"text": "good"},{"text": "bad"}',
    '{"text": "good"}]}',
    '{"text": "good", "score": NaN}',
    '{"text": "good", "n": 01}',
    '{"text": "good", "note": "raw\ttab"}',
    '{"text": "cut',
]
EDGE_CASE_BODIES = [
    ' {"text" : "go\\u006fd\\nfilm"}\n',
    '{"text": "bad", "text": "great"}',
    '{"_seal": 1, "items": [], "malformed": "x", "text": "dull"}',
]

RESPONSE_VALUES = [
    *[None, True, False, 0, 1, 2, 0.0, 0.5, 0.49, 1.0, 87.5, 250, -3, 1e-7],
    *["", "0", "1", "SPAM", "ham", " spam", "POS", "negative", "true", "high"],
    *[[], [0.7, 0.3], ["Spam"], [[1]], [None], [0], [{"spam": 0.9}]],
    *[
        {},
        {"spam": 0.2, "ham": 0.8},
        {"positive": 30, "x": 70},
        {"a": 0.1, "b": "x", "c": 0.6},
    ],
    *[{"spam": None, "positive": "x", "b": 0.9}, {"a": True}],
]


def _random_text(rng, positive):
    polar_words = GOOD_WORDS if positive else BAD_WORDS
    return " ".join(
        rng.choices(NEUTRAL_WORDS + polar_words, k=rng.randint(3, 14)) + polar_words[:1]
    )


def _random_timestamp(rng, minutes):
    """Return a timestamp biased towards minute boundaries to exercise ties and window edges."""
    micros = rng.choice([0, 0, 1, -1, rng.randrange(60_000_000)])
    return START + timedelta(minutes=rng.randrange(minutes), microseconds=micros)


def _to_feed_with_duplicates(rng, rows):
    """Assign row IDs, add duplicates (heavily skewed towards one row) and shuffle."""
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, start=-5)]
    feed = (
        rows_with_ids
        + rng.sample(rows_with_ids, len(rows) // 10)
        + [rows_with_ids[40]] * 100
    )
    rng.shuffle(feed)
    return feed


def reviews():
    rng = random.Random(1)
    rows = [
        (split, text, i % 2)
        for split in ("train", "test")
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (rng.choice(["train", "test"]), _random_text(rng, i % 2), i % 2)
        for i in range(160)
    ]
    rows += [
        (split, "good film", label)
        for split in ("train", "test")
        for label in (None, -1, 2)
    ]
    rows += [("validation", "good film", 1), ("Train", None, None), ("", "", 0)]
    return [(index * 3 - 20, *row) for index, row in enumerate(rows)][::-1]


def messages():
    rng = random.Random(2)
    labels = ["not_spam", "spam"]
    rows = [
        (s, text, labels[i % 2])
        for s in ("train", "test")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        ("test" if i % 5 else "train", _random_text(rng, i % 2), labels[i % 2])
        for i in range(80)
    ]
    rows += [("train", _random_text(rng, i % 2), labels[i % 2]) for i in range(550)]
    rows += [
        ("train", "BUY NOW", label) for label in (None, "", "ham", "Spam", "spam ")
    ]
    rows += [
        ("test", "never seen before", "spam"),
        ("test", "SpAm", None),
        ("other", "x", "spam"),
    ]
    return [(index * 2 - 7, *row) for index, row in enumerate(rows)][::-1]


def model_terms():
    return [
        ("<intercept>", 0.0, 0.0),
        *[(word, 1.5, 2.0) for word in GOOD_WORDS],
        *[(word, 1.7, -2.5) for word in BAD_WORDS],
        ("the", 0.0, 0.3),
        ("plot", -1.2, 0.4),
        ("film", 1.1, 0.0),
        ("good film", 2.4, 1.0),
        ("not good", 3.0, -4.0),
        ("never used", 5.0, 1.0),
        ("line\nbreak", 1.0, 1.0),
        ("", 1.0, 9.0),
        ("ａｂ", 2.0, 0.5),
        ("\U00020000\U00020001", 2.0, -0.7),
    ]


def file_lines():
    energy_header = (
        "timestamp,project_name,run_id,duration,emissions,energy_consumed,cpu_model"
    )
    dump = [
        None,
        "",
        "ham",
        "ham\t",
        "\ttext",
        "Ham\tx",
        'spam\t"a\tb',
        "ham\t ",
        "not_spam\tx",
    ]
    files = [
        ("sms_dump", dump + ["ham\tsee you"] * 21 + ["spam\twin"] * 7),
        (
            "spam_sources",
            ["sms,label", "a,1", '"b, ""c""",HAM', ",", '"",Legitimate', "d, spam"],
        ),
        (
            "spam_sources",
            ["text,class,message,type", "a,0,b,spam", "a,b", '"open,1,2,3', None, ""],
        ),
        (
            "spam_sources",
            ['"label",text,label', "maybe,x,1", '"a"b,x,1', "not_spam, y ,1"],
        ),
        ("spam_sources", ["Message,label", "a,1"]),
        ("spam_sources", ["a,b", "a,1"]),
        ("spam_sources", [None, "a,1"]),
        ("spam_sources", ['"text,label', "a,1"]),
        (
            "energy",
            [
                energy_header,
                '2025-03-09T02:30:00,train,r1,1.5,2e-05,3,"Chip ""X"", rev 2"',
                "2025-03-09T02:30:00,train,r2,n/a,,inf,",
                "2025-03-09T02:30:00,Train,r3,NaN,1d,1e999,x",
                "2025-03-01T00:00:00,train,r4,.5,-1.,+2,x",
                "2025-02-30T00:00:00,train,r5,1,1,1,x",
                "2025-03-01 00:00:00,train,r5,1,1,1,x",
                "2025-03-01T24:00:00,train,r5,1,1,1,x",
                "2025-03-01T00:00:00,,r5,1,1,1,x",
                "2025-03-01T00:00:00,train,,1,1,1,x",
                '2025-03-01T00:00:00,train,r5,1,1,1,"cut',
                "2025-03-01T00:00:00,train,r5",
                energy_header,
                None,
            ],
        ),
        (
            "energy",
            [
                "run_id,water_consumed,project_name,timestamp,country_name,rack",
                "r1,9,older,2025-03-09T02:29:59,Nowhere,7",
                "r4,0.25,same time,2025-03-01T00:00:00,Nowhere,8",
            ],
        ),
    ]
    rows = [
        (folder, file_id, line_no, line)
        for file_id, (folder, lines) in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
    ]
    rows += [
        ("energy", 90, 2, "2025-03-01T00:00:00,train,r6"),
        ("spam_sources", 91, 5, "a,1"),
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)][::-1]


def holdout_scores():
    rng = random.Random(3)
    edge_values = [None, NAN, INF, -0.1, 1.5, 0.5, 0.0, 1.0, 0.15, 0.35, 0.7]
    rows = [("other", "production", 1, 0.9), ("spam", "broken", None, None)]
    for task, corpus, positive in (
        ("sentiment", reviews(), 1),
        ("spam", messages(), "spam"),
    ):
        for example_id, split, text, label in corpus:
            if split == "test" and text is not None:
                rows.append((task, "perfect", example_id, float(label == positive)))
                rows.append((task, "never", example_id, 0.1))
            for _ in range(rng.randrange(3)):
                probability = rng.choice([rng.random(), rng.choice(edge_values)])
                rows.append(
                    (
                        task,
                        "production",
                        rng.choice([example_id] * 9 + [None]),
                        probability,
                    )
                )
    rng.shuffle(rows)
    return [(score_id, *row) for score_id, row in enumerate(rows)][::-1]


def api_requests():
    rng = random.Random(4)
    bodies = [
        *INVALID_BODIES,
        *EDGE_CASE_BODIES,
        *[json.dumps({"text": text}) for text in EDGE_CASE_TEXTS],
    ]
    end = START + timedelta(minutes=90)
    rows = [
        (end, api, 1, "/predict", b)
        for api in ("sentiment-api", "spam-api")
        for b in bodies
    ]
    for replica, n_texts, n_resets in (
        (1, 700, 0),
        (2, 200, 2),
        (3, 49, 0),
        (4, 50, 0),
    ):
        endpoints = ["/predict"] * n_texts + ["/monitoring/reset"] * n_resets
        for endpoint in [*endpoints, "/health", *["/monitoring/drift"] * 4]:
            body = json.dumps(
                {"text": _random_text(rng, replica == 2 or rng.random() < 0.5)}
            )
            rows.append(
                (_random_timestamp(rng, 90), "sentiment-api", replica, endpoint, body)
            )
        rows.append((end, "sentiment-api", replica, "/monitoring/drift", None))
    rows += [
        (START, "sentiment-api", 5, "/health", None),
        (START, "other", 6, "/predict", "{}"),
    ]
    rows += [
        (START, "sentiment-api", 7, e, '{"text": ""}')
        for e in ("/predict", "/monitoring/reset")
    ]
    return _to_feed_with_duplicates(rng, rows)


def api_responses():
    rng = random.Random(5)
    fields = [
        "label",
        "prediction",
        "class",
        "probability",
        "proba",
        "score",
        "sentiment",
    ]
    bodies = [
        json.dumps({field: value}) for field in fields for value in RESPONSE_VALUES
    ]
    for _ in range(400):
        sampled_fields = rng.sample(fields, rng.randint(2, 6))
        bodies.append(
            json.dumps({field: rng.choice(RESPONSE_VALUES) for field in sampled_fields})
        )
    rows = [
        (task, rng.choice([None, *range(-20, 200)]), status, body)
        for task in ("sentiment", "spam")
        for body in INVALID_BODIES + bodies
        for status in {200, rng.choice([200] * 8 + [500, None])}
    ]
    return [(response_id, *row) for response_id, row in enumerate(rows)]


def monitor_feed():
    rng = random.Random(6)
    edge_values = [None, NAN, 1.5, -0.1, 0.0, 0.2, 0.5, 0.8, 1.0]
    rows = []
    for service, replica, n_predictions, n_resets, sample_probability in (
        ("sentiment-api", 1, 6500, 0, lambda: rng.uniform(0.3, 0.7)),
        (
            "sentiment-api",
            2,
            900,
            3,
            lambda: rng.choice([rng.random(), rng.choice(edge_values)]),
        ),
        ("sentiment-api", 3, 120, 0, lambda: 0.9),
        ("spam-api", 1, 400, 1, rng.random),
        ("spam-api", 2, 0, 0, None),
    ):
        for kind in ["check"] * 6 + ["reset"] * n_resets + ["ping"]:
            rows.append((_random_timestamp(rng, 200), service, replica, kind, 0.5, 1))
        for _ in range(n_predictions):
            probability = sample_probability()
            label = rng.choice([int((probability or 0) >= 0.5)] * 30 + [None, -1])
            rows.append(
                (
                    _random_timestamp(rng, 200),
                    service,
                    replica,
                    "prediction",
                    probability,
                    label,
                )
            )
    later_ts = START + timedelta(hours=9)
    rows += [
        (later_ts, "sentiment-api", 4, kind, 0.4, 0)
        for kind in ("prediction", "reset", "check")
    ]
    rows.append((later_ts, "other", 1, "ping", None, None))
    return _to_feed_with_duplicates(rng, rows)


def feature_samples():
    rng = random.Random(7)
    rows = []
    for side, n_rows, shift in (
        ("reference", 1500, 0),
        ("current", 900, 0.3),
        ("Current", 5, 9),
    ):
        for index in range(n_rows):
            edge_value = rng.choice([None, NAN, INF, -INF, 0.0, -0.0, 1.0])
            numbers = [
                rng.gauss(shift, 1),
                float(rng.randrange(3)),
                7.0,
                edge_value,
                shift,
                rng.random(),
            ]
            edge_category = rng.choice(["a", "A", "a ", "", None])
            categories = [edge_category, "same", side, f"id-{index % 700}"]
            rows.append((1, side, numbers[: rng.choice([6, 6, 6, 2, 0])], categories))
    rows += [
        (2, "reference", [1.0], ["a"]),
        (3, "current", None, None),
        (3, "reference", [], []),
    ]
    rows += [
        (4, "reference", [0.0, 1.0], ["a"]),
        (4, "current", [-0.0, NAN], ["a", "b"]),
    ]
    return [(sample_id, *row) for sample_id, row in enumerate(rows)]


def container_logs():
    rng = random.Random(8)
    template = "Predicted sentiment for input text: '{}' has sentiment: {} with probability: {}"
    plain_lines = [
        None,
        "",
        *[f'"POST /predict HTTP/1.1" {code} X' for code in (200, 307, 422, 500, 20)],
        '"POST /predict HTTP/1.1" 301 then HTTP/1.1" 204 then HTTP/1.1" 500',
        '"POST /predict HTTP/1x1" 200',
        '"GET /health HTTP/1.1" 200',
        "Predicted spam, and Predicted sentiment too",
        "predicted spam",
        template.format("GOOD <b>film</b>", "positive", "0.9"),
        "INFO | "
        + template.format(
            template.format("bad", "negative", "0.1"), "positive", "0.75"
        ),
        template.format("", "negative", "0.25"),
        template.format("good\nfilm", "positive", "0.5"),
        template.format("good\u2028film\x85", "positive", "0.5"),
        template.format("good", "positive", "1e-05"),
        template.format("good", "positive", "0.5 "),
        "Predicted sentiment for input text: ' has sentiment: positive with probability: 0.5",
        "New user session started",
        "new user session started",
        *[f"Local {task}_model is up to date" for task in ("sentiment", "spam")],
        *[f"{task}-api reloaded successfully" for task in ("sentiment", "spam")],
    ]
    names = ["sentiment-api-1", "sentiment-api-2", "spam-api-1", "ui-1", "build-1"]
    names += [
        "sentiment-model-updater-1",
        "spam-model-updater-1",
        "spam-model-updater-10",
    ]
    containers = [f"/deployment-{name}" for name in names]
    containers += ["deployment-spam-api-1", "//spam-api-sentiment-api"]

    def make_event():
        fields = {
            "service": rng.choice(
                ["sentiment-api"] * 4
                + ["spam-api-canary", "spam-api sentiment-api", None, 7, "x"]
            ),
            "event": rng.choice(
                [
                    "prediction",
                    "prediction_stats",
                    "drift_report",
                    "monitoring_alert",
                    "other",
                    1,
                ]
            ),
            "status": rng.choice(["drift_detected"] * 3 + ["no_drift", "error", None]),
            "message": rng.choice(
                ["Low confidence prediction detected", "Low confidence", "fine"]
            ),
            "nested": {"event": "prediction", "probability": 0.99},
        }
        for name in (
            "probability",
            "avg_confidence",
            "p_value",
            "threshold",
            "sample_size",
        ):
            fields[name] = rng.choice(
                [rng.random(), 0.8, 1, 50.0, 1e-9, "0.9", None, True, [0.9]]
            )
        for name in ("level", "metric", "detector", "detector_type"):
            fields[name] = rng.choice([name, None, 3])
        line = json.dumps(dict(rng.sample(list(fields.items()), len(fields) - 1)))
        mutated = [
            line[:-1] + suffix
            for suffix in ("} ", ", }", "} {}", ', "x": NaN}', "", "\n}")
        ]
        escaped = line.replace('"pre', '"\\u0070re').replace("t-api", "t\\u002dapi")
        return rng.choice([line] * 20 + [*mutated, escaped, f"relay: {line}"])

    rows = [(rng.choice(containers), rng.choice(plain_lines), 130) for _ in range(1200)]
    rows += [
        (rng.choice(containers[:4] + containers[-2:]), make_event(), 130)
        for _ in range(1500)
    ]
    rows += [
        (containers[0], rng.choice([make_event(), "Predicted sentiment"]), 4)
        for _ in range(400)
    ]
    rows += [(containers[6], "spam-api reloaded successfully", 3)] * 8
    entries = [
        (_random_timestamp(rng, minutes), name, "stderr", line)
        for name, line, minutes in rows
    ]
    return _to_feed_with_duplicates(rng, entries)


def tracking_runs():
    tags = [
        {"production": None},
        {"x.PRODUCTION.y": "no"},
        {"labels": "a,PreProduction"},
        {"labels": None},
        {"Labels": "production"},
        {"note": "production"},
    ]
    rows = [
        (n, 1_741_500_000_999, {"stage": "eval", **tag}, None)
        for n, tag in enumerate(tags)
    ]
    for experiment, n_newer in ((10, 199), (11, 200)):
        rows += [
            (experiment, 5000 + n % 7, {"stage": "eval"}, None) for n in range(n_newer)
        ]
        rows += [
            (experiment, start, {"stage": "eval", **tags[0]}, None)
            for start in (5000, 5000, 1)
        ]
    rows += [
        (10, -1500, {"stage": "spam_eval", **tags[0]}, []),
        (12, None, {"stage": "eval", **tags[0]}, [None]),
        (12, 1, {"stage": "Eval", **tags[0]}, [(1, 4, 0.5, 0), (2, 4, 0.4, 0)]),
        (
            12,
            1,
            {"stage": None},
            [(2, 4, 0.5, 2), (1, 2, 0.7, 1), (2, 4, 0.5, 2), (3, 8, 0.1, 1)],
        ),
        (
            12,
            1,
            None,
            [(None, 4, 0.5, 2), (1, 0, 0.5, 0), (1, 4, NAN, 4), (1, 4, INF, 4)],
        ),
        (12, 1, {}, [(1, 2**31 - 1, 0.5, 2**31 - 1), (1, 9, 0.1, 3)]),
        (12, 1, {}, [(1, 9, 0.1, 3), (1, 4, None, 4), (2, 4, 1, None)]),
    ]
    return [(f"{index:032x}", *row) for index, row in enumerate(rows)][::-1]


def deployments():
    rng = random.Random(9)
    timestamps = [
        None,
        "last week",
        "2025-03-09T02:30:00",
        "2025-02-30T02:30:00+00:00",
        "2025-03-09T02:30:59.999999+00:00",
        "2025-03-09T02:30:00Z",
        "2024-12-31T22:00:00-05:30",
    ]
    rows = [
        (experiment, service, rng.choice([None, "old"]), start, rng.choice(timestamps))
        for experiment in (None, 0, 1, 2, 3, 10, 11, 99)
        for service in ("sentiment-api", "spam-api", "other")
        for start in (None, 5000, 1_741_500_000_999, 2_000_000_000_000)
    ]
    return [(deployment_id, *row) for deployment_id, row in enumerate(rows)]


def model_packages():
    valid_terms = [("good", 1.0, -3.0), ("bad", 2.0, 3.0), ("film", 1.0, 0.1)]
    packages = {
        1: [*valid_terms, ("<intercept>", 0.0, 0.2)],
        2: valid_terms[:2],
        3: [*valid_terms, ("plot", NAN, 1.0)],
        4: [*valid_terms, valid_terms[0]],
        5: [("great", 1.0, 5.0), ("the plot", 3.0, -1.0)],
    }
    rows = [
        (package_id, *term) for package_id, terms in packages.items() for term in terms
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def model_releases():
    """Return release rows; only "first" (from minute 30), "again" (50) and "last" (70) go live."""
    releases = [
        (None, "no time", 5, 2),
        (10, "cut short", 2, 3),
        (30, "first", 1, 4),
        (35, "not finite", 3, 4),
        (40.2, "overtaken", 5, 2),
        (40.7, "term twice", 4, 4),
        (45, "no rows", 9, 1),
        (49.5, "again", 1, 4),
        (69.01, "loses the tie", 1, 4),
        (69.01, "last", 5, 2),
        (500, "after all traffic", 1, 4),
    ]
    return [
        (release_id, minute and START + timedelta(minutes=minute), *release)
        for release_id, (minute, *release) in enumerate(releases)
    ]
