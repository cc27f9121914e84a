import json
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime

from tests.support import odd_rows
from tests.support.brute_force import csv_record
from tests.support.tables import (
    assert_rows_equal,
    collect_rows,
    read_table_rows,
    write_table,
)
from textmon.operators.landing import LEDGER_SCHEMA, QUARANTINE_SCHEMA
from textmon.plans import imports
from textmon.sources.upserts import UpsertTable


def read_folder_lines(data_dir, folder):
    return [
        row for row in read_table_rows(data_dir, "file_lines") if row.folder == folder
    ]


def parse_folder_records(data_dir, folder):
    """Yield (row, fields by column name) for each CSV record whose field count matches its header."""
    lines = [row for row in read_folder_lines(data_dir, folder) if row.line is not None]
    headers = {row.file_id: csv_record(row.line) for row in lines if row.line_no == 1}
    for row in lines:
        header = headers.get(row.file_id)
        fields = csv_record(row.line)
        if row.line_no != 1 and header and fields and len(header) == len(fields):
            yield row, dict(reversed(list(zip(header, fields))))


def expected_ledger(data_dir):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    candidates = []
    for row, fields in parse_folder_records(data_dir, "energy"):
        try:
            timestamp = datetime.strptime(
                fields["timestamp"], "%Y-%m-%dT%H:%M:%S"
            ).replace(tzinfo=UTC)
        except ValueError:
            continue
        metric_columns = ("duration", "emissions", "energy_consumed", "water_consumed")
        values = [parse_finite_float(fields.get(name, "")) for name in metric_columns]
        values += [
            fields.get(n) or None
            for n in ("country_name", "cpu_model", "cloud_provider")
        ]
        if fields["run_id"] and fields["project_name"]:
            run = (fields["run_id"], fields["project_name"], timestamp, *values)
            candidates.append((timestamp, row.line_id, run))
    return list({run[0]: run for _, _, run in sorted(candidates)}.values())


def test_dump_split_is_stratified_by_label(spark, data_dir, tmp_path):
    lines = read_folder_lines(data_dir, "sms_dump")
    parsed_lines = [(row.line_id, *(row.line or "").partition("\t")) for row in lines]
    label_map = {"ham": "not_spam", "spam": "spam"}
    expected = [
        (n, label_map[label], text)
        for n, label, _, text in parsed_lines
        if label in label_map and text
    ]
    result = collect_rows(imports.spam_dump_ingest(spark, data_dir, str(tmp_path)))
    assert_rows_equal([row[:3] for row in result], expected)
    test_counts = Counter(row.label for row in result if row.split == "test")
    assert test_counts == {
        label: round(n / 5) for label, n in Counter(r.label for r in result).items()
    }
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(lines) - len(
        result
    )
    split_sizes = json.loads((tmp_path / "split_sizes.json").read_text())
    assert split_sizes == Counter(row.split for row in result)


def test_sources_are_normalized_to_common_schema(spark, data_dir, tmp_path):
    expected = []
    for row, fields in parse_folder_records(data_dir, "spam_sources"):
        texts = [fields[name] for name in ("sms", "message", "text") if name in fields]
        raw_labels = [
            fields[n].lower()
            for n in ("label", "category", "type", "class")
            if n in fields
        ]
        if texts and raw_labels:
            label = "spam" if raw_labels[0] in ("1", "spam") else "not_spam"
            is_unknown_label = raw_labels[0] not in (
                "1",
                "spam",
                "0",
                "ham",
                "not_spam",
                "legitimate",
            )
            expected.append(
                (row.line_id, row.file_id, texts[0] or None, label, is_unknown_label)
            )
    assert_rows_equal(
        imports.spam_sources_import(spark, data_dir, str(tmp_path)), expected
    )
    n_records = sum(
        row.line_no != 1 for row in read_folder_lines(data_dir, "spam_sources")
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == n_records - len(
        expected
    )


def test_import_reports_rejected_files_and_unknown_labels(
    spark, odd_dir, tmp_path, caplog
):
    imports.spam_sources_import(spark, odd_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_files").select(
        "file_id", "lacks"
    )
    missing_header_rows = [(file_id, "header") for file_id in (6, 7, 91)]
    assert_rows_equal(
        rejected_df, [(4, "text"), (5, "text,label"), *missing_header_rows]
    )
    assert all(
        f"unknown label {label!r}" in caplog.text for label in ("", " spam", "maybe")
    )


def test_energy_ledger_load(spark, data_dir):
    assert_rows_equal(
        imports.energy_ledger_load(spark, data_dir), expected_ledger(data_dir)
    )


def test_ledger_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    for step, file_id in enumerate((9, 8, 9)):
        lines = [row for row in odd_rows.file_lines() if row[2] == file_id]
        write_table(tmp_path / str(step), "file_lines", lines)
        ledger_df = imports.energy_ledger_load(
            spark, f"{tmp_path}/{step}", f"{tmp_path}/out"
        )
    assert_rows_equal(ledger_df, expected_ledger(odd_dir))
    stored_df = UpsertTable(
        spark, f"{tmp_path}/out/ledger", LEDGER_SCHEMA, ["run_id"]
    ).read()
    assert stored_df.filter("run_id = 'r4'").first().other_fields == [("rack", "8")]
    quarantine_table = UpsertTable(
        spark, f"{tmp_path}/out/quarantine", QUARANTINE_SCHEMA, ["line_id"]
    )
    assert Counter(row.reason for row in quarantine_table.read().collect()) == {
        "bad_timestamp": 4,
        **dict.fromkeys(["no_project_name", "no_run_id", "malformed"], 1),
        **dict.fromkeys(["wrong_field_count", "null_line"], 1),
    }


def test_energy_by_stage(spark, data_dir):
    runs_by_stage = defaultdict(list)
    for run in expected_ledger(data_dir):
        runs_by_stage[run[1]].append(run)
    expected = []
    for stage, runs in runs_by_stage.items():
        durations, *metrics = (
            [run[i] for run in runs if run[i] is not None] for i in (3, 4, 5)
        )
        duration_stats = (
            (sum(durations) / len(durations), min(durations), max(durations))
            if durations
            else [None] * 3
        )
        expected.append(
            (
                stage,
                len(runs),
                *duration_stats,
                *[sum(values) if values else None for values in metrics],
            )
        )
    assert_rows_equal(imports.energy_by_stage(spark, data_dir), expected)
