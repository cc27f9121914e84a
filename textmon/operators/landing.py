"""Parsers for landed text files: message dumps, message CSVs and energy ledgers.

Every parser returns all data lines and sets ``reason`` on rejected ones, so the accepted and
quarantined row counts always reconcile with the input.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.functions.clock import parse_utc_time
from textmon.functions.csv_values import (
    find_column_position,
    parse_csv_fields,
    get_field,
    finite_number,
)
from textmon.functions.expressions import map_lookup
from textmon.functions.labels import normalize_spam_label
from textmon.operators.lookups import skew_safe_join
from textmon.sources.workspace import checkpoint

QUARANTINE_SCHEMA = (
    "line_id bigint, file_id bigint, line_no int, line string, reason string"
)

DUMP_LABELS = {"ham": "not_spam", "spam": "spam"}

# Accepted names for the text and label columns of message files, in order of preference.
TEXT_COLUMNS = ("sms", "message", "text")
LABEL_COLUMNS = ("label", "category", "type", "class")

# Columns of the known ledger layouts, excluding timestamp, project_name and run_id.
LEDGER_NUMERIC_COLUMNS = (
    "duration emissions emissions_rate cpu_power gpu_power ram_power cpu_energy gpu_energy "
    "ram_energy energy_consumed water_consumed cpu_count gpu_count longitude latitude "
    "ram_total_size pue wue"
).split()
LEDGER_STRING_COLUMNS = (
    "experiment_id country_name country_iso_code region cloud_provider cloud_region os "
    "python_version tracker_version cpu_model gpu_model tracking_mode on_cloud"
).split()
LEDGER_SCHEMA = ", ".join(
    [
        "run_id string, stage string, measured_at timestamp, line_id bigint",
        *[f"{name} double" for name in LEDGER_NUMERIC_COLUMNS],
        *[f"{name} string" for name in LEDGER_STRING_COLUMNS],
        "other_fields array<struct<name:string,value:string>>",
    ]
)


def get_accepted_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNull())


def get_quarantined_records(records: DataFrame) -> DataFrame:
    rejected_df = records.filter(F.col("reason").isNotNull())
    return rejected_df.select("line_id", "file_id", "line_no", "line", "reason")


def parse_message_dump(lines: DataFrame) -> DataFrame:
    """Parse tab-separated label and text lines. There is no header, and quotes are literal."""
    parts = F.split("line", "\t", 2)
    parsed_df = lines.withColumns(
        {
            "label": map_lookup(F.substring_index("line", "\t", 1), DUMP_LABELS),
            "text": F.get(parts, 1),
        }
    )
    reason = (
        F.when(F.col("line").isNull(), "null_line")
        .when(~F.col("line").contains("\t"), "no_tab")
        .when(F.col("label").isNull(), "unknown_label")
        .when(F.col("text") == "", "empty_text")
    )
    return parsed_df.withColumn("reason", reason)


def infer_file_layouts(
    lines: DataFrame, column_aliases: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Return one row per CSV file, with its ``header`` and column positions.

    For each key in ``column_aliases``, ``<key>_at`` is the position of the first of its aliases
    that is in the header. The header is null if the first line is missing or is not valid CSV.
    """
    is_first_line = F.col("line_no") == 1
    first_lines = lines.select(
        "file_id", F.when(is_first_line, F.struct("line_id", "line")).alias("first")
    ).distinct()
    headers = first_lines.groupBy("file_id").agg(
        parse_csv_fields(F.min("first")["line"]).alias("header")
    )
    positions = {
        f"{key}_at": find_column_position(F.col("header"), *aliases)
        for key, aliases in column_aliases.items()
    }
    return checkpoint(headers.withColumns(positions))


def parse_csv_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse non-header lines into ``fields`` and join each to its file's layout."""
    # Wrapping the parse in a generator evaluates it once, rather than in every filter on the fields.
    fields = F.explode(F.array(parse_csv_fields(F.col("line"))))
    parsed_df = lines.filter("line_no != 1").withColumn("fields", fields)
    reason = (
        F.when(F.col("header").isNull(), "no_header")
        .when(F.col("line").isNull(), "null_line")
        .when(F.col("fields").isNull(), "malformed")
        .when(F.size("fields") != F.size("header"), "wrong_field_count")
    )
    return skew_safe_join(
        parsed_df, layouts, ["file_id"], spread_by=["line_id"]
    ).withColumn("reason", reason)


def infer_message_file_layouts(lines: DataFrame) -> DataFrame:
    """Infer message file layouts, recording any missing header, text or label in ``lacks``."""
    layouts = infer_file_layouts(lines, {"text": TEXT_COLUMNS, "label": LABEL_COLUMNS})
    missing_cols = [
        F.when(F.col(f"{name}_at").isNull(), name) for name in ("text", "label")
    ]
    missing_parts = F.when(F.col("header").isNull(), "header").otherwise(
        F.concat_ws(",", *missing_cols)
    )
    return layouts.withColumn("lacks", F.nullif(missing_parts, F.lit("")))


def parse_message_files(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse ``text``, ``label_word`` and ``label``; ``label_guessed`` flags defaulted labels."""
    fields = F.col("fields")
    raw_label = F.try_element_at(fields, "label_at")
    normalized_label = normalize_spam_label(raw_label)
    return parse_csv_records(lines, layouts).withColumns(
        {
            "text": get_field(fields, F.col("text_at")),
            "label_word": raw_label,
            "label": F.coalesce(normalized_label, F.lit("not_spam")),
            "label_guessed": normalized_label.isNull(),
            "reason": F.when(F.col("lacks").isNull(), F.col("reason")).otherwise(
                "rejected_file"
            ),
        }
    )


def parse_ledger_files(lines: DataFrame) -> DataFrame:
    """Parse and validate the required ledger fields: ``run_id``, ``stage`` and ``measured_at``."""
    required_cols = {
        "run": ("run_id",),
        "stage": ("project_name",),
        "time": ("timestamp",),
    }
    fields = F.col("fields")
    records = parse_csv_records(
        lines, infer_file_layouts(lines, required_cols)
    ).withColumns(
        {
            "run_id": get_field(fields, F.col("run_at")),
            "stage": get_field(fields, F.col("stage_at")),
            "measured_at": parse_utc_time(get_field(fields, F.col("time_at"))),
        }
    )
    missing_field_reason = (
        F.when(F.col("run_id").isNull(), "no_run_id")
        .when(F.col("stage").isNull(), "no_project_name")
        .when(F.col("measured_at").isNull(), "bad_timestamp")
    )
    return records.withColumn("reason", F.coalesce("reason", missing_field_reason))


def to_ledger_rows(records: DataFrame) -> DataFrame:
    """Conform records to ``LEDGER_SCHEMA``, collecting unknown columns in ``other_fields``."""

    # Iterating over an array of names keeps the generated code small enough to compile.
    def extract_fields(names: list[str]) -> Column:
        def extract_field(name: Column) -> Column:
            return get_field(
                F.col("fields"), find_column_position(F.col("header"), name)
            )

        return F.transform(F.lit(names), extract_field)

    known_cols = [
        "timestamp",
        "project_name",
        "run_id",
        *LEDGER_NUMERIC_COLUMNS,
        *LEDGER_STRING_COLUMNS,
    ]
    name_value_pairs = F.arrays_zip(
        F.col("header").alias("name"), F.col("fields").alias("value")
    )
    extracted_df = records.withColumns(
        {
            "numbers": F.transform(
                extract_fields(LEDGER_NUMERIC_COLUMNS), finite_number
            ),
            "texts": extract_fields(LEDGER_STRING_COLUMNS),
        }
    )
    return extracted_df.select(
        "run_id",
        "stage",
        "measured_at",
        "line_id",
        *[
            F.col("numbers")[index].alias(name)
            for index, name in enumerate(LEDGER_NUMERIC_COLUMNS)
        ],
        *[
            F.col("texts")[index].alias(name)
            for index, name in enumerate(LEDGER_STRING_COLUMNS)
        ],
        F.filter(name_value_pairs, lambda pair: ~pair["name"].isin(known_cols)).alias(
            "other_fields"
        ),
    )


def get_latest_per_run(df: DataFrame) -> DataFrame:
    """Return the latest row per run by ``measured_at``, breaking ties by highest ``line_id``."""
    payload = F.struct(*df.drop("run_id").columns)
    latest = F.max_by(payload, F.struct("measured_at", "line_id")).alias("latest")
    return df.groupBy("run_id").agg(latest).select("run_id", "latest.*")
