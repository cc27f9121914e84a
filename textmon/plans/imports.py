"""Ingest landed text files into the spam dataset and energy ledger tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.errors import DataCheckError
from textmon.operators import landing
from textmon.operators.corpora import MESSAGES, SPLITS
from textmon.operators.sampling import SEED, stratified_split
from textmon.sources.files import write_parquet, write_splits
from textmon.sources.storage import Location
from textmon.sources.tables import read_table, table_path
from textmon.sources.text_files import read_file_lines
from textmon.sources.upserts import UpsertTable
from textmon.sources.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)


def land_text_files(spark: SparkSession, data_dir: str, landing_dir: str) -> DataFrame:
    """Create the table ``file_lines`` from the files in ``landing_dir/<folder>``."""
    read_file_lines(spark, landing_dir).write.parquet(
        table_path(data_dir, "file_lines")
    )
    return read_table(spark, data_dir, "file_lines")


def spam_dump_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Split a tab-separated message dump into train and test tables, stratified by label."""
    folder = resolve_output_folder(spark, out_dir, "spam-dump")
    records = landing.parse_message_dump(
        _read_folder_lines(spark, data_dir, "sms_dump")
    )
    write_parquet(landing.get_quarantined_records(records), f"{folder}/quarantine")
    accepted_rows = landing.get_accepted_records(records).select(
        "line_id", "label", "text"
    )
    split_rows = stratified_split(accepted_rows, "line_id", "label", test_share, seed)
    messages = write_splits(split_rows, f"{folder}/messages")

    count_exprs = [F.count_if(F.col("split") == split).alias(split) for split in SPLITS]
    split_sizes = messages.agg(*count_exprs).first().asDict()
    Location(spark, f"{folder}/split_sizes.json").write_json(split_sizes)
    log.info("rows per split: %s", split_sizes)
    return messages


def spam_sources_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize message files with differing column names and label values into one table.

    Writes ``messages``, ``rejected_files``, ``quarantine`` and ``unknown_labels``.
    """
    folder = resolve_output_folder(spark, out_dir, "spam-sources")
    lines = _read_folder_lines(spark, data_dir, "spam_sources")
    layouts = landing.infer_message_file_layouts(lines)
    rejected_files = layouts.filter(F.col("lacks").isNotNull()).select(
        "file_id", "header", "lacks"
    )
    write_parquet(rejected_files, f"{folder}/rejected_files")

    records = checkpoint(
        landing.parse_message_files(lines, layouts).drop("fields", "header")
    )
    write_parquet(landing.get_quarantined_records(records), f"{folder}/quarantine")
    accepted_rows = landing.get_accepted_records(records)
    _report_unknown_labels(accepted_rows, f"{folder}/unknown_labels")
    if not accepted_rows.filter(~MESSAGES.has_known_label()).isEmpty():
        raise DataCheckError(
            f"labels other than {sorted(MESSAGES.classes)} remain after mapping"
        )
    messages = accepted_rows.select(
        "line_id", "file_id", "text", "label", "label_guessed"
    )
    return write_parquet(messages, f"{folder}/messages")


def energy_ledger_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert energy ledger files with any header layout into ``ledger``, one row per measured run.

    An existing run is updated only if the incoming record is newer, so reloading a file is
    idempotent.
    """
    folder = resolve_output_folder(spark, out_dir, "energy-ledger")
    records = checkpoint(
        landing.parse_ledger_files(_read_folder_lines(spark, data_dir, "energy"))
    )
    line_keys = ["file_id", "line_no"]
    quarantine = UpsertTable(
        spark, f"{folder}/quarantine", landing.QUARANTINE_SCHEMA, line_keys
    )
    quarantine.upsert(landing.get_quarantined_records(records))

    ledger = UpsertTable(spark, f"{folder}/ledger", landing.LEDGER_SCHEMA, ["run_id"])
    version = F.struct("measured_at", "line_id")
    stored_versions = ledger.read().select("run_id", version.alias("stored"))
    candidates = _get_latest_ledger_rows(records).join(
        stored_versions, "run_id", "left"
    )
    is_newer = F.col("stored").isNull() | (version > F.col("stored"))
    ledger.upsert(candidates.filter(is_newer).drop("stored"))
    return ledger.read().select(
        "run_id",
        "stage",
        "measured_at",
        "duration",
        "emissions",
        "energy_consumed",
        "water_consumed",
        "country_name",
        "cpu_model",
        "cloud_provider",
    )


def energy_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate duration, emissions and energy by processing stage, counting each run once."""
    runs = _get_latest_ledger_rows(
        landing.parse_ledger_files(_read_folder_lines(spark, data_dir, "energy"))
    )
    return runs.groupBy("stage").agg(
        F.count("*").alias("n_runs"),
        F.avg("duration").alias("avg_duration"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        F.sum("emissions").alias("total_emissions"),
        F.sum("energy_consumed").alias("total_energy"),
    )


def _read_folder_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "file_lines")
        .filter(F.col("folder") == name)
        .drop("folder")
    )


def _get_latest_ledger_rows(records: DataFrame) -> DataFrame:
    columns = ("run_id", "stage", "measured_at", "line_id", "header", "fields")
    return landing.to_ledger_rows(
        landing.get_latest_per_run(
            landing.get_accepted_records(records).select(*columns)
        )
    )


def _report_unknown_labels(records: DataFrame, path: str) -> None:
    """Write all unknown label words to ``path``, and name each in the log as well."""
    label_counts = (
        records.filter("label_guessed")
        .groupBy("label_word")
        .agg(F.count("*").alias("n_rows"))
    )
    sorted_counts = write_parquet(label_counts, path).orderBy(
        F.desc("n_rows"), "label_word"
    )
    for label, n_rows in sorted_counts.toLocalIterator():
        log.warning(
            "unknown label %r in %d rows was taken as not_spam; see %s",
            label,
            n_rows,
            path,
        )
