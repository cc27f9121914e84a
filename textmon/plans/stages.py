"""Run pipeline stages in order, skipping those whose output is up to date."""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, is_dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.errors import StageError
from textmon.functions.text import Cleaning
from textmon.sources.files import write_parquet
from textmon.sources.storage import Location, commit_manifest, read_latest_manifest
from textmon.sources.workspace import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageSwitches:
    """Per-stage enable flags. A disabled stage never runs, but its output is reused if up to date.

    The first stage is an exception: when disabled, its output is reused even if the source changed.
    """

    prepare: bool = True
    features: bool = True
    train: bool = True
    evaluate: bool = True


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. ``run`` reads the upstream output; ``parameters`` holds all other inputs."""

    name: str
    parameters: object
    run: Callable[[], object]


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash only the file metadata under ``path`` to detect added, removed or rewritten files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    return _compute_digest(files_df.select("path", "length", "modificationTime"))


def run_stages(
    spark: SparkSession,
    folder: str,
    source_fingerprint: str,
    stages: Sequence[Stage],
    switches: StageSwitches,
) -> set[str]:
    """Run each enabled stage that is stale; return the names of stages with up-to-date output."""
    completed_stages = set()
    upstream_fingerprint = source_fingerprint
    for stage in stages:
        if getattr(switches, stage.name):
            if upstream_fingerprint is None:
                raise StageError(
                    f"{stage.name} needs the stage before it, which is off and stale"
                )
            upstream_fingerprint = run_stage(spark, folder, upstream_fingerprint, stage)
        else:
            log.info("stage %s is switched off", stage.name)
            last_run = _read_stage_manifest(spark, folder, stage.name)
            input_fingerprint = (
                last_run.get("upstream") if stage is stages[0] else upstream_fingerprint
            )
            fingerprint = compute_fingerprint(input_fingerprint, stage.parameters)
            upstream_fingerprint = (
                fingerprint if last_run.get("fingerprint") == fingerprint else None
            )
        if upstream_fingerprint:
            completed_stages.add(stage.name)
    return completed_stages


def run_stage(
    spark: SparkSession,
    folder: str,
    upstream_fingerprint: str,
    stage: Stage,
    always: bool = False,
) -> str:
    """Run a stage if it is stale or ``always`` is set, and return its fingerprint.

    The stage is marked incomplete before it starts, so partial output from an interrupted run is
    never used.
    """
    fingerprint = compute_fingerprint(upstream_fingerprint, stage.parameters)
    if (
        not always
        and _read_stage_manifest(spark, folder, stage.name).get("fingerprint")
        == fingerprint
    ):
        log.info("stage %s is up to date", stage.name)
        return fingerprint
    log.info("running stage %s", stage.name)
    mark_stage_incomplete(spark, folder, stage.name)
    stage.run()
    metadata = {
        "upstream": upstream_fingerprint,
        "parameters": repr(stage.parameters),
        "fingerprint": fingerprint,
    }
    commit_manifest(
        spark, f"{folder}/_stages/{stage.name}", {"state": "finished", **metadata}
    )
    return fingerprint


def save_stage_inputs(
    spark: SparkSession,
    folder: str,
    name: str,
    settings: dict[str, object],
    **inputs: object,
) -> None:
    """Persist a stage's inputs and settings for downstream jobs that resume from its output."""
    serialized_settings = {
        key: asdict(x) if is_dataclass(x) else x for key, x in settings.items()
    }
    serialized_inputs = {key: value and str(value) for key, value in inputs.items()}
    commit_manifest(
        spark,
        f"{folder}/_stages/{name}/inputs",
        {**serialized_inputs, "settings": serialized_settings},
    )


def load_stage_inputs(spark: SparkSession, folder: str, name: str) -> dict:
    return read_latest_manifest(spark, f"{folder}/_stages/{name}/inputs") or {}


def inherit_settings[Settings](
    settings: Settings, inputs: dict, *field_names: str
) -> Settings:
    """Fill any ``field_names`` still at their default with the values from ``load_stage_inputs``."""
    defaults, overrides = type(settings)(), {}
    for field_name, saved_value in inputs.get("settings", {}).items():
        if field_name in field_names and getattr(settings, field_name) == getattr(
            defaults, field_name
        ):
            if isinstance(saved_value, dict):
                nested_fields = {
                    key: tuple(x) if isinstance(x, list) else x
                    for key, x in saved_value.items()
                }
                saved_value = replace(getattr(defaults, field_name), **nested_fields)
            overrides[field_name] = saved_value
    return replace(settings, **overrides)


def sync_prepare_stage[Settings](
    spark: SparkSession,
    folder: str,
    table: str,
    settings: Settings,
    stage_factory: Callable[[Cleaning, str | None], Stage],
) -> tuple[str | None, Settings]:
    """Return the prepared corpus's fingerprint and the settings with its cleaning options applied.

    Reruns the prepare stage on the same source if the files or cleaning options changed, or if the
    last run was interrupted. The fingerprint is None if the stage has never run in ``folder``.
    """
    inputs = load_stage_inputs(spark, folder, "prepare")
    if not inputs:
        return None, inherit_settings(
            settings, load_stage_inputs(spark, folder, "features"), "cleaning"
        )
    if not inputs["raw_dir"] and inputs["table"] != table:
        raise StageError(
            f"{folder} was prepared from {inputs['table']}, not from {table}"
        )
    settings = inherit_settings(settings, inputs, "cleaning")
    source_path = inputs["raw_dir"] or table
    upstream_fingerprint = _read_stage_manifest(spark, folder, "prepare").get(
        "upstream"
    )
    if Location(spark, source_path).exists():
        upstream_fingerprint = fingerprint_files(spark, source_path)
    stage = stage_factory(settings.cleaning, inputs["raw_dir"])
    return run_stage(spark, folder, upstream_fingerprint, stage), settings


def mark_stage_incomplete(spark: SparkSession, folder: str, name: str) -> None:
    """Mark a stage as incomplete. Call this before modifying any of its output in ``folder``."""
    commit_manifest(spark, f"{folder}/_stages/{name}", {"state": "started"})


def compute_fingerprint(upstream_fingerprint: str | None, parameters: object) -> str:
    return hashlib.sha256(
        json.dumps([upstream_fingerprint, repr(parameters)]).encode()
    ).hexdigest()


def import_vocabulary(spark: SparkSession, vocabulary_dir: str, folder: str) -> str:
    """Copy a saved vocabulary to ``folder`` for downstream stages and return its digest."""
    # Checkpoint first, since the source may be the table being overwritten.
    vocabulary_df = checkpoint(spark.read.parquet(str(vocabulary_dir)))
    return _compute_digest(write_parquet(vocabulary_df, f"{folder}/adopted_vocabulary"))


def build_features_stage(
    spark: SparkSession,
    folder: str,
    settings: object,
    write_fn: Callable[[DataFrame | None], None],
) -> Stage:
    """Build the features stage. ``write_fn`` receives the imported vocabulary, or None to fit one."""
    digest = load_stage_inputs(spark, folder, "features").get("vocabulary")
    if digest is None:
        return Stage("features", settings, lambda: write_fn(None))
    path = f"{folder}/adopted_vocabulary"
    return Stage(
        "features", (settings, digest), lambda: write_fn(spark.read.parquet(path))
    )


def save_vocabulary_digest(vocabulary_df: DataFrame, features_path: str) -> None:
    """Save a digest of the vocabulary alongside the features built from it."""
    digest_file = Location(
        vocabulary_df.sparkSession, f"{features_path}/_vocabulary.json"
    )
    digest_file.write_json(_compute_digest(vocabulary_df))


def validate_vocabulary_digest(vocabulary_df: DataFrame, features_path: str) -> None:
    """Raise ``StageError`` unless the features were built with this vocabulary."""
    digest_file = Location(
        vocabulary_df.sparkSession, f"{features_path}/_vocabulary.json"
    )
    if not digest_file.exists() or digest_file.read_json() != _compute_digest(
        vocabulary_df
    ):
        raise StageError(
            f"{features_path} was not made with the vocabulary of this model"
        )


def _read_stage_manifest(spark: SparkSession, folder: str, name: str) -> dict:
    return read_latest_manifest(spark, f"{folder}/_stages/{name}") or {}


def _compute_digest(df: DataFrame) -> str:
    return str(tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first()))
