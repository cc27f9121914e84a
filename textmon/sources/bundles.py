"""Bundles: folders of tables and their settings that are replaced atomically."""

import uuid
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textmon.sources.storage import Location, commit_manifest, read_latest_manifest

# Subfolders written by this run, keyed by bundle folder, oldest first.
_written_paths: defaultdict[str, list[str]] = defaultdict(list)


@dataclass(frozen=True)
class Bundle:
    """A model package or a monitoring reference: named tables plus JSON settings."""

    tables: Mapping[str, DataFrame]
    settings: dict


def save_bundle(
    spark: SparkSession, bundle: Bundle, folder: str, replace: bool = False
) -> None:
    """Write ``bundle`` to ``folder``, overwriting an existing bundle only if ``replace`` is set.

    Tables are written to a new subfolder and the manifest is committed last, so the swap is atomic
    for readers and jobs that already loaded the old bundle keep working.
    """
    if not replace and read_latest_manifest(spark, folder):
        raise FileExistsError(f"{folder} is in use; replacing it has to be asked for")
    subfolder = f"tables-{uuid.uuid4().hex[:12]}"
    tables = {}
    for name, df in bundle.tables.items():
        tables[name] = {"path": f"{subfolder}/{name}", "schema": df.schema.jsonValue()}
        df.write.parquet(f"{folder}/{subfolder}/{name}")
    commit_manifest(spark, folder, {"settings": bundle.settings, "tables": tables})
    _written_paths[folder].append(subfolder)


def remove_superseded_tables(spark: SparkSession, folder: str) -> None:
    """Delete the tables that this run wrote to ``folder`` and has since replaced.

    Tables written by other runs are never deleted; once replaced, they are invisible to readers.
    """
    while len(_written_paths[folder]) > 1:
        Location(spark, f"{folder}/{_written_paths[folder].pop(0)}").remove()


def load_bundle(spark: SparkSession, folder: str) -> Bundle | None:
    """Load the bundle in ``folder``, or return None if no bundle has been committed."""
    manifest = read_latest_manifest(spark, folder)
    if manifest is None:
        return None
    tables = {}
    for name, table in manifest["tables"].items():
        reader = spark.read.schema(StructType.fromJson(table["schema"]))
        tables[name] = reader.parquet(f"{folder}/{table['path']}")
    return Bundle(tables, manifest["settings"])
