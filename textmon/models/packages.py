"""Model packages: self-contained directories storing a model that maps text to a probability."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from textmon.errors import ModelError
from textmon.sources.bundles import Bundle, load_bundle, save_bundle

SIGNATURE = {"inputs": {"text": "string"}, "outputs": {"probability": "double"}}


def save_package(
    path: str, task: str, tables: Mapping[str, DataFrame], settings: dict, force: bool
) -> None:
    """Write a model package. If one exists, fail without overwriting it unless ``force`` is set."""
    spark = next(iter(tables.values())).sparkSession
    metadata = {"task": task, "signature": SIGNATURE, **settings}
    save_bundle(spark, Bundle(tables, metadata), path, replace=force)


def load_package(spark: SparkSession, path: str, task: str) -> Bundle:
    package = load_bundle(spark, path)
    if package is None or package.settings.get("task") != task:
        raise ModelError(f"there is no {task} model in {path}")
    return package


def resolve_text_column(df: DataFrame) -> str:
    """Return the name of the column to score: ``text`` if present, otherwise the first column."""
    return "text" if "text" in df.columns else df.columns[0]
