"""Upserts into plain Parquet, for clusters without a table format that supports MERGE."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textmon.functions.clock import epoch_day
from textmon.sources.storage import Location, commit_manifest, read_latest_manifest


class UpsertTable:
    """A merge-on-read table in which an upsert replaces all rows for the incoming keys only.

    An upsert writes only the incoming rows, and reads resolve each key to its latest version. The
    table is compacted after ``compact_after`` upserts so that reads do not slow down as history
    accumulates. For a table that grows over time, set ``by_day`` to a timestamp key column; each
    UTC day is then a partition that is read and compacted independently. Assumes a single writer
    at a time and few rows per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 8,
        by_day: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        self._compact_after = compact_after
        self._by_day = by_day
        self._own_parts: set[str] = set()
        self._own_manifests: list[str] = []

    def read(self, days: Iterable[int] | None = None) -> DataFrame:
        """Return the current rows, optionally only for epoch ``days``. Empty before any upsert."""
        paths_by_day = self._manifest()["pieces"]
        selected_days = paths_by_day if days is None else map(str, days)
        return self._merged([paths_by_day.get(day, []) for day in selected_days])

    def days_of(self, df: DataFrame) -> list[int]:
        """Return the distinct day partitions of ``df``, as days since the epoch."""
        return [
            day for (day,) in df.select(epoch_day(self._by_day)).distinct().collect()
        ]

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return self._manifest()["version"] + 1

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Atomically upsert ``df``, keeping only the columns in the table schema.

        Streams pass their batch ID as ``version``, which makes a replayed batch a no-op.
        """
        manifest = self._manifest()
        version = manifest["version"] + 1 if version is None else version
        if version <= manifest["version"]:
            return
        df = df.select(*StructType.fromDDL(self._schema).names)
        previous = manifest["pieces"]
        updated = {
            day: paths
            for day, paths in previous.items()
            if len(paths) < self._compact_after
        }
        if to_compact := [previous[day] for day in previous.keys() - updated.keys()]:
            df = df.unionByName(
                self._merged(to_compact).join(df, self._keys, "left_anti")
            )
        for day, path in self._write(df, version).items():
            updated[day] = [*updated.get(day, []), path]
        new_manifest = {"version": version, "pieces": updated}
        self._own_manifests.append(
            commit_manifest(self._spark, self._folder, new_manifest)
        )
        # Retain the previous version for in-flight readers.
        self._tidy_up(
            [
                path
                for paths in (*previous.values(), *updated.values())
                for path in paths
            ]
        )

    def _write(self, df: DataFrame, version: int) -> dict[str, str]:
        """Write a new part directory and return the relative path of each day partition in it."""
        part = f"part-{version:08d}-{uuid.uuid4().hex[:8]}"
        df = df.withColumn("_version", F.lit(version).cast("long"))
        path = self._path(part)
        self._own_parts.add(part)
        if self._by_day is None:
            df.write.parquet(path)
            return {"all": part}
        df.withColumn("_day", epoch_day(self._by_day)).write.parquet(
            path, partitionBy="_day"
        )
        partition_names = Location(self._spark, f"{path}/_day=*").matching_names()
        return {
            name.removeprefix("_day="): f"{part}/{name}" for name in partition_names
        }

    def _tidy_up(self, retained_paths: list[str]) -> None:
        """Delete obsolete parts and manifests written by this instance, never by earlier runs."""
        for part in self._own_parts - {
            path.partition("/")[0] for path in retained_paths
        }:
            Location(self._spark, self._path(part)).remove()
            self._own_parts.remove(part)
        while len(self._own_manifests) > 2:
            Location(self._spark, self._own_manifests.pop(0)).remove()

    def _manifest(self) -> dict:
        return read_latest_manifest(self._spark, self._folder) or {
            "version": -1,
            "pieces": {},
        }

    def _path(self, relative_path: str) -> str:
        return f"{self._folder}/{relative_path}"

    def _merged(self, partition_paths: list[list[str]]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, _version bigint")
        df = reader.parquet(
            *[self._path(path) for paths in partition_paths for path in paths]
        )
        max_versions = max(map(len, partition_paths), default=0)
        if max_versions == 0:
            # Lets the optimizer eliminate joins against a table that is still empty.
            df = df.limit(0)
        elif max_versions > 1:
            version_window = Window.partitionBy(*self._keys).orderBy(F.desc("_version"))
            df = df.withColumn("_age", F.rank().over(version_window)).filter("_age = 1")
        return df.drop("_version", "_age")
