"""The event table: deduplicated log entries, partitioned hourly by event time."""

import logging
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.clock import (
    MICROS_PER_HOUR,
    Instant,
    TimeRange,
    epoch_micros,
    ceil_epoch_hour,
)
from textmon.operators.logs import LOG_COLUMNS, STORED_FIELDS, add_event_fields
from textmon.sources.hourly import HourlyPartitionedTable
from textmon.sources.storage import Location, commit_manifest, read_latest_manifest
from textmon.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

EXTRACTED_FIELDS = {
    **dict.fromkeys(
        ("service", "event", "status", "level", "metric", "detector"), "string"
    ),
    "sample_size": "bigint",
    **dict.fromkeys(("p_value", "threshold"), "double"),
}

# Hourly partitions created by this run, keyed by store folder.
_written_hours: defaultdict[str, set[int]] = defaultdict(set)


class LogStore(HourlyPartitionedTable):
    """Stores the log columns, ``is_event``, and the ``EXTRACTED_FIELDS`` of JSON events.

    Loads are deduplicated against the table itself, so no separate state is needed. Loading is
    idempotent: a batch may be replayed, even after a partial failure, and may overlap with others.
    """

    def __init__(self, spark: SparkSession, folder: str):
        fields = [f"{name} {data_type}" for name, data_type in EXTRACTED_FIELDS.items()]
        schema = ", ".join([SCHEMAS["container_logs"], *fields, "is_event boolean"])
        super().__init__(spark, folder, schema, ["entry_id"])

    def hours(self) -> list[int]:
        last_expired_hour = self._last_expired()
        return [
            hour
            for hour in super().hours()
            if last_expired_hour is None or hour > last_expired_hour
        ]

    def entries(self, period: TimeRange = TimeRange()) -> DataFrame:
        """Return the log entries in ``period`` for use with selectors.

        Predicates on extracted fields are pushed down to the Parquet reader, and the raw log lines
        are read only when something else is needed from them.
        """
        return self.read(period).select(
            *LOG_COLUMNS, F.struct(*EXTRACTED_FIELDS).alias(STORED_FIELDS)
        )

    def load(self, logs_df: DataFrame) -> None:
        """Append normalized log rows, skipping those that are already stored or expired."""
        if (last_expired_hour := self._last_expired()) is not None:
            logs_df = logs_df.filter(ceil_epoch_hour("ts") > last_expired_hour)
        existing_hours = self.hours()
        self.append(self.without_stored(logs_df.select(*LOG_COLUMNS)).distinct())
        _written_hours[self._folder] |= set(self.hours()).difference(existing_hours)

    def expire(self, cutoff: Instant) -> None:
        """Permanently expire the partitions that end at or before ``cutoff``.

        Partitions are hidden from readers first, then those created by this run are deleted. Those
        from other runs are never deleted; ``left_over`` lists them for storage-level cleanup.
        """
        cutoff_hour = epoch_micros(cutoff) // MICROS_PER_HOUR
        last_expired_hour = self._last_expired()
        if last_expired_hour is not None and cutoff_hour <= last_expired_hour:
            return
        commit_manifest(self._spark, self._folder, {"last_expired_hour": cutoff_hour})
        for hour in sorted(
            hour for hour in _written_hours[self._folder] if hour <= cutoff_hour
        ):
            Location(self._spark, self._path(hour)).remove()
            _written_hours[self._folder].remove(hour)
        if orphaned_paths := self.left_over():
            log.warning(
                "%d expired hours of earlier runs lie in %s",
                len(orphaned_paths),
                self._folder,
            )

    def left_over(self) -> list[str]:
        """Return the paths of expired partitions that still exist but are no longer read."""
        return [
            self._path(hour)
            for hour in sorted(set(super().hours()) - set(self.hours()))
        ]

    def _completed(self, df: DataFrame) -> DataFrame:
        return add_event_fields(df, list(EXTRACTED_FIELDS), flag="is_event")

    def _last_expired(self) -> int | None:
        return (read_latest_manifest(self._spark, self._folder) or {}).get(
            "last_expired_hour"
        )
