"""Append-only Parquet tables partitioned by event time."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textmon.functions.clock import MICROS_PER_HOUR, TimeRange, ceil_epoch_hour
from textmon.operators import lookups
from textmon.sources.storage import Location

# Maximum number of IDs to look up with an IN filter that can be pushed down to Parquet Bloom filters.
MAX_PROBED_IDS = 1000


class HourlyPartitionedTable:
    """A table partitioned into ``hour=N`` folders by event time ``ts``, even for late-arriving rows.

    N is the number of hours from the epoch to the end of that hour. Only the required partitions
    are listed, so read cost does not grow with the table's history. Files are sorted by time and
    have a Bloom filter on the first ``ids`` column, which must be an integer. Rows with the same
    ``ids`` are duplicates and therefore have the same ``ts``. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        ids: Sequence[str],
    ):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._ids = list(ids)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def hours(self) -> list[int]:
        partition_names = Location(self._spark, self._path("*")).matching_names()
        return sorted(int(name.removeprefix("hour=")) for name in partition_names)

    def read(self, period: TimeRange = TimeRange()) -> DataFrame:
        """Read the rows in ``period``, scanning only the partitions that overlap it."""

        def overlaps_period(hour: int) -> bool:
            return period.overlaps((hour - 1) * MICROS_PER_HOUR, hour * MICROS_PER_HOUR)

        return self._read_hours(filter(overlaps_period, self.hours())).filter(
            period.holds("ts")
        )

    def find(self, ids: Iterable[int], period: TimeRange = TimeRange()) -> DataFrame:
        """Look up rows by ID, using Bloom filters to skip row groups with no match."""
        return self.read(period).filter(self._is_among(ids))

    def newest(self) -> int | None:
        """Return the latest ``ts`` in epoch microseconds, or None if the table is empty."""
        for hour in reversed(self.hours()):
            (max_ts,) = self._read_hours([hour]).agg(F.unix_micros(F.max("ts"))).first()
            if max_ts is not None:
                return max_ts
        return None

    def without_stored(self, df: DataFrame, among: Column | bool = True) -> DataFrame:
        """Anti-join ``df`` against the stored rows, optionally filtered by the ``among`` predicate.

        Reads only the ID columns of the partitions that ``df`` overlaps. Unless ``df`` is large,
        only matching IDs are shuffled.
        """
        hour_col = ceil_epoch_hour("ts")
        stored_hours = set(self.hours())
        counts_by_hour = (
            dict(df.groupBy(hour_col).count().collect()) if stored_hours else {}
        )
        overlapping_hours = sorted(stored_hours & counts_by_hour.keys())
        if not overlapping_hours:
            return df
        stored_df = self._read_hours(overlapping_hours).filter(F.lit(among))
        lookup_ids_df = df.filter(hour_col.isin(overlapping_hours)).select(self._ids[0])
        n_lookup_ids = sum(map(counts_by_hour.get, overlapping_hours))
        if n_lookup_ids <= MAX_PROBED_IDS:
            stored_df = stored_df.filter(
                self._is_among(row_id for (row_id,) in lookup_ids_df.collect())
            )
        elif n_lookup_ids * lookups.ROW_OVERHEAD_BYTES <= lookups.MAX_BROADCAST_BYTES:
            stored_df = stored_df.join(F.broadcast(lookup_ids_df), self._ids[0], "semi")
        return df.join(stored_df, self._ids, "anti").select(*df.columns)

    def append(self, df: DataFrame) -> None:
        """Append rows, range-partitioning by time so a skewed hour is written by multiple tasks."""
        repartitioned_df = self._completed(df.repartitionByRange("ts", *self._ids))
        sorted_df = repartitioned_df.withColumn(
            "hour", ceil_epoch_hour("ts")
        ).sortWithinPartitions("hour", "ts")
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{self._ids[0]}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            f"parquet.bloom.filter.candidates.number#{self._ids[0]}": 10,
        }
        sorted_df.write.options(**bloom_filter_options).parquet(
            self._folder, "append", partitionBy="hour"
        )

    def _completed(self, df: DataFrame) -> DataFrame:
        """Select the columns to store. Runs after the shuffle, so add derived columns here."""
        return df.select(*self._schema.names)

    def _is_among(self, ids: Iterable[int]) -> Column:
        id_literals = ", ".join(f"{int(row_id)}L" for row_id in ids)
        return F.expr(f"{self._ids[0]} IN ({id_literals or 'NULL'})")

    def _read_hours(self, hours: Iterable[int]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(self._path, hours))

    def _path(self, hour: int | str) -> str:
        return f"{self._folder}/hour={hour}"
