"""Ring buffers in Spark's state store, holding the last N items per key since its last reset.

Stateful operators send all new rows for a key to one task, and the keys are skewed: one replica
may receive a third of the traffic. Each scan task therefore drops records that can no longer be in
a window, then salts the rest across ``NUM_SALT_BUCKETS`` buffers per key. Every record in a key's
window is in one of those buffers, so merging them yields the exact window regardless of arrival
order or duplicates.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from textmon.operators.windows import ITEM, RESET, CountWindow
from textmon.sources.storage import Location
from textmon.streaming.runner import StreamOptions, run_stream

# Must not be decreased when resuming a stream from an existing checkpoint.
NUM_SALT_BUCKETS = 8

_MIN_ROWS_PER_TRIM = 50_000


class RingBuffers:
    """Count-based windows over a stream, with state stored in the checkpoint under ``folder``."""

    def __init__(self, records_df: DataFrame, window: CountWindow, folder: str):
        # Use epoch microseconds to avoid session time zone conversion to and from pandas.
        self._records = records_df.withColumn("ts", F.unix_micros("ts"))
        self._window, self._folder = window, folder

    def run(
        self,
        options: StreamOptions,
        publish: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        """Run the stream, passing ``publish`` the retained records of each batch's updated keys.

        ``publish`` must evaluate its DataFrame exactly once, even on replay, because that is what
        commits the buffers to the state store.
        """

        def process_batch(buffered_df: DataFrame, batch_id: int) -> None:
            if publish:
                publish(self._merged(buffered_df), batch_id)
            else:
                buffered_df.count()

        run_stream(
            self._buffered(emit=bool(publish)),
            process_batch,
            self._folder,
            options,
            "update",
        )

    def read(self) -> DataFrame:
        """Read all keys' retained records from the state store as of the last committed batch."""
        spark = self._records.sparkSession
        path = f"{self._folder}/checkpoint"
        if Location(spark, f"{path}/commits/[0-9]*").last_match() is None:
            return self._merged(spark.createDataFrame([], self._records.schema))
        state_df = spark.read.format("statestore").load(path)
        arrays_df = state_df.select("key.*", "value.groupState.*")
        value_cols = self._records.drop(*self._window.keys).columns
        return self._merged(
            arrays_df.select(*self._window.keys, F.inline(F.arrays_zip(*value_cols)))
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        """Merge the salted buffers. Each holds at most one window, so a key fits in one task."""
        records_df = df.select(*self._records.columns).withColumn(
            "ts", F.timestamp_micros("ts")
        )
        return self._window.essentials(records_df.repartition(*self._window.keys))

    def _buffered(self, emit: bool) -> DataFrame:
        keys = self._window.keys
        value_schema = self._records.drop(*self._window.keys).schema
        arrow_schema = to_arrow_schema(value_schema)
        trimmer = _WindowTrimmer((), self._window.record_id, self._window.size)

        def update_state(
            key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            previous = (
                [pa.table(list(state.get), schema=arrow_schema).to_pandas()]
                if state.exists
                else []
            )
            trimmed_pdf = trimmer.trimmed(chain(previous, batches))
            columns = {
                name: trimmed_pdf[name].to_numpy() for name in arrow_schema.names
            }
            arrays = [
                pa.array(columns[f.name], f.type, from_pandas=True)
                for f in arrow_schema
            ]
            state.update(tuple(array.to_pylist() for array in arrays))
            if emit:
                yield pd.DataFrame(columns | dict(zip(keys, key)))

        state_schema = StructType(
            [StructField(f.name, ArrayType(f.dataType)) for f in value_schema]
        )
        grouped = self._dealt().groupBy(*keys, "salt")
        return grouped.applyInPandasWithState(
            update_state,
            self._records.schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )

    def _dealt(self) -> DataFrame:
        """Trim each input partition and assign the remaining records to salt buckets.

        Resets are replicated to all buckets of their key. So is the latest record, to trigger a
        state update in every bucket.
        """
        trimmer = _WindowTrimmer(
            self._window.keys, self._window.record_id, self._window.size
        )

        def trim_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for first_batch in batches:
                trimmed_pdf = trimmer.trimmed(chain([first_batch], batches))
                is_latest = ~trimmed_pdf.duplicated(list(trimmer.keys))
                yield trimmed_pdf.assign(
                    to_all=is_latest | (trimmed_pdf["role"] == RESET)
                )

        output_schema = self._records.withColumn("to_all", F.lit(True)).schema
        hash_salt = F.array(
            F.pmod(F.xxhash64(trimmer.record_id), F.lit(NUM_SALT_BUCKETS))
        )
        salts = F.when(F.col("to_all"), F.lit(list(range(NUM_SALT_BUCKETS)))).otherwise(
            hash_salt
        )
        trimmed_df = self._records.mapInPandas(trim_partition, output_schema)
        return trimmed_df.withColumn("salt", F.explode(salts)).drop("to_all")


@dataclass(frozen=True)
class _WindowTrimmer:
    """Task-local version of ``CountWindow.essentials``. Holds only plain values to be picklable."""

    keys: tuple[str, ...]
    record_id: str
    size: int

    def trimmed(self, batches: Iterable[pd.DataFrame]) -> pd.DataFrame:
        """Return the records to retain, latest first, trimming whenever the buffer size doubles."""
        buffer, threshold = [], _MIN_ROWS_PER_TRIM
        for pdf in batches:
            buffer.append(pdf)
            if sum(map(len, buffer)) >= threshold:
                buffer = [self._essentials(pd.concat(buffer))]
                threshold = max(threshold, 2 * len(buffer[0]))
        return self._essentials(pd.concat(buffer))

    def _essentials(self, pdf: pd.DataFrame) -> pd.DataFrame:
        if not self.keys:
            return self._essentials_of_one_key(pdf)
        deduped = pdf.drop_duplicates(self.record_id)
        ordered = deduped.sort_values(
            ["ts", self.record_id], ascending=False, ignore_index=True
        )
        is_boundary = ordered["role"] != ITEM
        affects_window = ordered["role"].isin([ITEM, RESET])
        groups = is_boundary.groupby(
            [*(ordered[key] for key in self.keys), affects_window], sort=False
        )
        return ordered[
            (groups.cumcount() < self.size) & (groups.cumsum() == is_boundary)
        ]

    def _essentials_of_one_key(self, pdf: pd.DataFrame) -> pd.DataFrame:
        """Trim one key with NumPy, as pandas sort and groupby overhead would dominate per buffer."""
        ids, timestamps, roles = (
            pdf[name].to_numpy() for name in (self.record_id, "ts", "role")
        )
        unique_idx = np.unique(ids, return_index=True)[1]
        # np.lexsort uses the last key as the primary sort key. Nulls sort as oldest.
        sort_keys = [
            key[unique_idx]
            for key in (ids, pd.notna(ids), timestamps, pd.notna(timestamps))
        ]
        sorted_idx = unique_idx[np.lexsort(sort_keys)[::-1]]
        is_reset = roles[sorted_idx] == RESET
        affects_window = is_reset | (roles[sorted_idx] == ITEM)
        in_window = (affects_window.cumsum() <= self.size) & (
            is_reset.cumsum() == is_reset
        )
        is_latest_other = (~affects_window).cumsum() <= min(self.size, 1)
        return pdf.take(
            sorted_idx[np.where(affects_window, in_window, is_latest_other)]
        )
