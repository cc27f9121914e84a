"""Streaming test helpers for batching input, injecting failures and feeding running queries."""

import contextlib
import itertools
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support.tables import read_deduplicated_feed, read_table_rows, write_table
from textmon.sources.storage import Location
from textmon.sources.tables import SCHEMAS
from textmon.streaming.runner import StreamOptions

ONE_FILE_PER_BATCH = StreamOptions(max_files_per_batch=1)


def make_out_of_order_batches(data_dir, table):
    """Split a table into three batches with late rows and duplicates across batches."""
    rows = read_table_rows(data_dir, table)
    random.Random(0).shuffle(rows)
    return table, [rows[start::3] for start in range(3)]


def make_ordered_batches(data_dir, table, is_batch_boundary):
    """Split a feed into three time-ordered batches; consecutive batches overlap by one row."""
    rows = read_deduplicated_feed(data_dir, table)
    boundaries = [index for index, row in enumerate(rows) if is_batch_boundary(row)]
    first = boundaries[len(boundaries) // 3]
    second = boundaries[2 * len(boundaries) // 3]
    return table, [rows[: first + 1], rows[first : second + 1], rows[second:]]


def write_input_batches(inbox, table, deliveries):
    """Write one file per batch, with increasing modification times to set the arrival order."""
    for index, rows in enumerate(deliveries):
        arrival_time = time.time() - 100 + index
        os.utime(write_table(inbox, table, rows), (arrival_time, arrival_time))


def run_with_stops(spark, inbox, out, job, data_dir, table, deliveries):
    """Run a job over three batches, injecting a failure and restarting in each of the last two.

    The first failure occurs before any of the batch's output is committed. The second occurs after
    all output is committed but before Spark records the batch as complete in its checkpoint.
    """
    write_input_batches(inbox, table, deliveries)
    for name in set(SCHEMAS) - {table}:
        (inbox / f"{name}.parquet").symlink_to(Path(data_dir) / f"{name}.parquet")
    attempts = itertools.count()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def inject_failure(*_):
        raise InterruptedError("stopped on purpose")

    def foreach_batch_with_failures(writer, process_batch):
        def process_or_fail(batch_df, batch_id):
            attempt = next(attempts)
            with pytest.MonkeyPatch.context() as patch:
                if attempt == 1:
                    patch.setattr(Location, "publish_json", inject_failure)
                process_batch(batch_df, batch_id)
            if attempt in (1, 3):
                inject_failure()

        return original_foreach_batch(writer, process_or_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failures)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job(spark, str(inbox), str(out), ONE_FILE_PER_BATCH)
        return job(spark, str(inbox), str(out), ONE_FILE_PER_BATCH)


def read_state_store(spark, out, batch_id):
    """Read the contents of Spark's state store after the given batch."""
    return (
        spark.read.format("statestore")
        .option("batchId", batch_id)
        .load(f"{out}/checkpoint")
    )


@contextlib.contextmanager
def polling(spark, data_dir, table, job, *arguments, **settings):
    """Run a streaming job in the background.

    Yield a function that writes rows and waits for them to be processed, and the job's future.
    """

    def send_rows(*rows):
        path = write_table(data_dir / "staging", table, rows)
        (data_dir / f"{table}.parquet" / path.name).hardlink_to(path)
        for _ in range(2):
            query.processAllAvailable()

    (data_dir / f"{table}.parquet").mkdir()
    with ThreadPoolExecutor() as pool:
        options = StreamOptions(poll_seconds=1)
        future = pool.submit(
            job, spark, str(data_dir), *arguments, options=options, **settings
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            yield send_rows, future
        finally:
            query.stop()
