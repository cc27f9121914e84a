"""Distribution of model artifacts to executors as Spark archives."""

import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from textmon.errors import ModelError
from textmon.sources.storage import Location
from textmon.sources.workspace import get_shared_folder

# Limit the archive size because every executor stores a copy on local disk.
MAX_ARCHIVE_BYTES = 2 * 1024**3


@dataclass(frozen=True)
class DistributedFolder:
    """A handle to a folder that Spark unpacks on each executor before running tasks there."""

    name: str

    def local_path(self) -> Path:
        """Return the path to the unpacked files on the current node."""
        return Path(SparkFiles.get(self.name))


def distribute_folder(spark: SparkSession, folder: str) -> DistributedFolder:
    """Distribute a snapshot of the files under ``folder`` to all executors.

    Only the driver needs access to the folder. The archive is stored in the shared folder, so
    executors that join later or replace lost ones receive the same files.
    """
    source = Location(spark, folder)
    if not source.exists():
        raise ModelError(f"there are no model files in {folder}")
    if (size := source.total_bytes()) > MAX_ARCHIVE_BYTES:
        raise ModelError(
            f"{folder} holds {size} bytes; {MAX_ARCHIVE_BYTES} can be shipped"
        )
    name = f"model-{uuid.uuid4().hex[:12]}.zip"
    archive = Location(spark, f"{get_shared_folder(spark)}/{name}")
    source.zip_into(archive)
    spark.sparkContext.addArchive(archive.uri())
    return DistributedFolder(name)
