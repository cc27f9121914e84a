"""Small-file I/O and directory metadata for any file system Spark is configured to use."""

import contextlib
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the default file system."""
        return self._files.makeQualified(self._path).toUri().toString()

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def last_match(self) -> str | None:
        """Expand the path as a glob and return the last match in name order, or None."""
        matches = self._files.globStatus(self._path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def matching_names(self) -> list[str]:
        """Expand the path as a glob and return the base names of the matches."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._path) or ()
        ]

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            )
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write ``content`` as JSON, overwriting any existing file."""
        self._write(self._path, content)

    def publish_json(self, content: Any) -> None:
        """Atomically create a JSON file, failing if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        self._write(temp_path, content)
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path.toString()} was written by another job")

    def zip_into(self, archive: "Location") -> None:
        """Stream all files under this folder into a new ZIP archive, preserving relative paths."""
        root = self._files.makeQualified(self._path).toUri()
        entries = self._files.listFiles(self._path, True)
        out_stream = archive._files.create(archive._path, False)
        with contextlib.closing(
            self._jvm.java.util.zip.ZipOutputStream(out_stream)
        ) as zip_stream:
            while entries.hasNext():
                path = entries.next().getPath()
                name = root.relativize(path.toUri()).getPath() or path.getName()
                zip_stream.putNextEntry(self._jvm.java.util.zip.ZipEntry(name))
                with contextlib.closing(self._files.open(path)) as in_stream:
                    in_stream.transferTo(zip_stream)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def _write(self, path: Any, content: Any) -> None:
        stream = self._files.create(path, True)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()


def read_latest_manifest(spark: SparkSession, folder: str) -> dict | None:
    """Return the latest committed manifest for ``folder``, or None if there is none."""
    latest_path = Location(spark, f"{folder}/_manifests/*.json").last_match()
    return Location(spark, latest_path).read_json() if latest_path else None


def commit_manifest(spark: SparkSession, folder: str, content: dict) -> str:
    """Commit ``content`` as the next manifest revision for ``folder`` and return its path.

    Writers commit only after writing their data, and readers rely solely on the manifest.
    A job that fails midway therefore leaves the previous state intact.
    """
    previous = read_latest_manifest(spark, folder)
    revision = previous["revision"] + 1 if previous else 0
    path = f"{folder}/_manifests/{revision:012d}.json"
    Location(spark, path).publish_json({**content, "revision": revision})
    return path
