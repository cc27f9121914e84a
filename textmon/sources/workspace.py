"""The shared folder used for checkpoints and as the default location for job output."""

import atexit
import functools
import logging
import shutil
import tempfile
import uuid

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_mode_folder()


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this run in the shared folder."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    _ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_rdd(rdd: RDD) -> RDD:
    """Eagerly checkpoint an RDD, preserving its partitioning. Call this before any job uses it."""
    _ensure_checkpoint_folder(SparkSession.active())
    rdd.checkpoint()
    rdd.count()
    return rdd


def _ensure_checkpoint_folder(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


@functools.cache
def _get_local_mode_folder() -> str:
    folder = tempfile.mkdtemp(prefix="textmon-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    log.warning(
        "output that is given no folder goes to %s, which is deleted at exit", folder
    )
    return folder
