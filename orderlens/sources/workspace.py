"""Working folders on storage shared by all executors, so intermediate data survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.folders import Folder, join

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]

_FOLDER_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose one machine is the whole cluster, falls back to a temporary folder, which
    lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_folder or _temporary_folder(sc.master))
    return configured_folder or sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors of {master} can reach"
        )
    folder = tempfile.mkdtemp(prefix="orderlens-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return join(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new folder for intermediate tables and delete it on exit."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        Folder(spark, folder).remove()


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame to Parquet and reads it back. The files are deleted on exit."""
    with scratch_folder(spark, purpose) as folder:

        def materialize(rows: DataFrame) -> DataFrame:
            path = join(folder, uuid.uuid4().hex)
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputation when a plan reuses them or iterates."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist on exit. Unlike staging to files, this preserves partitioning.

    Cached partitions are recomputed after executor loss, so the DataFrame must be deterministic.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
