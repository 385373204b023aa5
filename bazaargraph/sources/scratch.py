"""Intermediate tables, stored in the shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.session import is_local
from bazaargraph.sources.filesystem import resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_OWN_NAME = f"bazaargraph-{uuid.uuid4().hex}"

# Default output folder for ``materialize`` inside a ``passing_tables`` block.
_temp_folder: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bazaargraph-"))
    return sc.getCheckpointDir()


def _get_process_folder(spark: SparkSession) -> str:
    return f"{get_checkpoint_folder(spark)}/{_OWN_NAME}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's scratch folder."""
    return f"{_get_process_folder(spark)}/{label}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folder, invalidating any unsaved results."""
    fs, process_folder = resolve_hadoop_path(spark, _get_process_folder(spark))
    fs.delete(process_folder, True)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage. Pass a new ``folder`` to retain the data.

    Uses Parquet rather than ``checkpoint()`` so downstream plans see the table's actual size.
    A checkpoint would propagate a join size estimate that grows with every iteration.
    """
    if not folder and (temp_folder := _temp_folder.get()):
        folder = f"{temp_folder}/{uuid.uuid4().hex}"
    return _store(rows, folder or new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's temporary tables on exit, so long-running streams do not leak storage."""
    folder = new_scratch_path(spark, "passing")
    token = _temp_folder.set(folder)
    try:
        yield
    finally:
        _temp_folder.reset(token)
        fs, path = resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


class IterationCheckpointer:
    """Checkpoints each iteration's state, deleting the previous one after the write succeeds."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, invalidating the DataFrame returned by the previous call."""
        folder = new_scratch_path(rows.sparkSession, "state")
        state_df = _store(rows, folder)
        if self._folder:
            fs, previous_path = resolve_hadoop_path(rows.sparkSession, self._folder)
            fs.delete(previous_path, True)
        self._folder = folder
        return state_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
