"""Tests for idempotent batch tables and the shared scratch directory for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bazaargraph.sources import filesystem
from bazaargraph.sources.batch_tables import BatchLog, UpsertTable
from bazaargraph.sources.scratch import (
    CHECKPOINT_DIR,
    IterationCheckpointer,
    clear_scratch,
    materialize,
    passing_tables,
    get_checkpoint_folder,
)
from tests.support import assert_same_rows


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert log.read().isEmpty()
    assert log.append(spark.range(2), 10)
    assert log.append(spark.range(1), 9)
    assert not log.append(spark.range(5), 10)
    assert_same_rows(log.read(), [(0, 9), (0, 10), (1, 10)])
    assert_same_rows(log.latest(before=10), [(0,)])


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")

    def write_and_fail(staging_path):
        spark.range(3).write.parquet(staging_path)
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        filesystem.write_atomically_if_absent(spark, log.folder(0), write_and_fail)
    assert log.batch_ids() == []
    log.append(spark.range(1), 0)
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0, 0)])


def test_compaction_preserves_values_and_reduces_files_read(spark, tmp_path):
    schema = "id bigint, total bigint, last int"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["id"], {"total": F.sum}, fold_every=2
    )
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6, 7, 8]:
        values = {"total": F.lit(1).cast("long"), "last": F.lit(batch_id)}
        table.upsert(
            spark.range(0, 2 if batch_id < 3 else 1, 1, 1).withColumns(values), batch_id
        )
    for n in range(1, 10):
        assert_same_rows(
            table.read(before=n), [(0, n, n - 1), (1, min(n, 3), min(n, 3) - 1)]
        )
        assert len(table.read(before=n).inputFiles()) == n.bit_count()
    assert table.batch_ids() == [6, 7, 8]
    assert table.has(0) and not table.has(9)
    assert_same_rows(table.changed_by(3), [(0, 1, 3)])


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR) in file


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    initial_state = checkpointer.advance(spark.range(0, 3, 1, 1))
    (file,) = initial_state.inputFiles()
    assert_same_rows(checkpointer.advance(initial_state.filter("id > 1")), [(2,)])
    assert not Path(file.removeprefix("file://")).exists()


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with passing_tables(spark):
        (temp_file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    (retained_file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert [
        Path(f.removeprefix("file://")).exists() for f in (temp_file, retained_file)
    ] == [False, True]


def test_clear_scratch_preserves_directories_of_other_processes(spark):
    other_process_dir = (
        Path(get_checkpoint_folder(spark)) / "bazaargraph-of-another-process"
    )
    other_process_dir.mkdir()
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    clear_scratch(spark)
    assert other_process_dir.exists()
    assert not Path(file.removeprefix("file://")).exists()


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
