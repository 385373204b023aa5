"""Replay a stored table to streaming jobs in arrival order, even as it grows between runs.

Each run picks up the files not ingested by earlier runs as one incremental *load*. A load's rows
are partitioned into steps, each a folder with any number of files. Once the previous step has been
processed, a single rename moves the next into the watched folder, making it one micro-batch.

    load=N/files/          manifest of the load's source files
    load=N/steps/step=K/   pending rows
    released/N-K/          rows released to the streams
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaargraph.operators.joins import broadcast_if_small
from bazaargraph.operators.ordering import with_preceding_max, with_row_number
from bazaargraph.sources import filesystem
from bazaargraph.sources.landing import MAX_FILES, decode_events, split_file_lines
from bazaargraph.sources.scratch import cached
from bazaargraph.sources.tables import (
    get_target_batch_bytes,
    empty_table,
    read_table,
    stream_table,
)

# Tie-breaker column of each table for rows with the same ``landed_at``.
_TIEBREAK_COLUMNS = {"market_events": "file_id", "event_files": "file_name"}

_FILE_PATH_COLUMN = "_metadata.file_path"
_FILE_MTIME_COLUMN = "_metadata.file_modification_time"


def _list_partition_values(
    spark: SparkSession, folder: str, partition_col: str
) -> list[int]:
    partitions = filesystem.list_child_names(spark, folder, f"{partition_col}=*")
    return sorted(
        int(partition.removeprefix(f"{partition_col}=")) for partition in partitions
    )


def _is_ordered_by_arrival(files: DataFrame) -> bool:
    """Return whether each file is newer than the previous one and contains only later arrivals."""
    with_timestamps = files.withColumn("mark", F.struct("age", "last"))
    with_previous = with_preceding_max(
        with_timestamps, ["age", "path"], "mark", "previous"
    )
    is_ordered = (F.col("age") > F.col("previous.age")) & (
        F.col("first") > F.col("previous.last")
    )
    return with_previous.filter(~is_ordered).isEmpty()


class Replay:
    """Streams a table's ``fields`` in ``landed_at`` order, in batches sized to ``max_files`` files.

    Without ``max_files``, batches are sized to the cluster. If the initial load's files are already
    in order, they are streamed in place instead of being copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        fields: Sequence[str],
        folder: str,
        max_files: int | None = None,
    ) -> None:
        self._spark = spark
        self._source = data_dir, table_name
        self._order = ["landed_at", _TIEBREAK_COLUMNS[table_name]]
        self._columns = [*self._order, *fields]
        self._folder = folder
        self._max_files = max_files
        self._table = read_table(spark, data_dir, table_name)
        filesystem.make_folder(spark, f"{folder}/released")
        self._take_new_files()

    def _steps(self, df: DataFrame, n_rows: int, n_steps: int) -> DataFrame:
        """Assign each row of a load to a ``step``."""
        if n_steps == 1:
            return df.withColumn("step", F.lit(0))
        step = F.floor((F.col("position") - 1) / math.ceil(n_rows / n_steps))
        return with_row_number(df, (), self._order, "position").withColumn("step", step)

    def _stays_in_place(self, files: DataFrame, n_steps: int) -> bool:
        """Return whether the initial load can use Spark's default oldest-file-first order."""
        return n_steps == 1 or _is_ordered_by_arrival(files)

    def _take_new_files(self) -> None:
        load_ids = _list_partition_values(self._spark, self._folder, "load")
        metadata = self._table.select(
            _FILE_PATH_COLUMN, "_metadata.file_size", _FILE_MTIME_COLUMN, "landed_at"
        )
        files = metadata.toDF("path", "size", "age", "landed_at").groupBy(
            "path", "size", "age"
        )
        files = files.agg(
            F.count("*").alias("n_rows"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
        ingested_files = empty_table(self._spark, files.schema)
        if load_ids:
            ingested_files = self._spark.read.schema(files.schema).parquet(
                f"{self._folder}/load=*/files"
            )
        with cached(
            files.join(ingested_files, ["path", "size"], "left_anti")
        ) as new_files:
            if load_ids and (
                modified_file := new_files.join(
                    ingested_files, "path", "left_semi"
                ).first()
            ):
                raise ValueError(
                    f"{modified_file.path} has been rewritten since it was replayed"
                )
            self._store_load(new_files, len(load_ids))

    def _store_load(self, files: DataFrame, load_id: int) -> None:
        n_files, n_rows, n_bytes, min_mtime = files.agg(
            F.count("*"), F.sum("n_rows"), F.sum("size"), F.min(F.unix_micros("age"))
        ).first()
        if not n_files:
            return
        estimated_steps = (
            n_files / self._max_files
            if self._max_files
            else n_bytes / get_target_batch_bytes(self._spark)
        )

        def write_load(staging_folder: str) -> None:
            files.write.parquet(f"{staging_folder}/files")
            if load_id == 0 and self._stays_in_place(files, math.ceil(estimated_steps)):
                return
            load_df = (
                self._table.filter(
                    F.col(_FILE_MTIME_COLUMN) >= F.timestamp_micros(F.lit(min_mtime))
                )
                .select(*self._columns, F.col(_FILE_PATH_COLUMN).alias("path"))
                .join(
                    broadcast_if_small(files.select("path"), n_files),
                    "path",
                    "left_semi",
                )
            )
            steps_df = self._steps(
                load_df.drop("path"), n_rows, math.ceil(estimated_steps)
            )
            steps_df.select(*self._columns, "step").write.partitionBy("step").parquet(
                f"{staging_folder}/steps"
            )

        filesystem.write_atomically_if_absent(
            self._spark, f"{self._folder}/load={load_id}", write_load
        )

    def _released(self, **options: object) -> DataFrame:
        reader = self._spark.readStream.schema(
            self._table.select(*self._columns).schema
        )
        return reader.options(recursiveFileLookup=True, **options).parquet(
            f"{self._folder}/released"
        )

    def stream(self) -> DataFrame:
        """Return a stream to consume while ``feed`` runs. Multiple jobs may each create one."""
        initial_load_folder = f"{self._folder}/load=0"
        if filesystem.list_child_names(self._spark, initial_load_folder) != ["files"]:
            return self._released()
        files = self._spark.read.schema("path string").parquet(
            f"{initial_load_folder}/files"
        )
        in_place_stream = (
            stream_table(self._spark, *self._source, self._max_files)
            .select(*self._columns, F.col(_FILE_PATH_COLUMN).alias("path"))
            .join(files, "path", "left_semi")
        )
        return in_place_stream.drop("path").union(self._released())

    def feed(self, wait_until_processed: Callable[[], None]) -> None:
        """Release pending steps in order, waiting for each to be processed before the next."""
        wait_until_processed()
        for load_id in _list_partition_values(self._spark, self._folder, "load"):
            steps_folder = f"{self._folder}/load={load_id}/steps"
            for step in _list_partition_values(self._spark, steps_folder, "step"):
                released_folder = f"{self._folder}/released/{load_id}-{step}"
                filesystem.rename(
                    self._spark, f"{steps_folder}/step={step}", released_folder
                )
                wait_until_processed()


class DailyReplay(Replay):
    """Streams stored events with one micro-batch per ``landed_at`` date in each load."""

    def __init__(
        self, spark: SparkSession, data_dir: str, fields: Sequence[str], folder: str
    ) -> None:
        super().__init__(spark, data_dir, "market_events", fields, folder)

    def _steps(self, df: DataFrame, n_rows: int, n_steps: int) -> DataFrame:
        return df.withColumn("step", F.unix_date(F.col("landed_at").cast("date")))

    def _stays_in_place(self, files: DataFrame, n_steps: int) -> bool:
        return False


class LandingReplay(Replay):
    """Streams decoded events from the landing files stored in the ``event_files`` table."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        max_files: int = MAX_FILES,
    ) -> None:
        super().__init__(spark, data_dir, "event_files", ["content"], folder, max_files)

    def stream(self) -> DataFrame:
        return decode_events(split_file_lines(super().stream()))


class BacklogReplay(LandingReplay):
    """Releases each load all at once, as ``n_batches * max_files`` files.

    The stream is then rate-limited only by its own ``maxFilesPerTrigger``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        max_files: int,
        n_batches: int,
    ) -> None:
        self._n_files = n_batches * max_files
        super().__init__(spark, data_dir, folder, max_files)

    def _steps(self, df: DataFrame, n_rows: int, n_steps: int) -> DataFrame:
        return df.repartitionByRange(self._n_files, *self._order).withColumn(
            "step", F.lit(0)
        )

    def _stays_in_place(self, files: DataFrame, n_steps: int) -> bool:
        return False

    def _released(self, **options: object) -> DataFrame:
        return super()._released(maxFilesPerTrigger=self._max_files, **options)
