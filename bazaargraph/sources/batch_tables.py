"""File-backed tables with idempotent writes: each batch id is applied exactly once."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bazaargraph.sources import filesystem
from bazaargraph.sources.tables import empty_table

# Batch id reserved for a table's initial state. Streaming batch ids start at 0.
INITIAL_BATCH_ID = -1

# Row limit per Parquet page in a clustered table. A page is the smallest unit a read can fetch.
PAGE_ROWS = 100


class BatchLog:
    """An append-only table with one ``batch_id=N`` partition per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._format = file_format
        self._options = dict(options or {})
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def folder(self, batch_id: int) -> str:
        """Return the batch's partition path, whether or not it exists."""
        return f"{self._path}/batch_id={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch exists."""
        return filesystem.exists(self._spark, self.folder(batch_id))

    def batch_ids(self, before: int | None = None) -> list[int]:
        """List the stored batch ids in ascending order, optionally only those below ``before``."""
        names = filesystem.list_child_names(self._spark, self._path, "batch_id=*")
        stored_ids = sorted(int(name.removeprefix("batch_id=")) for name in names)
        return [
            batch_id for batch_id in stored_ids if before is None or batch_id < before
        ]

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch atomically. If it already exists, change nothing and return False."""
        writer = (
            df.select(*self.schema.names)
            .write.format(self._format)
            .options(**self._options)
        )
        return filesystem.write_atomically_if_absent(
            self._spark, self.folder(batch_id), writer.save
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        if batch_ids is None:
            paths = [self._path] if self.batch_ids() else []
        else:
            paths = [self.folder(batch_id) for batch_id in batch_ids]
        if not paths:
            return empty_table(self._spark, schema)
        return self._spark.read.load(
            paths, self._format, schema, basePath=self._path, **self._options
        )

    def hand_over(self, batch_id: int, target: "BatchLog") -> None:
        """Move a stored batch into another log."""
        filesystem.make_folder(self._spark, target._path)
        filesystem.rename(self._spark, self.folder(batch_id), target.folder(batch_id))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, optionally the latest with an id below ``before``."""
        return self.read(self.batch_ids(before)[-1:]).drop("batch_id")


def newest(name: str) -> Column:
    """Return the column's value from the key's latest batch. This is the default merge rule."""
    return F.max_by(name, "batch_id")


class _CompactionTier(NamedTuple):
    """The logs of one compaction tier. Batches compacted into the next tier are later retired."""

    live: BatchLog
    retired: BatchLog


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with batch size, not table size.

    Batches are append-only and contain at most one row per key. Reads combine the rows of each
    key using ``merge``, which maps a column to its aggregate function (``newest`` by default).
    Without ``keys``, all rows are kept.

    Tiered compaction keeps reads fast: every ``fold_every`` batches in a tier are compacted into
    one batch in the next tier, so each row is rewritten only a few times. The input batches move
    to ``retired/`` at the next compaction to keep directory listings small. That folder is only
    needed for time travel reads and may be expired.

    Files are sorted by the ``cluster_by`` column so that filters on it can skip most Parquet pages.
    """

    _N_TIERS = 5

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]] | None = None,
        fold_every: int = 16,
        cluster_by: str | None = None,
    ) -> None:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        options = (
            {"parquet.page.row.count.limit": str(PAGE_ROWS)} if cluster_by else None
        )

        def make_log(name: str) -> BatchLog:
            return BatchLog(spark, f"{path}/{name}", schema, options=options)

        names = ["changes", *(f"folded-{tier}" for tier in range(1, self._N_TIERS))]
        self._tiers = [
            _CompactionTier(make_log(name), make_log(f"retired/{name}"))
            for name in names
        ]
        self._changes = self._tiers[0].live
        self._keys = keys
        self._merge = merge or {}
        self._fold_every = fold_every
        self._cluster_by = cluster_by

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been applied.

        Batches arrive in order, so all ids up to the last compaction count as applied, even if
        their batches have been retired.
        """
        if self._changes.has(batch_id):
            return True
        return batch_id <= max(
            self._tiers[1].live.batch_ids(), default=INITIAL_BATCH_ID - 1
        )

    def batch_ids(self) -> list[int]:
        """List the ids of applied batches that are not yet retired, in ascending order."""
        return self._changes.batch_ids()

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        log = self._changes if self._changes.has(batch_id) else self._tiers[0].retired
        return log.read([batch_id]).drop("batch_id")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it has already been applied."""
        if self.has(batch_id):
            return
        self._changes.append(self._clustered(df), batch_id)
        if (batch_id + 1) % self._fold_every:
            return
        for tier, next_tier in pairwise(self._tiers):
            pending_ids = self._unfolded()[tier.live]
            if len(pending_ids) < self._fold_every:
                break
            merged = self._folded(tier.live.read(pending_ids))
            if self._cluster_by:
                merged = merged.repartitionByRange(
                    self._cluster_by, F.hash(*merged.columns)
                )
            next_tier.live.append(self._clustered(merged), batch_id)
            for compacted_id in tier.live.batch_ids(before=pending_ids[0]):
                tier.live.hand_over(compacted_id, tier.retired)

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just prior to batch ``before``.

        ``prefilter`` filters the stored rows before the merge shuffle. If it keeps any row for a
        key, it must keep all other rows that affect that key's merged value.
        """
        ids_by_log = self._unfolded(before)
        dfs = [
            log.read(batch_ids) for log, batch_ids in ids_by_log.items() if batch_ids
        ]
        df = reduce(DataFrame.unionByName, dfs or [self._changes.read([])])
        if prefilter:
            df = prefilter(df)
        if sum(map(len, ids_by_log.values())) > 1:
            df = self._folded(df)
        return df.select(*self._changes.schema.names)

    def _unfolded(self, before: int | None = None) -> dict[BatchLog, list[int]]:
        """Return the snapshot's batch ids per log: those not compacted into a higher tier."""
        is_historical = before is not None and before < max(
            self.batch_ids(), default=before
        )
        ids_by_log, max_id = {}, INITIAL_BATCH_ID - 1
        for tier in reversed(self._tiers):
            for log in (tier.retired, tier.live) if is_historical else (tier.live,):
                ids_by_log[log] = [
                    batch_id for batch_id in log.batch_ids(before) if batch_id > max_id
                ]
                max_id = max(ids_by_log[log], default=max_id)
        return ids_by_log

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self._cluster_by) if self._cluster_by else df

    def _folded(self, df: DataFrame) -> DataFrame:
        if not self._keys:
            return df
        value_columns = [
            name for name in self._changes.schema.names if name not in self._keys
        ]
        agg_exprs = [
            self._merge.get(name, newest)(name).alias(name) for name in value_columns
        ]
        return df.groupBy(*self._keys).agg(*agg_exprs)
