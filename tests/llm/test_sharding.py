"""Test that shards are balanced by byte size, clustered by metadata, and preserve all rows."""

import math
import zlib
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaargraph.llm.queries import document_shards
from bazaargraph.llm.sharding import with_shards, write_shards
from bazaargraph.operators import joins
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, read_stored_rows, table
from tests.support import assert_same_rows, collect_rows

POINT_SCHEMA = "doc_id long, text string, x double, y double"


def group_by_shard(sharded_df, column):
    groups = defaultdict(list)
    for shard, value in collect_rows(sharded_df.select("shard", column)):
        groups[shard].append(value)
    return {shard: sorted(values) for shard, values in groups.items()}


def assert_contiguous_slots(sharded_df):
    assert all(
        slots == list(range(len(slots)))
        for slots in group_by_shard(sharded_df, "slot").values()
    )


def test_splits_grid_into_quadrants_to_meet_target_size(spark):
    grid = [(8 * x + y, f"{x}, {y}", x, 1000 * y) for x in range(8) for y in range(8)]
    sharded_df = with_shards(
        table(spark, grid, POINT_SCHEMA), ["x", "y"], target_bytes=16 * (4 + 16)
    )
    expected = [(doc_id, 2 * (x >= 4) + (y >= 4000)) for doc_id, _, x, y in grid]
    assert_same_rows(sharded_df.select("doc_id", "shard"), expected)


def test_balances_shards_by_bytes_not_row_count(spark):
    sizes = [120, 60, 60, 30, 30, 30, 30]
    rows = [(n, str(n) * (size - 16), n, 0) for n, size in enumerate(sizes)]
    sharded_df = with_shards(table(spark, rows, POINT_SCHEMA), ["y", "x"], n_shards=3)
    assert group_by_shard(sharded_df, "doc_id") == {0: [0], 1: [1, 2], 2: [3, 4, 5, 6]}


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_splits_only_large_duplicate_groups(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = [(n, "copy", 0, 0) for n in range(500)]
    rows += [(n, f"{n // 2:04}", n % 7, None) for n in range(500, 800)]
    shards = group_by_shard(
        with_shards(table(spark, rows, POINT_SCHEMA), ["x", "y"], n_shards=4), "text"
    )
    assert all(abs(len(shards[shard]) - 200) <= 2 for shard in range(4))
    shards_per_text = Counter(text for texts in shards.values() for text in set(texts))
    assert shards_per_text.pop("copy") > 2 and set(shards_per_text.values()) == {1}


def test_distributes_identical_rows_across_shards(spark):
    rows = [(None, "copy", 0, 0)] * 600 + [(n, f"{n:04}", n, 0) for n in range(200)]
    sharded_df = with_shards(table(spark, rows, POINT_SCHEMA), ["x"], n_shards=4)
    assert group_by_shard(sharded_df, "slot") == {
        shard: list(range(200)) for shard in range(4)
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_assigns_slots_to_all_edge_case_rows(spark, rows):
    docs_df = documents(spark, rows)
    edge_case_values = F.array(
        *map(F.lit, (math.nan, math.inf, None, -1.7e308, 1.7e308))
    )
    dimensions = [
        edge_case_values[F.pmod("doc_id", F.lit(5))],
        "text",
        F.lit(date(2025, 1, 1)),
    ]
    sharded_df = with_shards(
        docs_df.withColumn("Shard", F.lit("stale")), dimensions, n_shards=2
    )
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df)
    assert_contiguous_slots(sharded_df)


def test_writes_one_sorted_file_per_shard(spark, tmp_path):
    rows = [(n, f"{n:03}", n, 0) for n in range(60)]
    write_shards(
        with_shards(table(spark, rows, POINT_SCHEMA), ["x"], n_shards=2),
        str(tmp_path / "out"),
    )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        list(range(30))
    ] * 2


def test_job_produces_forty_balanced_shards(spark, medium_dir):
    result_df = document_shards(spark, medium_dir)
    source_rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    texts = [(doc_id, text.encode()) for doc_id, text in source_rows]
    assert_same_rows(
        result_df.drop("shard", "slot"),
        [
            (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
            for doc_id, text in texts
        ],
    )
    assert_contiguous_slots(result_df)
    sizes = group_by_shard(result_df, "size")
    mean_shard_size = sum(map(sum, sizes.values())) / 40
    max_row_size = max(map(max, sizes.values()))
    assert all(
        abs(sum(sizes[shard]) - mean_shard_size) <= max_row_size for shard in range(40)
    )
