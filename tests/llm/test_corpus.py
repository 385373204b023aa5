"""Test that every corpus row gets a unique key, including duplicate rows."""

import pytest
from pyspark.sql import functions as F

from bazaargraph.llm.corpus import with_row_key
from bazaargraph.operators import joins
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, get_physical_plan, table
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_adds_unique_row_keys_and_preserves_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    keyed_df = with_row_key(docs_df, "row_key")
    assert keyed_df.columns == [*docs_df.columns, "row_key"]
    assert_same_rows(keyed_df.drop("row_key"), docs_df)
    assert keyed_df.select("row_key").distinct().count() == len(EDGE_CASE_DOCUMENTS)


def test_duplicate_numbering_is_independent_of_input_order(spark):
    rows = [(1, "same", n) for n in range(20)]
    schema = "doc_id long, text string, source long"
    forward_df, reversed_df = (
        with_row_key(table(spark, ordered_rows, schema), "key").select(
            "source", "key.copy"
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, reversed_df)


def test_duplicate_numbering_is_distributed_across_partitions(spark):
    keyed_df = with_row_key(documents(spark, [(None, None)] * 4000), "row_key")
    partition_stats_df = keyed_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("row_key.copy")
    )
    _, row_counts, max_copy_numbers = zip(*collect_rows(partition_stats_df))
    assert max(row_counts) < 1000 and max(max_copy_numbers) == 4000


def test_rows_with_unique_ids_are_not_shuffled(spark):
    docs_df = spark.range(100).selectExpr("id AS doc_id", "'same' AS text")
    assert "Exchange" not in get_physical_plan(with_row_key(docs_df, "key"))
