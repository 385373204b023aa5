"""Helpers for document tables: any DataFrame with ``doc_id`` and ``text`` columns.

Ids may be null or duplicated. Two rows are the same document if both id and text match, with null
text treated as empty.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaargraph.operators.joins import broadcast_if_small, lookup_join
from bazaargraph.operators.ordering import with_row_number
from bazaargraph.sources.scratch import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return the document key. It is never null, so joins and sorts need no null handling."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_row_key(docs_df: DataFrame, key_col: str) -> DataFrame:
    """Add a unique row key as the new column ``key_col``: ``document_key`` plus a ``copy`` number.

    Duplicates are numbered deterministically by their values, in slices, so even heavy skew toward
    one row is safe. Only the ids and the rows with duplicate ids are shuffled.
    """
    id_counts_df = docs_df.groupBy("doc_id").count()
    duplicate_ids_df = materialize(
        id_counts_df.filter(F.col("count") > 1).select("doc_id")
    )
    first_copy = F.lit(1).cast("long")
    if not (n_duplicate_ids := duplicate_ids_df.count()):
        return docs_df.withColumn(key_col, document_key().withField("copy", first_copy))
    keyed_df = docs_df.select(
        "doc_id", document_key().alias("key"), F.struct("*").alias("row")
    )
    unique_df, duplicates_df = (
        lookup_join(
            keyed_df,
            broadcast_if_small(duplicate_ids_df, n_duplicate_ids),
            "doc_id",
            how,
        )
        for how in ("left_anti", "left_semi")
    )
    values_hash = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    numbered_df = with_row_number(duplicates_df, ["key"], [values_hash], "copy").union(
        unique_df.withColumn("copy", first_copy)
    )
    return numbered_df.select(
        "row.*", F.col("key").withField("copy", F.col("copy")).alias(key_col)
    )


def drop_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose ``document_key`` appears in the single-column DataFrame ``keys_df``."""
    key_col = unused_column_name(docs_df, "key")
    distinct_keys_df = materialize(keys_df.toDF(key_col).distinct())
    return docs_df.join(
        broadcast_if_small(distinct_keys_df, distinct_keys_df.count()),
        document_key() == F.col(key_col),
        "left_anti",
    )
