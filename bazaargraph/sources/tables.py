"""Readers for the marketplace tables at ``<data_dir>/<table_name>.parquet`` (file or folder)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from bazaargraph.schema import EDGE_SCHEMA, EVENT_SCHEMA, VERTEX_SCHEMA, Graph
from bazaargraph.session import get_shuffle_partitions

# Target input size per task when micro-batches are sized to the cluster.
_BYTES_PER_TASK = 128 * 2**20

# By default, a file stream ignores new files over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

_FILE_ID = StructField("file_id", LongType())
_LANDED_AT = StructField("landed_at", TimestampNTZType())
_BATCH_ID = StructField("batch_id", LongType())
_CONTENT = StructField("content", StringType())

TABLE_SCHEMAS = {
    "market_events": StructType([_FILE_ID, _LANDED_AT, *EVENT_SCHEMA]),
    "event_files": StructType(
        [StructField("file_name", StringType()), _LANDED_AT, _CONTENT]
    ),
    "vertex_history": StructType([_BATCH_ID, *VERTEX_SCHEMA]),
    "edge_history": StructType([_BATCH_ID, *EDGE_SCHEMA]),
    "history_files": StructType([StructField("file_path", StringType()), _CONTENT]),
    "audit_events": StructType([_FILE_ID, _LANDED_AT, *EVENT_SCHEMA]),
    "account_reviews": StructType(
        [
            StructField("review_id", LongType()),
            *VERTEX_SCHEMA,
            StructField("verdict", StringType()),
        ]
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a stored table using its predefined schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed events, decoded but not cleaned."""
    return read_table(spark, data_dir, "market_events")


def read_stored_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vertices appended by previous micro-batches."""
    return read_table(spark, data_dir, "vertex_history")


def read_stored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges appended by previous micro-batches."""
    return read_table(spark, data_dir, "edge_history")


def read_stored_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read the vertex and edge history tables as a graph."""
    return Graph(
        read_stored_vertices(spark, data_dir), read_stored_edges(spark, data_dir)
    )


def get_target_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch input size, in bytes, needed for full parallelism."""
    return get_shuffle_partitions(spark) * _BYTES_PER_TASK


def stream_unthrottled(
    spark: SparkSession, data_dir: str, table_name: str, **options: int
) -> DataFrame:
    """Stream a stored table in place. Each batch reads all new files unless ``options`` limit it."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(**options)
    # The file stream source rejects a direct path to a single file but accepts a matching glob.
    return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a stored table in place, oldest file first, up to ``max_files`` per micro-batch.

    Without ``max_files``, a backlog is processed in batches large enough for full parallelism.
    """
    if max_files is not None:
        return stream_unthrottled(
            spark, data_dir, table_name, maxFilesPerTrigger=max_files
        )
    return stream_unthrottled(
        spark, data_dir, table_name, maxBytesPerTrigger=get_target_batch_bytes(spark)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).filter(F.lit(False))
