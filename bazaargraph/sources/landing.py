"""Read and write the landing folder, where events arrive as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaargraph.functions.json_lines import (
    one_row_per_record,
    split_text_lines,
    with_records,
)
from bazaargraph.schema import EVENT_FIELDS, EVENT_SCHEMA
from bazaargraph.sources.tables import stream_table

# Default maximum number of source files per micro-batch for JSON event streams.
MAX_FILES = 20


def write_events(events: DataFrame, folder: str) -> None:
    """Append events to a landing folder. File names include a UUID, so none are overwritten."""
    events.select(*EVENT_FIELDS).write.mode("append").json(folder)


def read_events(
    spark: SparkSession, folder: str, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read the output of ``write_events`` losslessly, including non-finite prices.

    ``mode`` is the parse mode of Spark's JSON source.
    """
    return spark.read.json(folder, schema=EVENT_SCHEMA, mode=mode)


def stream_events(
    spark: SparkSession,
    folder: str,
    max_files: int = MAX_FILES,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Stream events from a landing folder, reading at most ``max_files`` files per micro-batch."""
    lines = spark.readStream.option("maxFilesPerTrigger", max_files).text(folder)
    return decode_events(lines.toDF("line"), mode)


def stream_stored_files(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Like ``stream_events``, but for landing files stored in the ``event_files`` table."""
    return decode_events(
        split_file_lines(stream_table(spark, data_dir, "event_files", max_files))
    )


def decode_events(lines: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Parse each ``line`` as a JSON object or array of objects, producing one event per object.

    Blank lines are skipped. By default, a malformed line becomes one all-null event, so bad input
    is counted without failing the job. DROPMALFORMED drops it and FAILFAST raises an error.
    """
    is_valid = F.col("event").isNotNull()
    error_message = F.concat(F.lit("malformed event: "), F.col("line"))
    filters_by_mode = {
        "PERMISSIVE": F.lit(True),
        "DROPMALFORMED": is_valid,
        "FAILFAST": F.assert_true(is_valid, error_message).isNull(),
    }
    if mode not in filters_by_mode:
        raise ValueError(
            f"mode must be one of {', '.join(filters_by_mode)}, not {mode}"
        )
    events = one_row_per_record(
        with_records(lines, EVENT_SCHEMA), EVENT_SCHEMA, "event"
    )
    return events.filter(filters_by_mode[mode]).select("event.*")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder as ``(file_name, line)`` rows."""
    return spark.read.text(folder).select(
        "_metadata.file_name", F.col("value").alias("line")
    )


def split_file_lines(files: DataFrame) -> DataFrame:
    """Explode the ``content`` of each stored landing file into ``(file_name, line)`` rows."""
    return files.select(
        "file_name", F.explode(split_text_lines(F.col("content"))).alias("line")
    )
