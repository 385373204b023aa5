"""Storage for validated events, split into an accepted table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bazaargraph.schema import EVENT_FIELDS, EVENT_SCHEMA
from bazaargraph.sources.versions import VersionedTables

_TEXT_COLUMNS = ("file_name", "line", "verdict", "status")
_SCHEMA = StructType(
    [*EVENT_SCHEMA, *[StructField(name, StringType()) for name in _TEXT_COLUMNS]]
)


class ValidatedEventStore:
    """Stores events in ``status=accepted`` and ``status=quarantined`` partitions in one pass."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._versions = VersionedTables(spark, folder)

    def store(self, validated_events: DataFrame) -> None:
        """Replace both tables with ``validate_lines`` output, keeping raw lines only for rejects."""
        is_accepted = F.col("verdict") == "ok"
        status = F.when(is_accepted, "accepted").otherwise("quarantined")
        line = F.when(~is_accepted, F.col("line"))
        output_df = validated_events.withColumns({"status": status, "line": line})
        self._versions.publish(output_df.write.partitionBy("status").parquet)

    def accepted(self) -> DataFrame:
        """Return the valid events with their source file names."""
        return (
            self._read()
            .filter(F.col("status") == "accepted")
            .select("file_name", *EVENT_FIELDS)
        )

    def quarantined(self) -> DataFrame:
        """Return the file name, raw line and verdict of each rejected event."""
        rejected_events = self._read().filter(F.col("status") == "quarantined")
        return rejected_events.select("file_name", "line", "verdict")

    def verdict_counts(self) -> DataFrame:
        """Count events by file and verdict."""
        return (
            self._read()
            .groupBy("file_name", "verdict")
            .agg(F.count("*").alias("n_events"))
        )

    def _read(self) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(self._versions.current())
