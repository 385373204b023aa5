"""Versioned sets of tables, replaced atomically by each run of a batch job."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.sources import filesystem


class VersionedTables:
    """Parquet tables under ``v1/``, ``v2/`` and so on. Readers use the latest version.

    Versions are published atomically, and queries still reading an older version can finish.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def is_empty(self) -> bool:
        """Return True if no version has been published yet."""
        return self._version() == 0

    def current(self) -> str:
        """Return the folder of the latest version."""
        return f"{self._folder}/v{self._version()}"

    def publish(self, write: Callable[[str], None]) -> None:
        """Call ``write`` with a staging folder, then publish that folder as the next version."""
        filesystem.write_atomically_if_absent(
            self._spark, f"{self._folder}/v{self._version() + 1}", write
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Publish the named tables together as the next version."""

        def write_tables(staging_folder: str) -> None:
            for table_name, df in tables.items():
                df.write.parquet(f"{staging_folder}/{table_name}")

        self.publish(write_tables)

    def read(self, table_name: str) -> DataFrame:
        """Read a table from the latest version."""
        return self._spark.read.parquet(f"{self.current()}/{table_name}")

    def _version(self) -> int:
        names = filesystem.list_child_names(self._spark, self._folder, "v*")
        return max((int(name[1:]) for name in names if name[1:].isdecimal()), default=0)
