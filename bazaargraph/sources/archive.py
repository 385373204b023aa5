"""Parse CSV graph archives stored as a table of small, possibly corrupt part files.

Writers without a commit protocol can leave corrupt files behind. Each file is accepted or rejected
as a whole. Validation needs no shuffle because each file is one ``(file_path, content)`` row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaargraph.functions.csv_lines import (
    split_csv_lines,
    parse_csv_line,
    is_well_formed,
)
from bazaargraph.schema import EDGE_SCHEMA, VERTEX_SCHEMA, Graph

_FOLDER_SCHEMAS = {"vertices": VERTEX_SCHEMA, "edges": EDGE_SCHEMA}


def _detect_file_error(lines: Column, schema: StructType) -> Column:
    return (
        F.when(lines.isNull(), "unreadable")
        .when(lines[0] != ",".join(schema.names), "no_header")
        .when(
            ~F.forall(lines, lambda line: is_well_formed(line, schema)), "broken_line"
        )
    )


def _validate_part_files(files: DataFrame, folder: str) -> DataFrame:
    return (
        files.filter(F.col("file_path").startswith(f"{folder}/part-"))
        .filter(F.col("file_path").rlike(r"^[^/]+/[^/]+\.csv\z"))
        .select("file_path", split_csv_lines(F.col("content")).alias("lines"))
        .withColumn(
            "fault", _detect_file_error(F.col("lines"), _FOLDER_SCHEMAS[folder])
        )
    )


def _parse_valid_records(files: DataFrame, folder: str) -> DataFrame:
    valid_lines = F.when(F.col("fault").isNull(), F.col("lines"))
    return (
        _validate_part_files(files, folder)
        .select(F.posexplode(valid_lines).alias("number", "line"))
        .filter((F.col("number") > 0) & (F.col("line") != ""))
        .select(parse_csv_line(F.col("line"), _FOLDER_SCHEMAS[folder]).alias("record"))
        .select("record.*")
    )


def parse_archived_graph(files: DataFrame) -> Graph:
    """Parse all valid part files into a graph. Missing and empty fields become null."""
    return Graph(
        _parse_valid_records(files, "vertices"), _parse_valid_records(files, "edges")
    )


def skipped_files(files: DataFrame) -> DataFrame:
    """Return ``(file_path, fault)`` for each part file that ``parse_archived_graph`` skips."""
    parts = _validate_part_files(files, "vertices").union(
        _validate_part_files(files, "edges")
    )
    return parts.filter(F.col("fault").isNotNull()).select("file_path", "fault")


def compact_tables(files: DataFrame) -> dict[str, DataFrame]:
    """Return deduplicated ``vertices`` and ``edges`` with ``n_records``, plus ``skipped`` files."""
    tables = {
        name: records.groupBy(*records.columns).agg(F.count("*").alias("n_records"))
        for name, records in parse_archived_graph(files)._asdict().items()
    }
    return {**tables, "skipped": skipped_files(files)}
