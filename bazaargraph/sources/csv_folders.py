"""Fault-tolerant reader for the CSV history, where any file may be corrupt or partially written.

Two kinds of ``part-*.csv`` files are read. Top-level files have one record per line. Files written
by the streaming job under ``batch_id=N`` may contain quoted newlines and always end with a newline.

There may be millions of small top-level files, so each is opened once and validated as a whole.
The remaining files can be any size: a first scan validates them line by line, and a second reads
the valid ones. Only lines that are malformed or contain quotes are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaargraph.functions.csv_lines import (
    split_csv_lines,
    parse_csv_line,
    is_well_formed,
)
from bazaargraph.functions.values import all_not_null
from bazaargraph.operators.joins import broadcast_if_small
from bazaargraph.schema import EDGE_SCHEMA, VERTEX_SCHEMA, Graph
from bazaargraph.session import holding
from bazaargraph.sources import filesystem
from bazaargraph.sources.history import CSV_OPTIONS, GraphHistory
from bazaargraph.sources.scratch import materialize
from bazaargraph.sources.tables import empty_table

# Files up to this size may be loaded into a single row. Affects performance only, not results.
SMALL_FILE_BYTES = 64 * 2**10

# Spark's default file open cost is 4 MB, which would create one task for every 32 files.
_CHEAP_OPENS = {"spark.sql.files.openCostInBytes": "32k"}

# A reader buffers at most one row group, so this bounds memory use when each row is a whole file.
_SHORT_ROW_GROUPS = {"parquet.block.row.count.limit": "128"}

# Maximum number of corrupt streaming output files that the second scan prunes without opening.
_MAX_UNOPENED = 10_000

_URI = "_metadata.file_path"
_LINE_COLUMNS = "uri string, block long, row long, value string"

# Flags in the two lowest bits of a line's ``mark``. The remaining bits hold its row number.
_ENDS_IN_RETURN, _IS_HEADER = 1, 2


def _get_relative_path(uri: Column, folder_path: str) -> Column:
    """Return the URL-decoded file path relative to ``folder_path``."""
    path = F.regexp_replace(uri, "^[^:/]+:(//[^/]*)?", "")
    decoded_path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded_path, F.lit(len(folder_path) + 2))


def _is_top_level(relative_path: Column) -> Column:
    return ~relative_path.contains("/")


def _parse_batch_id(relative_path: Column) -> Column:
    """Extract the batch ID from a streaming output path, or return null for any other path."""
    return F.regexp_extract(relative_path, r"^batch_id=(-?\d+)/[^/]+\z", 1).try_cast(
        "long"
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _count_occurrences(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char)))


def _has_flag(position_col: str, flag: int) -> Column:
    return F.col(position_col)["mark"].bitwiseAND(flag) != 0


class CsvFolder:
    """Reads one table's CSV folder. A missing folder is empty; missing or empty fields are null."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._header = ",".join(schema.names)
        fs, path = filesystem.resolve_hadoop_path(spark, folder)
        self._path = fs.makeQualified(path).toUri().getPath()
        self._exists = fs.exists(path)
        if self._exists:
            files = self._load([folder], "binaryFile")
            with holding(spark, _CHEAP_OPENS):
                with holding(spark, _SHORT_ROW_GROUPS):
                    self._small = materialize(self._read_small(files))
                remaining_files = materialize(self._others(files))
                is_top_level = _is_top_level(F.col("name"))
                n_large, batch_folders = remaining_files.agg(
                    F.count_if(is_top_level & (F.col("length") > SMALL_FILE_BYTES)),
                    self._batch_folders(~is_top_level),
                ).first()
                self._large_lines = self._lines_of_large(n_large)
                lines = self._large_lines.union(self._lines(batch_folders))
                self._verdicts = materialize(self._judge(remaining_files, lines))

    def _load(
        self, folders: list[str], file_format: str, **options: object
    ) -> DataFrame:
        reader = self._spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="part-*.csv"
        )
        reader = reader.options(ignoreCorruptFiles=True, ignoreMissingFiles=True)
        return reader.load(folders, file_format, **options)

    def _name(self, uri_col: str) -> Column:
        return _get_relative_path(F.col(uri_col), self._path).alias("name")

    def _read_small(self, files: DataFrame) -> DataFrame:
        """Return each small top-level file's ``name`` and its ``fault`` or its data ``lines``."""
        text = F.col("content").cast("string")
        lines = F.col("lines")
        fault = (
            F.when(~F.col("is_text"), "unreadable")
            .when(lines[0] != self._header, "no_header")
            .when(
                ~F.forall(lines, lambda line: is_well_formed(line, self._schema)),
                "broken_line",
            )
        )
        is_text = F.is_valid_utf8(text) & ~text.startswith("\ufeff")
        data_lines = F.when(F.isnull("fault"), F.slice(lines, 2, F.size(lines)))
        return (
            files.filter(F.col("length") <= SMALL_FILE_BYTES)
            .select(
                self._name(_URI),
                is_text.alias("is_text"),
                split_csv_lines(text).alias("lines"),
            )
            .filter(_is_top_level(F.col("name")))
            .withColumn("fault", fault)
            .select("name", "fault", data_lines.alias("lines"))
        )

    def _others(self, files: DataFrame) -> DataFrame:
        """Return ``(name, uri, length)`` for eligible files not already read as small files."""
        name = F.col("name")
        file_sizes = files.select(self._name(_URI), F.col(_URI).alias("uri"), "length")
        # Scans skip empty files, so only Spark's file listing is complete.
        return (
            filesystem.list_input_files(files)
            .select(self._name("uri"))
            .filter(_is_top_level(name) | _parse_batch_id(name).isNotNull())
            .join(self._small, "name", "left_anti")
            .join(file_sizes, "name", "left")
        )

    def _batch_folders(self, file_filter: Column) -> Column:
        """Build an aggregate that collects the batch folders of files matching ``file_filter``."""
        folder = F.concat(F.lit(f"{self._folder}/"), F.substring_index("name", "/", 1))
        return F.collect_set(F.when(file_filter, folder))

    def _lines(
        self, folders: list[str], file_filter: Column | None = None
    ) -> DataFrame:
        """Read lines and their positions from ``folders``, applying ``file_filter`` if given."""
        schema = StructType.fromDDL(_LINE_COLUMNS)
        if not folders:
            return empty_table(self._spark, schema)
        lines = self._load(folders, "text", lineSep="\n")
        lines = lines if file_filter is None else lines.filter(file_filter)
        position = "_metadata.file_block_start", F.monotonically_increasing_id()
        return lines.select(_URI, *position, "value").toDF(*schema.names)

    def _lines_of_large(self, n_large: int) -> DataFrame:
        """Read the lines of large top-level files, relisting the folder only if there are any."""
        is_large = _is_top_level(self._name(_URI)) & (
            F.col("_metadata.file_size") > SMALL_FILE_BYTES
        )
        return self._lines([self._folder] if n_large else [], is_large)

    def _summaries(self, lines: DataFrame) -> DataFrame:
        """Aggregate lines per file block, keeping a separate row for each that needs validation."""
        raw_line, line = F.col("value"), F.col("line")
        packed_row_id = (
            4 * F.col("row")
            + _IS_HEADER * (line == self._header).cast("int")
            + _ENDS_IN_RETURN * raw_line.endswith("\r").cast("int")
        )
        position = F.struct("block", "mark").alias("place")
        is_simple = ~raw_line.contains('"') & (
            _count_occurrences(raw_line, ",") < len(self._schema)
        )
        # Aggregate only numeric values. Aggregating strings would make Spark sort all lines first.
        return (
            lines.withColumn("line", _strip_carriage_return(raw_line))
            .withColumn("mark", packed_row_id)
            .groupBy(
                "uri",
                "block",
                F.when(~is_simple, F.struct(position, raw_line)).alias("odd"),
            )
            .agg(
                F.sum(F.octet_length(raw_line) + 1).alias("n_bytes"),
                F.every(F.is_valid_utf8(raw_line)).alias("is_text"),
                F.count_if(line == self._header).alias("n_headers"),
                F.struct("block", F.min("mark").alias("mark")).alias("first"),
                F.struct("block", F.max("mark").alias("mark")).alias("last"),
            )
        )

    def _judge(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        """Validate each file, returning its ``fault`` (or null) and metadata for the second scan."""
        is_batch_file = ~_is_top_level(F.col("name"))
        file_window = Window.partitionBy("uri")
        running_window = file_window.orderBy("odd.place").rowsBetween(
            Window.unboundedPreceding, 0
        )
        raw_line = F.col("odd.value")
        line = F.col("line")
        quote = F.lit('"')
        # A batch file line may start or end inside a quoted field, so balance its quotes first.
        quote_parity = F.when(
            is_batch_file & (_count_occurrences(raw_line, '"') % 2 == 1), 1
        ).otherwise(0)
        balanced_line = F.concat(
            F.repeat(quote, "begins_open"), line, F.repeat(quote, "ends_open")
        )
        is_unterminated = F.sum("n_bytes").over(file_window) > F.col("length")
        is_last_line = F.col("odd.place") == F.max("last").over(file_window)
        lines = (
            self._summaries(lines)
            .join(files, "uri")
            .withColumn(
                "line",
                F.when(is_unterminated & is_last_line, raw_line).otherwise(
                    _strip_carriage_return(raw_line)
                ),
            )
            .withColumn(
                "ends_open", (F.sum(quote_parity).over(running_window) % 2).cast("int")
            )
            .withColumn("begins_open", (F.col("ends_open") + quote_parity) % 2)
            .withColumn(
                "record", F.count_if(F.col("begins_open") == 0).over(running_window)
            )
            .withColumn("line", balanced_line)
            .withColumn(
                "n_commas",
                _count_occurrences(F.regexp_replace(line, '"[^"]*+"', ""), ","),
            )
            .withColumn(
                "n_commas", F.sum("n_commas").over(Window.partitionBy("uri", "record"))
            )
        )
        is_valid = is_well_formed(line, self._schema) & (
            F.col("n_commas") < len(self._schema)
        )
        file_stats = lines.groupBy("uri").agg(
            (F.sum("n_bytes") - F.max("length")).alias("surplus"),
            F.every("is_text").alias("is_text"),
            F.sum("n_headers").alias("n_headers"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            (F.bool_or(~is_valid) | (F.sum(quote_parity) % 2 == 1)).alias("is_broken"),
        )

        # Every line was counted with an LF, so a file without a final LF is overcounted by one byte.
        missing_final_lf = F.col("surplus") == 1
        # A CR with no following LF is part of the line, which then no longer matches the header.
        ends_with_cr = (missing_final_lf & _has_flag("last", _ENDS_IN_RETURN)).alias(
            "ends_in_return"
        )
        n_false_headers = (ends_with_cr & _has_flag("last", _IS_HEADER)).cast("long")
        n_headers = (F.col("n_headers") - n_false_headers).alias("n_headers")
        is_readable = F.col("surplus").isin(0, 1) & F.col("is_text")
        fault = (
            F.when(F.col("length").isNull(), "no_header")
            .when(~F.coalesce(is_readable, F.lit(False)), "unreadable")
            .when(~_has_flag("first", _IS_HEADER) | (n_headers == 0), "no_header")
            .when(F.col("is_broken"), "broken_line")
            .when(missing_final_lf & is_batch_file, "half_written")
        )
        files_with_stats = files.join(file_stats, "uri", "left")
        return files_with_stats.select(
            "name", "uri", fault.alias("fault"), n_headers, ends_with_cr
        )

    def skipped(self) -> DataFrame:
        """Return ``(name, fault)`` for each skipped file."""
        if not self._exists:
            return empty_table(
                self._spark, StructType.fromDDL("name string, fault string")
            )
        files = self._small.select("name", "fault").union(
            self._verdicts.select("name", "fault")
        )
        return files.filter(F.isnotnull("fault"))

    def _flat_lines(self, valid_files: DataFrame, n_ending_with_cr: int) -> DataFrame:
        """Return the lines of valid large top-level files, excluding their headers."""
        line, raw_line = F.col("line"), F.col("value")
        valid_lines = self._large_lines.join(
            valid_files.select("uri", "ends_in_return"), "uri"
        )
        data_lines = valid_lines.withColumn(
            "line", _strip_carriage_return(raw_line)
        ).filter(line != self._header)
        lines = data_lines.filter(~F.col("ends_in_return")).select(line)
        if n_ending_with_cr:
            # Restore the trailing CR on the last line of these files.
            last_line = F.max_by(raw_line, F.struct("block", "row")).alias("value")
            last_lines = materialize(
                valid_lines.filter("ends_in_return")
                .groupBy("uri")
                .agg(last_line)
                .select(raw_line)
            )
            stripped = data_lines.filter("ends_in_return").select(line)
            lines = lines.union(
                stripped.exceptAll(last_lines.select(_strip_carriage_return(raw_line)))
            ).union(last_lines)
        # All lines matching the header were dropped. Restore those after the first: they are data.
        n_repeats = F.col("n_headers") - 1
        repeated_headers = F.explode(
            F.array_repeat(F.lit(self._header), n_repeats.cast("int"))
        )
        return lines.union(
            valid_files.filter(_is_top_level(F.col("name"))).select(repeated_headers)
        )

    def records(self, last_batch_id: int) -> DataFrame:
        """Read records from valid files, excluding streaming batches after ``last_batch_id``."""
        if not self._exists:
            return empty_table(self._spark, self._schema)
        name, line = F.col("name"), F.col("line")
        is_valid = F.isnull("fault")
        is_corrupt = all_not_null("fault", "uri") & ~_is_top_level(name)
        n_valid, n_ending_with_cr, n_corrupt, batch_folders = self._verdicts.agg(
            F.count_if(is_valid),
            F.count_if(is_valid & F.col("ends_in_return")),
            F.count_if(is_corrupt),
            self._batch_folders(is_valid & (_parse_batch_id(name) <= last_batch_id)),
        ).first()
        valid_files = broadcast_if_small(self._verdicts.filter(is_valid), n_valid)
        small_file_lines = self._small.select(F.explode("lines").alias("line"))
        lines = small_file_lines.union(
            self._flat_lines(valid_files, n_ending_with_cr)
        ).filter(line != "")
        top_level_records = lines.select(
            parse_csv_line(line, self._schema).alias("row")
        ).select("row.*")
        if not batch_folders:
            return top_level_records
        corrupt_files = (
            self._verdicts.filter(is_corrupt).take(_MAX_UNOPENED) if n_corrupt else []
        )
        excluded_uris = [file.uri for file in corrupt_files]
        batch_records = (
            self._load(batch_folders, "csv", schema=self._schema, **CSV_OPTIONS)
            .filter(~F.col(_URI).isin(excluded_uris))
            .withColumn("uri", F.col(_URI))
            .join(valid_files, "uri", "left_semi")
        )
        return top_level_records.union(batch_records.drop("uri"))


class CsvHistory:
    """Reads ``vertices/`` and ``edges/`` under one folder, skipping corrupt files entirely."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._last_batch = GraphHistory(spark, folder).last_complete_batch()
        self._folders = {
            name: CsvFolder(spark, f"{folder}/{name}", schema)
            for name, schema in zip(Graph._fields, (VERTEX_SCHEMA, EDGE_SCHEMA))
        }

    def read(self) -> Graph:
        """Read all valid files, excluding any batch whose edges have not been written yet."""
        return Graph(
            *(folder.records(self._last_batch) for folder in self._folders.values())
        )

    def skipped(self) -> DataFrame:
        """Return ``(file_path, fault)`` for each part file that ``read`` skips as corrupt."""
        vertices, edges = (
            folder.skipped().select(
                F.concat(F.lit(f"{name}/"), "name").alias("file_path"), "fault"
            )
            for name, folder in self._folders.items()
        )
        return vertices.union(edges)
