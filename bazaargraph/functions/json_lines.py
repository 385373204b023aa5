"""Strict parsing of lines that should each contain one JSON object or one array of objects.

Nearly every line starts with a brace, so that check is a fast path ahead of regex matching.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated at startup so that it cannot collide with input data.
_END_SENTINEL = uuid.uuid4().hex

# Captures the text since the previous JSON number, followed by the next number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'


def split_text_lines(content: Column) -> Column:
    """Split file content on LF or CR. CRLF leaves a blank line, which produces no record."""
    return F.split(F.replace(content, F.lit("\r"), F.lit("\n")), "\n")


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only whitespace."""
    return ~line.startswith("{") & ~line.rlike(r"\S")


def parse_line(line: Column, schema: StructType) -> Column:
    """Parse a line with ``schema``. Store the result in a column and pass it to ``parsed_records``.

    Spark's parser ignores anything after the first value, so the line is wrapped in an array,
    where trailing content becomes either a parse error or a second element. A sentinel after the
    array prevents a line from passing validation by closing the array itself.
    """
    is_array = ~line.startswith("{") & line.rlike(r"^\s*\[")
    prefix = F.when(is_array, '{"arrays":[').otherwise('{"objects":[')
    envelope_schema = (
        StructType()
        .add("objects", ArrayType(schema))
        .add("arrays", ArrayType(ArrayType(schema)))
        .add("closed", StringType())
    )
    wrapped_line = F.concat(prefix, line, F.lit(f'],"closed":"{_END_SENTINEL}"}}'))
    return F.from_json(wrapped_line, envelope_schema, _STRICT_JSON_OPTIONS)


def parsed_records(parsed: Column) -> Column:
    """Extract the records from a parsed line. A malformed line yields a single null record.

    A type mismatch does not invalidate the line: only the affected field becomes null.
    """

    def get_only_element(entries: Column) -> Column:
        return F.when(
            (parsed["closed"] == _END_SENTINEL) & (F.size(entries) == 1), entries[0]
        )

    records = get_only_element(parsed["arrays"])
    # Non-object elements parse to null and sort first. Unlike ``exists``, this supports codegen.
    has_only_objects = (F.size(records) == 0) | F.get(
        F.sort_array(records), 0
    ).isNotNull()
    return F.when(has_only_objects, records).otherwise(
        F.array(get_only_element(parsed["objects"]))
    )


def with_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-blank ``line`` into a ``records`` column for ``one_row_per_record``.

    Spark reformats numbers in string fields, e.g. 1e3 becomes 1000.0. The few lines that may be
    affected are parsed again into ``verbatim``, with every number quoted and wrapped in sentinels.
    """
    line = F.col("line")
    non_string_lookbehinds = "".join(
        f'(?<!"{field.name}")' for field in schema if field.dataType != StringType()
    )
    needs_reparse = line.rlike(rf'"{non_string_lookbehinds}\s*+:\s*+[-\d\[{{]')
    quoted = F.regexp_replace(
        line, _NEXT_NUMBER_PATTERN, f'$1"{_END_SENTINEL}<$2>{_END_SENTINEL}"'
    )
    return (
        lines.filter(~is_blank(line))
        .withColumn("records", parse_line(line, schema))
        .withColumn("verbatim", F.when(needs_reparse, parse_line(quoted, schema)))
        .withColumns(
            {name: parsed_records(F.col(name)) for name in ("records", "verbatim")}
        )
    )


def one_row_per_record(lines: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Explode ``records`` into column ``name``, with the position within the line as ``number``."""
    record, verbatim = F.col(name), F.col("verbatim")

    def restore_field(field: StructField) -> Column:
        if field.dataType != StringType():
            return record[field.name]
        original_text = F.regexp_replace(
            verbatim[field.name], f'"?{_END_SENTINEL}<|>{_END_SENTINEL}"?', ""
        )
        return F.coalesce(original_text, record[field.name])

    restored_record = F.struct(
        *[restore_field(field).alias(field.name) for field in schema]
    )
    return (
        lines.select("*", F.posexplode_outer("records").alias("number", name))
        .filter(F.isnotnull("number"))
        .withColumn("verbatim", F.get(verbatim, F.col("number")))
        .withColumn(name, F.when(record.isNotNull(), restored_record))
    )
