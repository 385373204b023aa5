"""Strict validation and parsing of CSV text with one record per line."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Standard CSV: quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers keep matching linear-time and avoid a stack overflow on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_csv_lines(content: Column) -> Column:
    """Split file content into lines on LF or CRLF."""
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")


def is_well_formed(line: Column, schema: StructType) -> Column:
    """Return whether a line has valid quoting and no more fields than the schema."""
    return line.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(schema) - 1}}}\z"
    )


def parse_csv_line(line: Column, schema: StructType) -> Column:
    """Parse a well-formed line into a struct. Missing and empty fields are null."""
    return F.from_csv(line, schema.simpleString(), CSV_DIALECT)
