"""Column helpers for price validation, null handling and deterministic row hashing."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52


def has_valid_price() -> Column:
    """Return whether ``price`` is finite and positive. NaN fails: Spark sorts it above infinity."""
    return (F.col("price") > 0) & (F.col("price") < math.inf)


def valid_price() -> Column:
    """Return ``price`` if it is finite and positive, otherwise null."""
    return F.when(has_valid_price(), F.col("price"))


def revenue() -> Column:
    """Return the revenue from a purchase: its price if valid, otherwise zero."""
    return F.coalesce(valid_price(), F.lit(0.0))


def blank_as_null(name: str) -> Column:
    """Replace empty strings in the named column with null."""
    return F.when(F.col(name) != "", F.col(name)).alias(name)


def all_not_null(first_column: str, *other_columns: str) -> Column:
    """Return whether all named columns are non-null.

    Unlike ``dropna``, this predicate is pushed down to the file scan.
    """
    condition = F.col(first_column).isNotNull()
    for name in other_columns:
        condition &= F.col(name).isNotNull()
    return condition


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a 64-bit hash of the named columns.

    ``xxhash64`` skips nulls, so null flags are included to distinguish (a, null) from (null, a).
    """
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def hash_uniform(columns: Sequence[str], seed: int) -> Column:
    """Hash the columns and seed to a deterministic uniform value in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(row_hash(columns, seed), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(2**_MANTISSA_BITS)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(*rows: dict[str, Column | str]) -> Column:
    """Explode each input row into the given rows, avoiding the repeated scans of a union.

    Each row maps output column names to column expressions or input column names.
    """

    def to_struct(row: dict[str, Column | str]) -> Column:
        return F.named_struct(
            *[arg for name in rows[0] for arg in (F.lit(name), row[name])]
        )

    return F.inline(F.array(*map(to_struct, rows)))
