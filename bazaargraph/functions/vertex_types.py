"""Precedence and display colours for vertex types."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaargraph.schema import PRODUCT, SELLER, USER, VERTEX_TYPES

# Display colours by vertex type, with a fallback for unknown types.
PALETTE = {USER: "skyblue", PRODUCT: "lightgreen", SELLER: "salmon"}
DEFAULT_COLOR = "gray"


def _map_with_default(
    key: Column, mapping: Mapping[str, str | int], default: str | int
) -> Column:
    cases = [F.when(key == name, value) for name, value in mapping.items()]
    return F.coalesce(*cases, F.lit(default))


def type_rank(vertex_type: Column) -> Column:
    """Return 0 for USER, 1 for PRODUCT, 2 for SELLER and 3 for anything else."""
    ranks = {name: rank for rank, name in enumerate(VERTEX_TYPES)}
    return _map_with_default(vertex_type, ranks, len(ranks))


def primary_type(vertex_type: Column) -> Column:
    """Aggregate to the highest-precedence vertex type, or null if all types are null.

    The order is USER, PRODUCT, SELLER, then any other type in lexicographic order.
    """
    ranked_type = F.struct(
        type_rank(vertex_type).alias("rank"), vertex_type.alias("type")
    )
    return F.min(F.when(vertex_type.isNotNull(), ranked_type))["type"]


def type_color(
    vertex_type: Column,
    palette: Mapping[str, str] = PALETTE,
    default: str = DEFAULT_COLOR,
) -> Column:
    """Return the display colour for a vertex type."""
    return _map_with_default(vertex_type, palette, default)
