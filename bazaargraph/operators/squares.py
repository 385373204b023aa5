"""Count four-cycles in ``(user_id, product_id)`` links: two users sharing the same two products.

Each cycle is counted only from its highest-degree vertex (Chiba and Nishizeki, 1985). The cost per
link is then the smaller of its endpoint degrees, which avoids enumerating a hub's neighbour pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.values import explode_rows
from bazaargraph.operators.joins import lookup_join, tiled_join
from bazaargraph.sources.scratch import materialize


def _encode_vertices(links: DataFrame) -> DataFrame:
    """Return ``(id, is_user, degree, code)`` per vertex, with unique codes ascending by degree."""
    endpoints = explode_rows(
        {"id": "user_id", "is_user": F.lit(True)},
        {"id": "product_id", "is_user": F.lit(False)},
    )
    return materialize(
        links.select(endpoints)
        .groupBy("id", "is_user")
        .agg(F.count("*").alias("degree"))
        .orderBy("degree", "id", "is_user")
        .withColumn("code", F.monotonically_increasing_id())
    )


def _encode_links(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``(user, product)`` codes, dropping degree-1 vertices, which cannot be in a cycle."""
    for side, is_user in (("user", True), ("product", False)):
        side_vertices = vertices.filter(
            (F.col("is_user") == is_user) & (F.col("degree") > 1)
        )
        links = lookup_join(
            links,
            side_vertices.select("id", "code").toDF(f"{side}_id", side),
            f"{side}_id",
        )
    return materialize(links.select("user", "product"))


def _build_wedges(links: DataFrame, middle_col: str, endpoint_col: str) -> DataFrame:
    """Return the paths ``start - middle - end`` where ``start`` has the highest code."""
    starts = (
        links.filter(F.col(endpoint_col) > F.col(middle_col))
        .select(middle_col, endpoint_col)
        .toDF("middle", "start")
    )
    ends = links.select(middle_col, endpoint_col).toDF("middle", "end")
    return tiled_join(starts, ends, "middle").filter(F.col("end") < F.col("start"))


def _count_wedges_by_endpoints(wedges: DataFrame) -> DataFrame:
    """Return endpoint pairs with ``n_wedges`` > 1. Any two of a pair's wedges form a four-cycle."""
    wedge_counts = wedges.groupBy("start", "end").agg(F.count("*").alias("n_wedges"))
    return wedge_counts.filter(F.col("n_wedges") > 1)


def count_user_four_cycles(links: DataFrame) -> DataFrame:
    """Return each user's product count (``n_products``) and four-cycle count (``n_squares``)."""
    vertices = _encode_vertices(links)
    encoded_links = _encode_links(links, vertices)
    n_wedges = F.col("n_wedges")
    endpoint_counts = _count_wedges_by_endpoints(
        _build_wedges(encoded_links, "product", "user")
    ).select(
        F.explode(F.array("start", "end")).alias("code"),
        F.shiftright(n_wedges * (n_wedges - 1), 1).alias("n_squares"),
    )
    user_centred_wedges = _build_wedges(encoded_links, "user", "product")
    middle_counts = lookup_join(
        user_centred_wedges,
        _count_wedges_by_endpoints(user_centred_wedges),
        ["start", "end"],
    ).select("middle", n_wedges - 1)
    cycle_counts = (
        endpoint_counts.union(middle_counts)
        .groupBy("code")
        .agg(F.sum("n_squares").alias("n_squares"))
    )
    users = vertices.filter("is_user")
    return users.join(cycle_counts, "code", "left").select(
        F.col("id").alias("user_id"),
        F.col("degree").alias("n_products"),
        F.coalesce("n_squares", F.lit(0)).alias("n_squares"),
    )
