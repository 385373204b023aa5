"""Detect coordinated buying and remove banned accounts from the graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.clock import HOUR, period_index
from bazaargraph.functions.values import all_not_null
from bazaargraph.operators.adjacency import symmetrize_pairs
from bazaargraph.operators.events import timed_events
from bazaargraph.operators.joins import (
    broadcast_or_salted_join,
    broadcast_if_small,
    lookup_join,
    tiled_join,
)
from bazaargraph.operators.ranking import get_top_k_per_group
from bazaargraph.operators.sales import filter_purchases
from bazaargraph.operators.structure import find_component_roots
from bazaargraph.schema import LINK_KEYS, Graph
from bazaargraph.sources.scratch import materialize

# Moderator verdicts that result in an account ban.
BANNING_VERDICTS = ("robot", "self_dealing", "ring")

_PAIR_COLUMNS = ["id", "neighbour"]


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``verdict`` for each ``(id, type)``."""
    decided = reviews.filter(all_not_null("id", "verdict"))
    return decided.groupBy("id", "type").agg(
        F.max_by("verdict", "review_id").alias("verdict")
    )


def banned_ids(reviews: DataFrame) -> DataFrame:
    """Return the distinct ids whose latest verdict for any vertex type is a ban."""
    bans = latest_verdicts(reviews).filter(F.col("verdict").isin(*BANNING_VERDICTS))
    return bans.select("id").distinct()


def drop_accounts(graph: Graph, ids: DataFrame) -> Graph:
    """Remove ``ids``, their edges and any vertices this orphans from each batch of a history."""
    ids = materialize(ids)
    n_ids = ids.count()
    edges, vertices = graph.edges, graph.vertices
    for endpoint in ("src", "dst"):
        drop_flags = ids.select(
            F.col("id").alias(endpoint), F.lit(True).alias(f"{endpoint}_goes")
        )
        edges = broadcast_or_salted_join(
            edges, drop_flags, n_ids, endpoint, "batch_id", "left"
        )
    is_dropped = F.coalesce("src_goes", "dst_goes", F.lit(False))

    def explode_endpoints(df: DataFrame) -> DataFrame:
        return df.select(
            "batch_id", F.explode(F.array("src", "dst")).alias("id")
        ).dropna()

    affected = materialize(explode_endpoints(edges.filter(is_dropped)).distinct())
    n_affected = affected.count()
    join_keys = ["batch_id", "id"]
    still_connected = explode_endpoints(edges.filter(~is_dropped)).join(
        broadcast_if_small(affected, n_affected), join_keys, "semi"
    )
    orphans = materialize(affected.subtract(still_connected))
    vertices = broadcast_or_salted_join(
        vertices, ids, n_ids, "id", "batch_id", "left_anti"
    )
    vertices = vertices.join(
        broadcast_if_small(orphans, n_affected), join_keys, "left_anti"
    )
    return Graph(
        vertices.select(*graph.vertices.columns),
        edges.filter(~is_dropped).select(*graph.edges.columns),
    )


def _purchases_within_gap(max_gap: int) -> Column:
    """Check whether the ``own`` and ``other`` purchase spans are at most ``max_gap`` apart."""
    own, other = F.col("own"), F.col("other")
    return (
        F.greatest(own["first"] - other["last"], other["first"] - own["last"])
        <= max_gap
    )


def _expand_to_adjacent_buckets(spans: DataFrame) -> DataFrame:
    """Replicate each span to its previous, current and next time bucket (``spot.cell``)."""
    bucket = F.col("spot.cell")
    expanded = spans.withColumn("cell", F.explode(F.sequence(bucket - 1, bucket + 1)))
    return expanded.withColumn("spot", F.struct("spot.product_id", "cell")).drop("cell")


def buying_partners(
    events: DataFrame, max_gap: int = HOUR, min_products: int = 3
) -> DataFrame:
    """Find user pairs with coordinated purchases, as ``(id, neighbour)`` with the smaller id first.

    A pair qualifies if the users bought at least ``min_products`` of the same products, each
    within ``max_gap`` microseconds of the other user.

    Purchases are aggregated into one span per user, product and time bucket. Candidate pairs come
    from prefix filtering: each user's ``min_products - 1`` most popular products are excluded,
    which avoids pairing all buyers in a flash sale. No qualifying pair is missed, since neither
    user excludes their least popular shared product. The excluded products are then checked for
    each candidate pair.
    """
    event_micros = F.unix_micros("event_time")
    bucket_key = F.struct(
        "product_id", period_index("event_time", max_gap).alias("cell")
    )
    spans = materialize(
        timed_events(filter_purchases(events), *LINK_KEYS)
        .groupBy(*LINK_KEYS, bucket_key.alias("spot"))
        .agg(
            F.struct(
                F.min(event_micros).alias("first"), F.max(event_micros).alias("last")
            ).alias("span")
        )
    )
    links = spans.select(*LINK_KEYS).distinct()
    links_with_counts = lookup_join(
        links, links.groupBy("product_id").count(), "product_id"
    )
    popular = get_top_k_per_group(
        links_with_counts,
        ["user_id"],
        [F.desc("count"), "product_id"],
        min_products - 1,
    )
    excluded_links = materialize(popular.select(*LINK_KEYS))
    prefix_spans = materialize(spans.join(excluded_links, LINK_KEYS, "left_anti"))

    def alias_side(df: DataFrame, user_alias: str, span_alias: str) -> DataFrame:
        return df.select(
            F.col("user_id").alias(user_alias), "spot", F.col("span").alias(span_alias)
        )

    prefix_matches = materialize(
        tiled_join(
            _expand_to_adjacent_buckets(alias_side(prefix_spans, "id", "own")),
            alias_side(prefix_spans, "neighbour", "other"),
            "spot",
        )
        .filter((F.col("id") < F.col("neighbour")) & _purchases_within_gap(max_gap))
        .select(*_PAIR_COLUMNS, "spot.product_id")
        .distinct()
    )
    excluded_spans = _expand_to_adjacent_buckets(
        alias_side(spans.join(excluded_links, LINK_KEYS), "id", "own")
    )
    candidates = lookup_join(
        symmetrize_pairs(prefix_matches.select(*_PAIR_COLUMNS).distinct()),
        excluded_spans,
        "id",
    )
    remaining_matches = (
        lookup_join(
            candidates, alias_side(spans, "neighbour", "other"), ["neighbour", "spot"]
        )
        .filter(_purchases_within_gap(max_gap))
        .select(F.least(*_PAIR_COLUMNS), F.greatest(*_PAIR_COLUMNS), "spot.product_id")
    )
    shared_counts = (
        prefix_matches.union(remaining_matches)
        .distinct()
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    return shared_counts.filter(F.col("count") >= min_products).drop("count")


def buying_rings(events: DataFrame, min_size: int = 3) -> DataFrame:
    """Find connected components of buying partners with at least ``min_size`` users.

    Returns ``(user_id, ring, ring_size, n_partners)`` for each member.
    """
    partners = materialize(buying_partners(events))
    users = (
        symmetrize_pairs(partners).groupBy("id").agg(F.count("*").alias("n_partners"))
    )
    members = find_component_roots(users.select("id"), partners.toDF("src", "dst"))
    rings = members.groupBy("root").agg(
        F.min("id").alias("ring"), F.count("*").alias("ring_size")
    )
    return (
        lookup_join(members, rings.filter(F.col("ring_size") >= min_size), "root")
        .join(users, "id")
        .select(F.col("id").alias("user_id"), "ring", "ring_size", "n_partners")
    )
