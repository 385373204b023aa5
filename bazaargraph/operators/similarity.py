"""Exact set similarity join on product audiences, using prefix filtering to prune pairs.

Each audience is sorted by ascending user activity. Similar audiences must share users in their
prefixes (Xiao et al., 2008), so candidate pairs are generated from prefixes alone. The most active
users sort last and so generate no candidates. Only pairs with enough prefix overlap
(Wang et al., 2012) are verified against their full audiences.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaargraph.operators.joins import lookup_join, tiled_join
from bazaargraph.operators.ordering import with_row_number
from bazaargraph.schema import LINK_KEYS
from bazaargraph.sources.scratch import materialize

# Fraction of the required overlap that must occur in the prefixes. Affects performance only.
_PREFIX_FRACTION = 0.2
# Prevents floating-point error from raising the required overlap by one.
_TOLERANCE_FACTOR = 1 - 1e-12


class _SimilarityThreshold(NamedTuple):
    """Minimum Jaccard similarity and shared user count for a pair of audiences."""

    similarity: float
    shared: int

    def overlap(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum overlap for audiences of these sizes to meet the threshold."""
        ratio = self.similarity / (1 + self.similarity)
        return F.greatest(
            F.ceil(_TOLERANCE_FACTOR * ratio * (size_a + size_b)), F.lit(self.shared)
        )

    def early_rest(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum suffix length (``rest``) at which a user is still in the prefix."""
        suffix_overlap = F.ceil((1 - _PREFIX_FRACTION) * self.overlap(size_a, size_b))
        return F.greatest(suffix_overlap, F.lit(self.shared))


def _rank_audience_members(links: DataFrame, min_size: int) -> DataFrame:
    """Return links with audience ``size`` and ``rest``, the suffix length starting at the user."""
    sizes = links.groupBy("product_id").agg(F.count("*").alias("size"))
    activity = links.groupBy("user_id").agg(F.count("*").alias("activity"))
    members = lookup_join(links, sizes.filter(F.col("size") >= min_size), "product_id")
    members = lookup_join(members, activity, "user_id")
    ranked = with_row_number(
        members, ["product_id"], ["activity", "user_id"], "position"
    )
    return ranked.select(
        *LINK_KEYS, "size", (F.col("size") - F.col("position") + 1).alias("rest")
    )


def _candidates(audiences: DataFrame, threshold: _SimilarityThreshold) -> DataFrame:
    """Return candidate pairs as ``(a, b, size_a, size_b)``, where ``size_a <= size_b``."""
    size, suffix_length, size_a, size_b = map(
        F.col, ("size", "rest", "size_a", "size_b")
    )
    min_match_size = threshold.similarity * size
    long_prefixes = materialize(
        audiences.filter(suffix_length >= threshold.early_rest(size, min_match_size))
    )
    short_prefixes = long_prefixes.filter(
        suffix_length >= threshold.early_rest(size, size)
    )
    matches = tiled_join(
        short_prefixes.toDF("user_id", "a", "size_a", "rest_a"),
        long_prefixes.toDF("user_id", "b", "size_b", "rest_b"),
        "user_id",
    )
    min_suffix_length = threshold.early_rest(size_a, size_b)
    return materialize(
        matches.filter(
            (size_a < size_b) | ((size_a == size_b) & (F.col("a") < F.col("b")))
        )
        .filter(F.least("rest_a", "rest_b") >= min_suffix_length)
        .groupBy("a", "b", size_a, size_b)
        .agg(F.count("*").alias("n_early"))
        .filter(
            F.col("n_early") + min_suffix_length > threshold.overlap(size_a, size_b)
        )
        .drop("n_early")
    )


def find_similar_products(
    links: DataFrame, min_similarity: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return all product pairs that meet the Jaccard similarity and shared user thresholds."""
    threshold = _SimilarityThreshold(min_similarity, min_shared)
    candidates = _candidates(_rank_audience_members(links, min_shared), threshold)
    users_of_a = tiled_join(
        candidates, links.select(*LINK_KEYS).toDF("user_id", "a"), "a"
    )
    n_shared = F.col("n_shared")
    return (
        lookup_join(
            users_of_a, links.select(*LINK_KEYS).toDF("user_id", "b"), ["user_id", "b"]
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
        .select(
            F.least("a", "b").alias("product_a"),
            F.greatest("a", "b").alias("product_b"),
            n_shared,
            (n_shared / (F.col("size_a") + F.col("size_b") - n_shared)).alias(
                "similarity"
            ),
        )
        .filter((n_shared >= min_shared) & (F.col("similarity") >= min_similarity))
    )
