"""Exact top-k item similarity by shared keys, without a full self-join on hot keys.

Items that share a regular key are paired directly. For a *hot* key, such as a buyer of thousands of
products, items are instead grouped into equivalence classes by the more frequent hot keys they also
have. Where it is the least frequent key that two items share, all members of a class have the same
overlap with any other item, so each class only needs to supply its top k + 1 candidates. Only
classes are then paired, and the most frequent key has a single class.

A pair's overlap count at a hot key excludes less frequent keys. It is therefore a lower bound that
is exact at the least frequent shared key, so the maximum count per pair is the one to use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaargraph.operators.joins import lookup_join, tiled_join
from bazaargraph.operators.ordering import with_preceding_sum, with_row_number
from bazaargraph.operators.ranking import get_top_k_per_group
from bazaargraph.sources.scratch import materialize

# Keys with more items than this are treated as hot. Affects performance, not results.
HOT_KEY_THRESHOLD = 100

_PAIR_COLUMNS = ["item", "partner"]
_SIZED_PAIR_COLUMNS = ["item", "size", "partner", "partner_size"]


def _order_by_load_desc() -> list[Column]:
    return [-F.col("load"), F.col("key")]


def _rename_as_partner(items: DataFrame, *extra_cols: Column | str) -> DataFrame:
    renames = {"item": "partner", "size": "partner_size"}
    return items.select(*extra_cols, *renames).withColumnsRenamed(renames)


def _get_shared_hot_keys(pairs: DataFrame, hot_links: DataFrame) -> DataFrame:
    """Return ``(item, partner, key, load)`` for each hot key that a pair shares.

    Only the side of each pair with fewer hot keys is expanded to one row per key.
    """
    counts = hot_links.groupBy("item").count()
    sides = [
        F.struct(F.col(f"n_{side}").alias("n"), F.col(side).alias("id"))
        for side in _PAIR_COLUMNS
    ]
    for side in _PAIR_COLUMNS:
        pairs = lookup_join(pairs, counts.toDF(side, f"n_{side}"), side)
    pairs = pairs.withColumns(
        {"fewer": F.least(*sides)["id"], "more": F.greatest(*sides)["id"]}
    )
    smaller_side = lookup_join(
        pairs, hot_links.select(F.col("item").alias("fewer"), "key", "load"), "fewer"
    )
    larger_side = hot_links.select(F.col("item").alias("more"), "key")
    return lookup_join(smaller_side, larger_side, ["more", "key"], "left_semi").select(
        *_PAIR_COLUMNS, "key", "load"
    )


def _add_hot_key_overlap(
    direct_pairs: DataFrame, hot_links: DataFrame, k: int, relative: bool
) -> DataFrame:
    """Add shared hot keys to the ``direct_pairs`` counts and include pairs found via hot keys."""
    # A class is identified by the sum of the 64-bit hashes of its more frequent keys.
    key_hash = F.xxhash64("key").cast("decimal(20,0)")
    members = materialize(
        with_preceding_sum(
            hot_links, ["item"], _order_by_load_desc(), key_hash, "class"
        )
    )
    candidates = materialize(
        get_top_k_per_group(members, ["key", "class"], ["size", "item"], k + 1)
    )
    representatives = candidates.filter(F.col("rank") == 1).select(
        "key", "class", "item"
    )
    class_pairs = materialize(
        tiled_join(
            representatives, representatives.toDF("key", "other", "partner"), "key"
        )
    )
    pairs_to_check = (
        direct_pairs.select(*_PAIR_COLUMNS)
        .union(class_pairs.select(*_PAIR_COLUMNS))
        .distinct()
    )
    shared_keys = materialize(_get_shared_hot_keys(pairs_to_check, hot_links))

    class_overlap = class_pairs.join(
        with_row_number(shared_keys, _PAIR_COLUMNS, _order_by_load_desc(), "n"),
        [*_PAIR_COLUMNS, "key"],
    )
    scored_candidates = lookup_join(
        class_overlap.select("key", "class", "other", "n"),
        _rename_as_partner(candidates, "key", F.col("class").alias("other")),
        ["key", "other"],
    )
    # Jaccard scores for different overlap counts are only comparable once the item's size is known.
    group_keys = ["key", "class", "n"] if relative else ["key", "class"]
    top_candidates = get_top_k_per_group(
        scored_candidates, group_keys, [F.desc("n"), "partner_size", "partner"], k + 1
    )
    indirect_pairs = lookup_join(members, top_candidates, ["key", "class"]).filter(
        F.col("item") != F.col("partner")
    )
    direct_totals = direct_pairs.join(
        shared_keys.groupBy(*_PAIR_COLUMNS).count(), _PAIR_COLUMNS, "left"
    ).withColumn("n", F.col("n") + F.coalesce("count", F.lit(0)))
    all_pairs = direct_totals.select(*_SIZED_PAIR_COLUMNS, "n").union(
        indirect_pairs.select(*_SIZED_PAIR_COLUMNS, "n")
    )
    return all_pairs.groupBy(*_SIZED_PAIR_COLUMNS).agg(F.max("n").alias("n"))


def find_top_k_by_overlap(
    links: DataFrame, k: int, relative: bool = False, bulk_key: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return each item's top ``k`` partners as ``(item, rank, partner, n_shared, score)``.

    The score is the number of shared keys or, if ``relative``, the Jaccard similarity. Ties go to
    the smaller partner id. ``links`` must contain distinct, non-null ``(item, key)`` rows and is
    scanned several times.
    """
    links = links.toDF("item", "key")
    enriched = lookup_join(
        links, links.groupBy("key").agg(F.count("*").alias("load")), "key"
    )
    if relative:
        enriched = lookup_join(
            enriched, links.groupBy("item").agg(F.count("*").alias("size")), "item"
        )
    else:
        enriched = enriched.withColumn("size", F.lit(0))
    enriched = materialize(enriched.filter(F.col("load") > 1))
    regular_links = enriched.filter(F.col("load") <= bulk_key)
    hot_links = enriched.filter(F.col("load") > bulk_key)
    pairs = (
        regular_links.join(_rename_as_partner(regular_links, "key"), "key")
        .filter(F.col("item") != F.col("partner"))
        .groupBy(*_SIZED_PAIR_COLUMNS)
        .agg(F.count("*").alias("n"))
    )
    if not hot_links.isEmpty():
        pairs = _add_hot_key_overlap(materialize(pairs), hot_links, k, relative)
    n_shared = F.col("n")
    score = (
        n_shared / (F.col("size") + F.col("partner_size") - n_shared)
        if relative
        else n_shared
    )
    scored = pairs.withColumn("score", score)
    top_partners = get_top_k_per_group(
        scored, ["item"], [F.desc("score"), "partner"], k
    )
    return top_partners.select(
        "item", "rank", "partner", n_shared.alias("n_shared"), "score"
    )
