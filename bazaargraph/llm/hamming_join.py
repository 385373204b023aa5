"""Binary trie self-join that connects 64-bit fingerprints within a maximum Hamming distance.

Node pairs are traversed top-down and pruned once their differing bits exceed the maximum distance.
This prunes nothing near the root, so the bits are partitioned into blocks, some of which must be
identical in any two close fingerprints. One trie is built per combination of such blocks, using
them as an exact-match prefix, and each subtree below the prefix is joined independently.

Subtrees are stored as tiles of consecutive leaves. Node pairs above the tiles are traversed with
Spark joins and those within tiles inside tasks, so even a very large cluster of near duplicates
never ends up in a single task.
"""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.values import explode_rows
from bazaargraph.llm.arrays import list_offsets, batch_slices
from bazaargraph.llm.hamming_trie import build_tries, spanning_links
from bazaargraph.operators.ordering import with_row_number
from bazaargraph.session import get_shuffle_partitions
from bazaargraph.sources.scratch import IterationCheckpointer, materialize

BITS = 64

# Maximum number of fingerprints per tile.
TILE_SIZE = 2048

# More blocks give smaller subtrees but more tries. The target subtree size and the trie limit
# together determine the block count.
USUAL_SUBTREE = 256
_MAX_TRIES = 128

# Batch size, in fingerprints, for building and traversing tries within a task.
_PRINTS_PER_WALK = 2**16

_SUBTREE = ["top", "stem"]


def _trie_prefix_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return the prefix bitmask of each trie as a signed 64-bit integer."""
    masks: list[int] = []
    for n_blocks in count(max_distance + 1):
        blocks = [
            sum(1 << bit for bit in range(i, BITS, n_blocks)) for i in range(n_blocks)
        ]
        next_masks = [
            sum(subset) for subset in combinations(blocks, n_blocks - max_distance)
        ]
        if masks and len(next_masks) > _MAX_TRIES:
            break
        masks = next_masks
        if n_fingerprints >> min(mask.bit_count() for mask in masks) <= USUAL_SUBTREE:
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Group each subtree's leaves into numbered ``(top, stem, node, ones, zeros, prints)`` tiles."""
    leaves = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<long>")).alias("top")
    )
    leaves = leaves.withColumn("stem", F.col("fingerprint").bitwiseAND(F.col("top")))
    return (
        with_row_number(leaves, _SUBTREE, ["fingerprint"], "position")
        .groupBy(*_SUBTREE, F.floor((F.col("position") - 1) / tile_size).alias("node"))
        .agg(
            F.bit_and("fingerprint").alias("ones"),
            F.bitwise_not(F.bit_or("fingerprint")).alias("zeros"),
            F.sort_array(F.collect_list("fingerprint")).alias("prints"),
        )
    )


def _with_node_values(pairs: DataFrame, nodes: DataFrame, value: Column) -> DataFrame:
    """Look up ``value`` for both nodes of each pair, as ``of_left`` and ``of_right``."""
    for side in ("left", "right"):
        values = nodes.select(
            *_SUBTREE, F.col("node").alias(side), value.alias(f"of_{side}")
        )
        pairs = pairs.join(values, [*_SUBTREE, side])
    return pairs


def _candidate_tile_pairs(
    tiles: DataFrame, height: int, max_distance: int
) -> DataFrame:
    """Traverse each subtree top-down and return the pairs of distinct tiles that are not pruned."""
    left = F.col("left")
    right = F.col("right")
    node = F.col("node")
    children = [
        {"left": 2 * left + a, "right": 2 * right + b} for a in (0, 1) for b in (0, 1)
    ]
    min_distance = sum(
        F.bit_count(
            F.col(f"of_{side}.ones").bitwiseAND(F.col(f"of_{other_side}.zeros"))
        )
        for side, other_side in (("left", "right"), ("right", "left"))
    )
    pairs = None
    checkpointer = IterationCheckpointer()
    for level in reversed(range(height)):
        nodes = tiles.groupBy(*_SUBTREE, F.shiftright(node, level).alias("node")).agg(
            F.bit_and("ones").alias("ones"), F.bit_and("zeros").alias("zeros")
        )
        candidates = nodes.filter(node % 2 == 1).select(
            *_SUBTREE, (node - 1).alias("left"), node.alias("right")
        )
        if pairs is not None:
            candidates = candidates.union(
                pairs.select(*_SUBTREE, explode_rows(*children))
            )
        with_masks = _with_node_values(candidates, nodes, F.struct("ones", "zeros"))
        pairs = checkpointer.advance(
            with_masks.filter(min_distance <= max_distance).select(*candidates.columns)
        )
    return pairs


def _link_tiles(tile_groups: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(src, dst)`` edges; each row's ``tiles`` holds one tile to self-join or two to join."""

    def traverse_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(
                list_offsets(batch["tiles"].flatten())[list_offsets(batch["tiles"])]
            )
            for row_slice in batch_slices(sizes, _PRINTS_PER_WALK):
                rows = batch["tiles"][row_slice]
                tile_offsets = list_offsets(rows)
                fingerprint_offsets = list_offsets(rows.flatten())
                fingerprints = rows.flatten().flatten().to_numpy().view(np.uint64)
                tries = build_tries(fingerprints, fingerprint_offsets)
                is_single_tile = np.diff(tile_offsets) == 1
                in_self_join = np.repeat(is_single_tile, sizes[row_slice])[tries.first]
                siblings = tries.child[in_self_join & (tries.child >= 0)]
                left = np.concatenate([tile_offsets[:-1][~is_single_tile], siblings])
                src, dst = spanning_links(
                    fingerprints, tries, left, left + 1, max_distance
                )
                yield pa.record_batch(
                    {"src": src.view(np.int64), "dst": dst.view(np.int64)}
                )

    repartitioned = tile_groups.repartition(
        get_shuffle_partitions(tile_groups.sparkSession), F.xxhash64("tiles")
    )
    return repartitioned.mapInArrow(traverse_tries, "src long, dst long")


def hamming_links(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``(src, dst)`` edges connecting fingerprints within ``max_distance`` bits.

    The edges give the same connected components as the full set of matching pairs.
    ``fingerprints`` must hold distinct ``fingerprint`` values and should be cheap to read.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"the distance must be from 0 to {BITS // 2 - 1} bits")
    tiles = _build_tiles(
        fingerprints, _trie_prefix_masks(fingerprints.count(), max_distance), tile_size
    )
    tiles = materialize(
        tiles.filter((F.size("prints") >= min(2, tile_size)) | (F.col("node") > 0))
    )
    tile_groups = tiles.select(F.array("prints").alias("tiles"))
    (last_tile,) = tiles.agg(F.max("node")).first()
    if last_tile:
        large_subtrees = materialize(
            tiles.join(tiles.filter(F.col("node") == 1), _SUBTREE, "left_semi")
        )
        pairs = _candidate_tile_pairs(
            large_subtrees, last_tile.bit_length(), max_distance
        )
        pair_fingerprints = _with_node_values(pairs, large_subtrees, F.col("prints"))
        tile_groups = tile_groups.union(
            pair_fingerprints.select(F.array("of_left", "of_right"))
        )
    return _link_tiles(tile_groups, max_distance)
