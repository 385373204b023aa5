"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bazaargraph.llm.arrays import limit_arrow_batch_size
from bazaargraph.llm.corpus import (
    document_key,
    unused_column_name,
    text_or_empty,
    with_row_key,
)
from bazaargraph.llm.hamming_join import BITS, hamming_links
from bazaargraph.operators.joins import broadcast_or_salted_join
from bazaargraph.operators.structure import find_component_roots
from bazaargraph.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42

# Shingles per bit-counting batch, small enough that the counts fit in 16 bits.
_SHINGLES_PER_COUNT = 2**15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() only affects A-Z and split() only recognizes ASCII whitespace.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text``: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are weighted by
    frequency. Text shorter than ``shingle_words`` forms one shingle; null or blank text gives zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text_or_empty().cast("binary"))


def _with_canonical_keys(
    docs: DataFrame, key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(fingerprint, key, leader)`` per row, where ``leader`` is its group's minimum key."""
    limit_arrow_batch_size(docs.sparkSession)
    rows = docs.select(
        key.alias("key"), fingerprint(shingle_words).alias("fingerprint")
    )
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    n_fingerprints = fingerprints.count()
    vertices = fingerprints.select(F.col("fingerprint").alias("id"))
    roots = find_component_roots(
        vertices, hamming_links(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    canonical_by_root = (
        fingerprints.join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("key").alias("leader"))
    )
    canonical_by_fingerprint = broadcast_or_salted_join(
        roots, canonical_by_root, n_fingerprints, "root", "fingerprint"
    ).drop("root")
    return broadcast_or_salted_join(
        rows, canonical_by_fingerprint, n_fingerprints, "fingerprint", "row"
    ).drop("row")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ``doc_id`` in the connected component, with nulls sorting first. Texts with no words
    have fingerprint zero, which is linked like any other. Long texts are not truncated, and other
    columns are ignored.

    Fingerprints are shuffled instead of texts. They are deduplicated first, and the pairs within a
    group are never enumerated.
    """
    return _with_canonical_keys(
        docs, document_key(), shingle_words, max_distance
    ).select("key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group, preserving all columns."""
    key_col = unused_column_name(docs, "key")
    keyed_docs = with_row_key(docs, key_col)
    rows = _with_canonical_keys(keyed_docs, F.col(key_col), shingle_words, max_distance)
    canonical_keys = rows.filter(F.col("key") == F.col("leader")).select(
        F.col("key").alias(key_col)
    )
    return keyed_docs.join(canonical_keys, key_col, "left_semi").drop(key_col)
