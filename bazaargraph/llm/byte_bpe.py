"""Byte-level BPE over overlapping chunks, so that long documents are tokenized in parallel.

Each document is split into overlapping chunks. Chunks are pre-tokenized independently, so their
first boundaries may be wrong. Once a chunk shares a boundary with the previous chunk, their later
boundaries agree, so the two are aligned there. The spans between alignment points are then encoded.
"""

import base64
import struct
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaargraph.llm.arrays import (
    binary_array,
    gather_lists,
    limit_arrow_batch_size,
    list_array,
    list_offsets,
    lengths_to_offsets,
    text_batch_slices,
    unpack_ids,
)
from bazaargraph.llm.corpus import document_key, text_or_empty
from bazaargraph.llm.merging import (
    ABSORBED,
    PreTokenCache,
    MergeTable,
    merge_pairs,
    build_merge_table,
)
from bazaargraph.llm.pretokens import (
    BYTE_LEVEL_PATTERN,
    PreTokenizer,
    make_pretokenizer,
)
from bazaargraph.session import get_shuffle_partitions

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256

# Boundaries within this many characters of a chunk's end may be artifacts of truncation.
_LOOKAHEAD = 3


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line has a base64 token and its rank (the token id)."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _merge_table_from_ranks(ranks: Mapping[bytes, int]) -> MergeTable:
    """Build a merge rule for each token pair that concatenates to a token, at that token's rank."""
    merges = (
        (rank, ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    )
    return build_merge_table(merges, max(ranks.values()))


def _concat_chunks(column: str) -> Column:
    """Aggregate a document's string or binary chunks by concatenating them in ``index`` order."""
    return F.expr(f"listagg({column}) WITHIN GROUP (ORDER BY index)")


def _split_into_chunks(texts_df: DataFrame, chunk_size: int, overlap: int) -> DataFrame:
    """Split each distinct document into overlapping chunks, spread across all partitions.

    Return ``(key, index, text, copies)``.
    """
    # Using substrings would rescan the text from the start for every chunk.
    bodies = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_size}}}+"), 0)
    overlap_text = F.coalesce(
        F.left(F.get("bodies", F.col("index") + 1), F.lit(overlap)), F.lit("")
    )
    return (
        texts_df.select(document_key().alias("key"), bodies.alias("bodies"))
        .withColumn("index", F.explode(F.sequence(F.lit(0), F.size("bodies") - 1)))
        .select(
            "key",
            "index",
            F.concat(F.get("bodies", "index"), overlap_text).alias("text"),
        )
        .repartition(get_shuffle_partitions(texts_df.sparkSession), "key", "index")
        .groupBy("key", "index", "text")
        .agg(F.count("*").alias("copies"))
    )


def _find_chunk_boundaries(
    chunks_df: DataFrame, pretokenize: PreTokenizer, chunk_size: int, overlap: int
) -> DataFrame:
    """Find the non-overlapping span of each chunk, from ``start`` to ``stop``.

    ``stitched`` is true if all adjacent chunks of the document share a pre-token boundary.
    """

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def find_overlap_boundaries(texts: pa.Array) -> pa.Array:
        heads, tails = [], []
        for text in texts:
            offsets = lengths_to_offsets(list(map(len, pretokenize(text.as_py()))))
            is_truncated = offsets[-1] == chunk_size + overlap
            safe_offsets = offsets[offsets <= offsets[-1] - _LOOKAHEAD * is_truncated]
            heads.append(safe_offsets[safe_offsets <= overlap].tolist())
            tails.append(
                (safe_offsets[safe_offsets >= chunk_size] - chunk_size).tolist()
            )
        boundary_arrays = [
            pa.array(lists, pa.list_(pa.int32())) for lists in (heads, tails)
        ]
        return pa.StructArray.from_arrays(boundary_arrays, ["head", "tail"])

    document_window = Window.partitionBy("key")
    ordered_window = document_window.orderBy("index")
    shared_offsets = F.array_intersect(
        F.lag("seams.tail").over(ordered_window), "seams.head"
    )
    return (
        chunks_df.select("key", "index", find_overlap_boundaries("text").alias("seams"))
        .withColumn(
            "start",
            F.when(F.col("index") == 0, 0).otherwise(F.array_min(shared_offsets)),
        )
        .withColumn(
            "stop",
            F.coalesce(F.lead("start").over(ordered_window), F.lit(0)) + chunk_size,
        )
        .withColumn("stitched", F.every(F.isnotnull("start")).over(document_window))
        .drop("seams")
    )


def _build_encoder_inputs(
    chunks_df: DataFrame, boundaries_df: DataFrame, chunk_size: int
) -> DataFrame:
    """Return the spans to encode as ``(key, index, copies, text, length)``.

    Only the first ``length`` characters of ``text`` are encoded; the rest is lookahead context.
    """
    joined_df = chunks_df.join(boundaries_df, ["key", "index"])
    aligned_df = joined_df.filter("stitched").select(
        "key",
        "index",
        "copies",
        F.substr("text", F.col("start") + 1).alias("text"),
        (F.col("stop") - F.col("start")).alias("length"),
    )
    reassembled_df = (
        joined_df.filter(~F.col("stitched"))
        .withColumn("body", F.left("text", F.lit(chunk_size)))
        .groupBy("key", "copies")
        .agg(F.min("index").alias("index"), _concat_chunks("body").alias("text"))
        .withColumn("length", F.length("text"))
    )
    return aligned_df.unionByName(reassembled_df)


class ByteBpe:
    """Byte-level BPE tokenizer using a rank table, matching ``tiktoken`` without special tokens.

    The table is broadcast; its size depends on the vocabulary, not the corpus.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = BYTE_LEVEL_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        limit_arrow_batch_size(spark)
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._merges = spark.sparkContext.broadcast(_merge_table_from_ranks(ranks))
        self._split = make_pretokenizer(pattern)

    def encode(
        self,
        docs_df: DataFrame,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> DataFrame:
        """Tokenize every row, including duplicates, to ``(doc_id, ids)``, ignoring other columns.

        Ids are packed as little-endian 32-bit integers; use ``unpack_ids_column`` to get an array.

        Null or empty text produces no ids. Documents that fit in one chunk are not shuffled. If
        adjacent chunks share no boundary, e.g. when a pre-token is longer than the overlap, the
        document is encoded whole. Chunk and overlap sizes therefore affect only the query plan,
        never the ids.
        """
        if not _LOOKAHEAD < overlap_chars <= chunk_chars:
            raise ValueError(
                f"the overlap must be above {_LOOKAHEAD} and at most one chunk"
            )
        texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
        needs_chunking = F.length("text") > chunk_chars
        chunks_df = _split_into_chunks(
            texts_df.filter(needs_chunking), chunk_chars, overlap_chars
        )
        boundaries_df = _find_chunk_boundaries(
            chunks_df, self._split, chunk_chars, overlap_chars
        )
        long_docs_df = (
            _build_encoder_inputs(chunks_df, boundaries_df, chunk_chars)
            .withColumn("ids", self._encoded("text", "length"))
            .groupBy("key", "copies")
            .agg(_concat_chunks("ids").alias("ids"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("key.doc_id", "ids")
        )
        short_docs_df = texts_df.filter(~needs_chunking).select(
            "doc_id", self._encoded("text", F.lit(chunk_chars))
        )
        return long_docs_df.union(short_docs_df)

    def _encoded(self, text_col: str, length_col: Column | str) -> Column:
        """Encode the pre-tokens within the first ``length_col`` characters of ``text_col``."""
        ranks = self._ranks
        merges = self._merges
        byte_ids = self._byte_ids
        pretokenize = self._split

        def encode_pretoken(pretoken: str) -> bytes:
            pretoken_bytes = pretoken.encode()
            if (token_id := ranks.value.get(pretoken_bytes)) is not None:
                return struct.pack("<I", token_id)
            symbols = [byte_ids[byte] for byte in pretoken_bytes]
            n_ids = len(symbols) - merge_pairs(symbols, merges.value)
            return struct.pack(
                f"<{n_ids}I", *[symbol for symbol in symbols if symbol != ABSORBED]
            )

        def encode_span(text: str, length: int, cache: PreTokenCache) -> bytes:
            pretokens = pretokenize(text)
            if length < len(text):
                del pretokens[
                    bisect_right(list(accumulate(map(len, pretokens))), length) :
                ]
            return b"".join(map(cache.__getitem__, pretokens))

        @F.arrow_udf("binary")
        def encode_spans(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            cache = PreTokenCache(encode_pretoken)
            for texts, lengths in batches:
                for batch_slice in text_batch_slices(texts):
                    spans = zip(
                        texts[batch_slice].to_pylist(), lengths[batch_slice].to_pylist()
                    )
                    yield pa.array(
                        [encode_span(*span, cache) for span in spans], pa.binary()
                    )

        return encode_spans(text_col, length_col)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, ids, decoded)``, where ``decoded`` is the concatenated token bytes.

        Null ids decode to empty bytes, and an unknown id raises an error.
        """
        ranks = self._ranks

        # Passing the ids through lets Spark chain this UDF with the upstream encoder in one worker.
        @F.arrow_udf("struct<ids: binary, decoded: binary>")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab_ids = pa.array(ranks.value.values(), pa.int32())
            vocab_bytes = np.frombuffer(b"".join(ranks.value), np.uint8)
            vocab_tokens = list_array(
                lengths_to_offsets(list(map(len, ranks.value))), vocab_bytes
            )
            for packed in batches:
                for batch_slice in text_batch_slices(packed.fill_null(b"")):
                    id_lists = unpack_ids(packed[batch_slice])
                    indices = pc.index_in(id_lists.flatten(), vocab_ids)
                    if indices.null_count:
                        raise ValueError("a token id is not in the vocabulary")
                    texts = gather_lists(vocab_tokens, indices, list_offsets(id_lists))
                    decoded = binary_array(
                        list_offsets(texts), texts.flatten().to_numpy()
                    )
                    yield pa.StructArray.from_arrays(
                        [packed[batch_slice], decoded], ["ids", "decoded"]
                    )

        return encoded_df.select("doc_id", decode_ids("ids").alias("both")).select(
            "doc_id", "both.*"
        )
