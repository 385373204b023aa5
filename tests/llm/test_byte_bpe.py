"""Test that byte-level BPE matches tiktoken and round-trips regardless of chunking."""

import struct
from hashlib import sha256

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from bazaargraph.llm.arrays import pack_ids_column, unpack_ids_column
from bazaargraph.llm.byte_bpe import (
    ByteBpe,
    _split_into_chunks,
    _find_chunk_boundaries,
    read_ranks,
)
from bazaargraph.llm.corpus import tokenizer_file
from bazaargraph.llm.pretokens import make_pretokenizer
from bazaargraph.llm.queries import RANKS_FILENAME, bpe_digests
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_texts,
    documents,
    rank_encoding,
    read_stored_rows,
    table,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, read_ranks(tokenizer_file(RANKS_FILENAME)))


def assert_round_trip(codec, encoded_df, rows, encoding):
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, encoding.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert_same_rows(
        codec.decode(encoded_df).withColumn("ids", unpack_ids_column("ids")), expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_round_trips_edge_case_rows(spark, codec, rows):
    assert_round_trip(
        codec, codec.encode(documents(spark, rows)), rows, rank_encoding()
    )


@pytest.mark.parametrize("sizes", [(4, 4), (9, 7), (24, 16), (1000, 50)])
def test_token_ids_are_independent_of_chunk_size(spark, codec, sizes):
    rows = list(
        enumerate(make_edge_case_texts(600) + make_edge_case_texts(900, longest=8))
    )
    encoded_df = codec.encode(documents(spark, rows), *sizes)
    assert_round_trip(codec, encoded_df, rows, rank_encoding())


def test_chunks_align_at_first_shared_boundary(spark):
    # The second chunk begins inside "'ll", and the third inside "seem".
    chunks_df = _split_into_chunks(
        documents(spark, [(1, "so we'llbe seem to do")]), 7, 7
    )
    boundaries_df = _find_chunk_boundaries(chunks_df, make_pretokenizer(), 7, 7).drop(
        "key"
    )
    assert_same_rows(
        boundaries_df, [(0, 0, 10, True), (1, 3, 8, True), (2, 1, 7, True)]
    )


def test_encodes_exactly_when_chunk_boundaries_never_align(spark):
    name = "byte_bpe_multi_50k.tiktoken"
    pattern = r"\p{N}{1,3}|\P{N}"
    codec = ByteBpe(spark, read_ranks(tokenizer_file(name)), pattern)
    rows = [(n, "x" * n + "1234567890" * 12) for n in range(4)]
    encoded_df = codec.encode(documents(spark, rows), 16, 10)
    assert_round_trip(codec, encoded_df, rows, rank_encoding(name, pattern))


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, codec):
    partial_utf8_id = rank_encoding().encode_single_token(b"\xc3")

    def decode_ids(*id_lists):
        ids_df = table(spark, enumerate(id_lists), "doc_id long, ids array<int>")
        packed_df = ids_df.withColumn(
            "ids", F.when(F.isnotnull("ids"), pack_ids_column("ids"))
        )
        return codec.decode(packed_df).select("decoded")

    assert_same_rows(
        decode_ids([partial_utf8_id], [], None), [(b"\xc3",), (b"",), (b"",)]
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_ids([60_000]).collect()


def test_job_computes_digests_for_all_documents(spark, medium_dir):
    expected = []
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        ids = rank_encoding().encode_ordinary(text)
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text.encode())
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert_same_rows(bpe_digests(spark, medium_dir), expected)
