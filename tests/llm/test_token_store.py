"""Test that a token store returns the tokenizer library's output, ordered by document id."""

import json
import shutil
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bazaargraph.llm.arrays import unpack_ids_column
from bazaargraph.llm.corpus import tokenizer_file
from bazaargraph.llm.library_encoder import LibraryEncoder
from bazaargraph.llm.queries import TOKENIZER_FILENAME, token_files
from bazaargraph.llm.sequence_files import SequenceFile
from bazaargraph.llm.token_store import TokenStore
from bazaargraph.llm.tokenizer_spec import read_spec
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_texts,
    documents,
    reference_token_ids,
    make_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, collect_rows

ROWS = [*EDGE_CASE_DOCUMENTS, *enumerate(make_edge_case_texts(200), start=100)]


def read_stored_documents(store):
    return (
        store.documents().withColumn("ids", unpack_ids_column("ids")).orderBy("start")
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = TokenStore(spark, str(tmp_path_factory.mktemp("store") / "with space"))
    store.write(
        documents(spark, ROWS),
        tokenizer_file(TOKENIZER_FILENAME),
        0,
        16,
        file_tokens=500,
    )
    return store


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "word_bpe_49k.json"])
@pytest.mark.parametrize("texts", [make_edge_case_texts(3000), ["", "", ""], ["", "a"]])
def test_batch_encoding_matches_reference_tokenizer(name, texts):
    encoder = LibraryEncoder(json.dumps(read_spec(tokenizer_file(name))))
    expected = [reference_token_ids(text, name) for text in texts[1:]]
    assert encoder.encode(pa.array(texts)[1:]).to_pylist() == expected


def test_documents_round_trip_in_id_order(store):
    doc_ids, starts, ids = zip(*collect_rows(read_stored_documents(store)))
    assert_same_rows(
        zip(doc_ids, ids), [(n, [*reference_token_ids(text), 0]) for n, text in ROWS]
    )
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert starts == tuple(accumulate(map(len, ids[:-1]), initial=0))


def test_sequences_have_fixed_length_and_mask_only_padding(store):
    sequence_numbers, ids, masks = zip(
        *collect_rows(store.sequences().orderBy("sequence"))
    )
    assert sequence_numbers == tuple(range(len(sequence_numbers)))
    assert set(map(len, ids + masks)) == {16}
    unmasked_tokens = [
        token
        for row in zip(ids, masks)
        for token, is_unmasked in zip(*row)
        if is_unmasked
    ]
    assert unmasked_tokens == [
        n for row in read_stored_documents(store).collect() for n in row.ids
    ]
    assert sum(not all(mask) for mask in masks) <= store.manifest().count()


def test_sequence_file_supports_zero_copy_random_access(store):
    entry = store.manifest().orderBy("n_tokens", ascending=False).first()
    with SequenceFile(f"{store.files_uri}/{entry.file}") as file:
        batches = list(file.batches())
        assert len(batches) > 1 and len(file) == entry.n_sequences
        assert batches[0].schema.field("input_ids").type == pa.list_(pa.uint16(), 16)
        rows = pa.Table.from_batches(batches).to_pylist()
        allocated_before = pa.total_allocated_bytes()
        sequences = {index: file[index] for index in (len(file) - 1, 0, 777, 31)}
        assert pa.total_allocated_bytes() <= allocated_before
        for index, (ids, mask) in sequences.items():
            assert (
                ids.to_numpy(zero_copy_only=True).tolist() == rows[index]["input_ids"]
            )
            assert mask.to_pylist() == rows[index]["attention_mask"]
        with pytest.raises(IndexError):
            file[len(file)]


def test_index_locates_sequence_by_number(store):
    (entry,) = (
        store.index()
        .filter("900 - first_sequence BETWEEN 0 AND n_sequences - 1")
        .collect()
    )
    with SequenceFile(entry.uri) as file:
        ids, mask = (values.to_pylist() for values in file[900 - entry.first_sequence])
    assert_same_rows(store.sequences().filter("sequence = 900"), [(900, ids, mask)])


def test_rejects_overwriting_committed_store(spark, store):
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), tokenizer_file(TOKENIZER_FILENAME), 0)


def test_ignores_orphan_file_from_failed_task(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, [(1, "a text")]), tokenizer_file(TOKENIZER_FILENAME), 0
    )
    (sequence_path,) = (tmp_path / "sequences").iterdir()
    shutil.copy(sequence_path, sequence_path.with_name("000000-0000-lost.arrow"))
    assert store.documents().count() == 1


def test_preserves_token_ids_wider_than_16_bits(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILENAME))
    tokenizer.add_tokens([f"<é{n}>" for n in range(16_000)])
    tokenizer.save(str(tmp_path / "large.json"))
    text = make_text(1, 5) + "<é15999>" + make_text(2, 5)
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, [(1, text)]), str(tmp_path / "large.json"), 9)
    assert max(tokenizer.encode(text).ids) >= 2**16
    assert_same_rows(
        read_stored_documents(store), [(1, 0, [*tokenizer.encode(text).ids, 9])]
    )


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), tokenizer_file(TOKENIZER_FILENAME), 0)
    assert store.documents().count() == store.sequences().count() == 0


def test_job_lists_all_documents(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = [*reference_token_ids(text), 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(token_files(spark, small_dir), expected)
