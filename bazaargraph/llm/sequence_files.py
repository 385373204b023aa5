"""Read and write files of fixed-length token sequences in the Arrow IPC file format.

The format is an Arrow stream followed by an index of its record batches. Each row is a sequence:

* ``input_ids``: a fixed-size list of unsigned 16- or 32-bit token ids,
* ``attention_mask``: a fixed-size list of booleans, false only for padding in the file's last row,
* ``doc_ids`` and ``doc_offsets``: the ids and offsets of the documents that start in the row.

Files are uncompressed and all batches but the last have the same row count, so a sequence can be
located directly from its index and read in place.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow import fs

from bazaargraph.llm.arrays import list_array, list_offsets

# Approximate number of tokens per record batch.
BATCH_TOKENS = 2**20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class SequenceLayout:
    """Layout settings shared by all sequence files in a token store."""

    length: int
    batch_rows: int
    id_type: pa.DataType
    doc_id_type: pa.DataType
    pad_id: int

    def schema(self) -> pa.Schema:
        """Return the Arrow schema of a sequence file."""
        return pa.schema(
            {
                "input_ids": pa.list_(self.id_type, self.length),
                "attention_mask": pa.list_(pa.bool_(), self.length),
                "doc_ids": pa.list_(self.doc_id_type),
                "doc_offsets": pa.list_(pa.int32()),
            }
        )


class SequenceWriter:
    """Packs documents into a new sequence file, keeping less than one record batch buffered."""

    def __init__(self, uri: str, layout: SequenceLayout) -> None:
        filesystem, path = _resolve_filesystem(uri)
        self._layout = layout
        self._sink = filesystem.open_output_stream(path)
        self._writer = pa.ipc.new_file(self._sink, layout.schema())
        self._ids = np.empty(0, layout.id_type.to_pandas_dtype())
        self._starts = np.empty(0, np.int64)
        self._doc_ids = pa.array([], layout.doc_id_type)
        self.n_documents = self.n_tokens = self.n_sequences = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        with self._sink, self._writer:
            if len(self._ids) and not any(exc_info):
                self._write_batch(len(self._ids))

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        """Append documents. Each must contain at least one token."""
        values = token_ids.flatten().to_numpy().astype(self._ids.dtype)
        self._starts = np.concatenate(
            [self._starts, len(self._ids) + list_offsets(token_ids)[:-1]]
        )
        self._ids = np.concatenate([self._ids, values])
        self._doc_ids = pa.concat_arrays(
            [self._doc_ids, doc_ids.cast(self._doc_ids.type)]
        )
        self.n_documents += len(token_ids)
        self.n_tokens += len(values)
        while len(self._ids) >= (
            batch_tokens := self._layout.batch_rows * self._layout.length
        ):
            self._write_batch(batch_tokens)

    def _write_batch(self, n_ids: int) -> None:
        length = self._layout.length
        ids = np.pad(
            self._ids[:n_ids], (0, -n_ids % length), constant_values=self._layout.pad_id
        )
        mask = np.ones(len(ids), bool)
        mask[n_ids:] = False
        first_doc_indices = np.searchsorted(
            self._starts, np.arange(0, len(ids) + 1, length)
        )
        n_docs = first_doc_indices[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            list_array(first_doc_indices, self._doc_ids[:n_docs]),
            list_array(
                first_doc_indices, (self._starts[:n_docs] % length).astype(np.int32)
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, self._layout.schema()))
        self.n_sequences += len(ids) // length
        self._ids, self._doc_ids = self._ids[n_ids:], self._doc_ids[n_docs:]
        self._starts = self._starts[n_docs:] - n_ids


class SequenceFile:
    """Random-access sequence file reader. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_filesystem(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = self._reader.get_batch(0).num_rows
        last = self._reader.num_record_batches - 1
        self._n_sequences = (
            last * self._batch_rows + self._reader.get_batch(last).num_rows
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._n_sequences

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views into the file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch = self._reader.get_batch(index // self._batch_rows)
        row = index % self._batch_rows
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over the file's record batches in order."""
        return map(self._reader.get_batch, range(self._reader.num_record_batches))

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, pa.ListArray]]:
        """Yield chunks of complete documents as (doc ids, token offsets in the file, token ids)."""
        # Buffer the most recently started document, since it may continue in the next batch.
        buffer = []
        starts = np.empty(0, np.int64)
        position = 0
        doc_ids = pa.array([], self._reader.schema.field("doc_ids").type.value_type)
        for batch in self.batches():
            sequences = batch["input_ids"]
            offsets = batch["doc_offsets"]
            row_starts = (
                offsets.value_parent_indices().to_numpy() * sequences.type.list_size
            )
            starts = np.concatenate(
                [starts, position + row_starts + offsets.flatten().to_numpy()]
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            buffer.append(sequences.flatten().filter(batch["attention_mask"].flatten()))
            position += len(buffer[-1])
            if len(starts) > 1:
                ids = pa.concat_arrays(buffer)
                yield doc_ids[:-1], starts[:-1], list_array(starts - starts[0], ids)
                buffer = [ids[starts[-1] - starts[0] :]]
                starts = starts[-1:]
                doc_ids = doc_ids[-1:]
        ids = pa.concat_arrays(buffer)
        yield doc_ids, starts, list_array(np.array([0, len(ids)]), ids)
