"""Store a tokenized corpus as a directory of sequence files and a manifest that orders them.

Each task attempt writes uniquely named files, and readers only use the files listed in the
manifest, which Spark commits. Output from failed or duplicate attempts is therefore never visible.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bazaargraph.llm.arrays import (
    BATCH_BYTES_CONFIG_KEY,
    list_array,
    list_offsets,
    pack_ids,
    text_batch_slices,
)
from bazaargraph.llm.corpus import document_key, text_or_empty
from bazaargraph.llm.library_encoder import LibraryEncoder
from bazaargraph.llm.sequence_files import (
    BATCH_TOKENS,
    SequenceFile,
    SequenceLayout,
    SequenceWriter,
)
from bazaargraph.operators.ordering import with_preceding_sum
from bazaargraph.session import holding, get_shuffle_partitions
from bazaargraph.sources import filesystem

SEQUENCE_LENGTH = 2048

# Roll over to a new file once the current one reaches this many tokens.
FILE_TOKENS = 2**27

# Bytes of text encoded per batch. Larger batches contain more repeated words.
_ENCODED_BYTES = 24 * 2**20

_FILE_ORDER = ("task", "part")


def _append_end_token(token_ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = list_offsets(token_ids)
    values = np.insert(token_ids.flatten().to_numpy(), offsets[1:], end_id)
    return list_array(offsets + np.arange(len(offsets)), values)


def _open_sequence_files(
    folder: str, manifest_batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[SequenceFile, int]]:
    for batch in manifest_batches:
        for entry in batch.to_pylist():
            with SequenceFile(f"{folder}/{entry['file']}") as file:
                yield file, entry["before"]


class TokenStore:
    """Stores token ids in ascending ``doc_id`` order, packed into fixed-length sequences.

    ``folder`` must be accessible to PyArrow on every executor: a shared mount, HDFS, S3 or GCS.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        hadoop_fs, path = filesystem.resolve_hadoop_path(spark, f"{folder}/sequences")
        self.files_uri = hadoop_fs.makeQualified(path).toUri().toASCIIString()

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        sequence_length: int = SEQUENCE_LENGTH,
        file_tokens: int = FILE_TOKENS,
    ) -> None:
        """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and write a new store.

        Null or empty text produces only ``end_id``. Long texts span multiple sequences without
        truncation. Null doc ids sort first. Rows with duplicate ids are all written, ordered by
        text hash. Other columns are ignored, and empty input produces an empty store. The texts
        are shuffled once, to range-partition them by id; tokens are never shuffled.
        """
        if filesystem.exists(self._spark, f"{self._folder}/manifest"):
            raise FileExistsError(f"{self._folder} already holds a token store")
        if end_id < 0 or sequence_length < 1:
            raise ValueError(
                "the end id must not be negative, and sequences must not be empty"
            )
        tokenizer_json = self._spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text("utf-8")
        )
        max_token_id = max(LibraryEncoder(tokenizer_json.value).greatest_id, end_id)
        doc_id_type = docs.schema["doc_id"].dataType
        files_uri = self.files_uri
        layout = SequenceLayout(
            length=sequence_length,
            batch_rows=max(1, min(BATCH_TOKENS, file_tokens) // sequence_length),
            id_type=pa.uint16() if max_token_id < 2**16 else pa.uint32(),
            doc_id_type=to_arrow_type(doc_id_type),
            pad_id=end_id,
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
            encoder = None
            for batch in batches:
                encoder = encoder or LibraryEncoder(tokenizer_json.value)
                for batch_slice in text_batch_slices(
                    batch["text"], min(_ENCODED_BYTES, file_tokens)
                ):
                    token_ids = encoder.encode(batch["text"][batch_slice])
                    yield batch["doc_id"][batch_slice], _append_end_token(
                        token_ids, end_id
                    )

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            chunks = encode_batches(batches)
            for part, first_chunk in enumerate(chunks):
                file_name = f"{partition_id:06}-{part:04}-{uuid.uuid4().hex}.arrow"
                with SequenceWriter(f"{files_uri}/{file_name}", layout) as writer:
                    for chunk in chain([first_chunk], chunks):
                        writer.add(*chunk)
                        if writer.n_tokens >= file_tokens:
                            break
                yield pa.record_batch(
                    {
                        "task": [partition_id],
                        "part": [part],
                        "file": [file_name],
                        "first_doc_id": first_chunk[0][:1],
                        "n_documents": [writer.n_documents],
                        "n_tokens": [writer.n_tokens],
                        "n_sequences": [writer.n_sequences],
                    }
                )

        filesystem.make_folder(self._spark, f"{self._folder}/sequences")
        manifest = (
            docs.select("doc_id", text_or_empty().alias("text"))
            .repartitionByRange(get_shuffle_partitions(self._spark), document_key())
            .sortWithinPartitions("doc_id", F.xxhash64("text"))
            .mapInArrow(
                write_files,
                f"task long, part long, file string, first_doc_id {doc_id_type.simpleString()},"
                " n_documents long, n_tokens long, n_sequences long",
            )
        )
        with holding(self._spark, {BATCH_BYTES_CONFIG_KEY: str(_ENCODED_BYTES)}):
            filesystem.write_atomically_if_absent(
                self._spark, f"{self._folder}/manifest", manifest.write.parquet
            )

    def manifest(self) -> DataFrame:
        """Return one row per ``file`` under ``files_uri``; ``(task, part)`` defines file order."""
        return self._spark.read.parquet(f"{self._folder}/manifest")

    def _files(self, count_col: str) -> DataFrame:
        """Return the manifest with ``before``, the sum of ``count_col`` over preceding files.

        The rows are distributed across tasks.
        """
        return with_preceding_sum(
            self.manifest(), (), _FILE_ORDER, F.col(count_col), "before"
        )

    def index(self) -> DataFrame:
        """Return ``(uri, first_sequence, n_sequences)`` for each ``SequenceFile``."""
        uri = F.concat(F.lit(f"{self.files_uri}/"), "file").alias("uri")
        files = self._files("n_sequences")
        return files.select(uri, F.col("before").alias("first_sequence"), "n_sequences")

    def documents(self) -> DataFrame:
        """Read documents as ``(doc_id, start, ids)``, where ``start`` is the global token offset.

        Token ids are packed as little-endian 32-bit integers; use ``unpack_ids_column`` to convert
        them to an array.
        """
        files = self._files("n_tokens")
        files_uri = self.files_uri

        def read_documents(
            manifest_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file, offset in _open_sequence_files(files_uri, manifest_batches):
                for doc_ids, starts, ids in file.documents():
                    ids = pack_ids(ids)
                    yield pa.record_batch(
                        {"doc_id": doc_ids, "start": offset + starts, "ids": ids}
                    )

        doc_id_type = files.schema["first_doc_id"].dataType.simpleString()
        return files.mapInArrow(
            read_documents, f"doc_id {doc_id_type}, start long, ids binary"
        )

    def sequences(self) -> DataFrame:
        """Read ``(sequence, input_ids, attention_mask)`` rows, numbered from 0 across the store."""
        files_uri = self.files_uri

        def read_sequences(
            manifest_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file, offset in _open_sequence_files(files_uri, manifest_batches):
                for batch in file.batches():
                    yield pa.record_batch(
                        {
                            "sequence": offset + np.arange(batch.num_rows),
                            "input_ids": batch["input_ids"].cast(pa.list_(pa.int32())),
                            "attention_mask": batch["attention_mask"].cast(
                                pa.list_(pa.bool_())
                            ),
                        }
                    )
                    offset += batch.num_rows

        return self._files("n_sequences").mapInArrow(
            read_sequences,
            "sequence long, input_ids array<int>, attention_mask array<boolean>",
        )
