"""Encode Arrow string arrays with the ``tokenizers`` library."""

import json
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bazaargraph.llm.arrays import (
    gather_lists,
    list_array,
    lengths_to_offsets,
    text_batch_slices,
)
from bazaargraph.llm.tokenizer_spec import added_tokens, is_plain_byte_level

# The byte-level pattern always starts a new pre-token when one of these follows a letter.
_WORD_DELIMITERS = " \n,."

# Input bytes per tokenizer call, kept small because encodings are far larger than their texts.
_BYTES_PER_CALL = 16_384


def _byte_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _layout(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and UTF-8 bytes of an Arrow string array."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at guaranteed pre-token boundaries; return the words and each text's word offset."""
    offsets, data = _layout(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        _byte_table(ascii_letters)[prev_bytes]
        & _byte_table(_WORD_DELIMITERS)[next_bytes]
    )
    is_boundary[:-2] |= (
        (prev_bytes == ord(" ")) & (next_bytes > ord(" ")) & (next_bytes <= ord("~"))
    )
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return words, np.searchsorted(splits, offsets)


class LibraryEncoder:
    """Encodes texts with ``tokenizers``, without padding, truncating or adding special tokens.

    A plain byte-level tokenizer never merges across words, so each distinct word in an array is
    encoded only once. This produces the same ids in less than half the time.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        added = added_tokens(spec)
        self._by_word = is_plain_byte_level(spec) and set(_WORD_DELIMITERS).isdisjoint(
            "".join(added)
        )
        self.greatest_id = max(vocabulary.values())
        # Each character of a byte-level token represents one byte, except in added tokens.
        self._token_bytes = np.zeros(self.greatest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in added:
            self._token_bytes[vocabulary[token]] = len(token.encode())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            return self._encode_texts(texts)
        words, word_offsets = _split_words(texts)
        words = words.dictionary_encode()
        return gather_lists(
            self._encode_words(words.dictionary), words.indices, word_offsets
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            np.array(encoding.ids, np.int32)
            for batch_slice in text_batch_slices(texts, _BYTES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        id_batches = [np.empty(0, np.int32)]
        for batch_slice in text_batch_slices(words, _BYTES_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [words[batch_slice].to_pylist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        word_starts = _layout(words)[0]
        token_starts = lengths_to_offsets(self._token_bytes[ids])
        return list_array(np.searchsorted(token_starts, word_starts), ids)
