"""Count tokens without producing ids, as each pre-token's byte length minus its BPE merges."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaargraph.llm.arrays import limit_arrow_batch_size, text_batch_slices
from bazaargraph.llm.corpus import text_or_empty
from bazaargraph.llm.merging import (
    PreTokenCache,
    MergeTable,
    merge_pairs,
    build_merge_table,
)
from bazaargraph.llm.pretokens import make_pretokenizer
from bazaargraph.llm.tokenizer_spec import (
    added_tokens,
    byte_alphabet,
    is_plain_byte_level,
    read_spec,
)


def _merge_table_from_model(model: dict) -> MergeTable:
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = (
        (rank, vocab[left], vocab[right], vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    )
    return build_merge_table(merges, max(vocab.values()))


def _token_count(spark: SparkSession, text: Column, spec: dict) -> Column:
    # Safe to broadcast: the merge table scales with the vocabulary, not the corpus.
    merge_table = spark.sparkContext.broadcast(_merge_table_from_model(spec["model"]))
    byte_symbols = [spec["model"]["vocab"][char] for char in byte_alphabet()]
    added_token_pattern = re.compile(
        "|".join(map(re.escape, added_tokens(spec))) or r"\A(?!)"
    )
    pretokenize = make_pretokenizer()

    def count_pretoken(pretoken: str) -> int:
        symbols = [byte_symbols[byte] for byte in pretoken.encode()]
        return len(symbols) - merge_pairs(symbols, merge_table.value)

    def count_text(text: str, cache: PreTokenCache) -> int:
        parts = added_token_pattern.split(text)
        n_bpe_tokens = sum(
            sum(map(cache.__getitem__, pretokenize(part))) for part in parts
        )
        return n_bpe_tokens + len(parts) - 1

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = PreTokenCache(count_pretoken)
        for texts in batches:
            for batch_slice in text_batch_slices(texts):
                token_counts = [
                    count_text(text, cache) for text in texts[batch_slice].to_pylist()
                ]
                yield pa.array(token_counts, pa.int64())

    return count_tokens(text)


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, using a byte-level ``tokenizers`` file.

    BOS and EOS tokens are not included, and each occurrence of an added token counts as one. Null
    or empty text has zero tokens, and long texts are not truncated. All rows are kept, including
    duplicates, and an existing ``n_tokens`` column is replaced. No shuffle is required.
    """
    spec = read_spec(tokenizer_path)
    if not is_plain_byte_level(spec):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "n_tokens", _token_count(docs.sparkSession, text_or_empty(), spec)
    )
