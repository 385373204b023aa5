"""Test that token counts derived from BPE merges match the tokenizer library."""

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaargraph.llm.corpus import tokenizer_file
from bazaargraph.llm.merging import (
    ABSORBED,
    PreTokenCache,
    merge_pairs,
    build_merge_table,
)
from bazaargraph.llm.queries import TOKENIZER_FILENAME, token_counts
from bazaargraph.llm.token_counts import with_token_counts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_texts,
    documents,
    reference_token_ids,
    get_physical_plan,
    read_stored_rows,
)
from tests.support import assert_same_rows

SYMBOLS = st.integers(0, 4)


@settings(max_examples=300)
@given(
    st.lists(SYMBOLS, max_size=20),
    st.dictionaries(st.tuples(SYMBOLS, SYMBOLS), SYMBOLS),
)
def test_heap_merge_matches_naive_bpe(symbols, rules):
    ranks = {pair: rank for rank, pair in enumerate(rules)}
    expected = list(symbols)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(pairwise(expected)) if p in rules
    ]:
        _, i = min(candidates)
        expected[i : i + 2] = [rules[expected[i], expected[i + 1]]]
    n_merges = merge_pairs(
        symbols, build_merge_table([(ranks[p], *p, rules[p]) for p in rules], 4)
    )
    assert [symbol for symbol in symbols if symbol != ABSORBED] == expected
    assert len(symbols) - n_merges == len(expected)


def test_pretoken_cache_evicts_entries_when_full():
    cache = PreTokenCache(len)
    assert [cache[letter * 5_000_000] for letter in "abcdefgh"] == [5_000_000] * 8
    assert len(cache) <= 3


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS, list(enumerate(make_edge_case_texts(1500))), []]
)
def test_counts_match_reference_tokenizer(spark, rows):
    docs_df = documents(spark, rows).withColumn("n_tokens", F.lit("stale"))
    result_df = with_token_counts(docs_df, tokenizer_file(TOKENIZER_FILENAME))
    assert result_df.columns == docs_df.columns
    expected = [(doc_id, len(reference_token_ids(text))) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", "n_tokens"), expected)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(documents(spark, []), tokenizer_file("word_bpe_49k.json"))


def test_job_counts_tokens_for_all_documents_without_shuffle(spark, small_dir):
    texts = read_stored_rows(small_dir, "documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), len(reference_token_ids(text)))
        for doc_id, text in texts
    ]
    result_df = token_counts(spark, small_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(result_df, [(*row, row[2] > 1024) for row in counts])
