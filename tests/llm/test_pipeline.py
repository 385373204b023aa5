"""Test that each corpus pipeline stage removes exactly the expected rows from its input."""

import pytest

import corpus_pipeline
from bazaargraph.llm.arrays import unpack_ids_column
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_text,
    rank_encoding,
    table,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = make_text("item", 30)


def make_toxic_text(seed):
    # Synthetic test data: the nonsense words are placeholders for insults.
    return f"{make_text((seed, 1), 20)} zorkish {make_text((seed, 2), 5)} vrexx {make_text((seed, 3), 9)}"


TOXIC_DOCS = [(n, make_toxic_text(n)) for n in range(100, 160)]
CLEAN_DOCS = [(n, make_text(n, 40)) for n in range(200, 400)]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1]),
    (401, CLEAN_DOCS[1][1].upper()),
    *(EDGE_CASE_DOCUMENTS[n] for n in (0, 1, 2, 5)),
]
CONTAMINATED_DOCS = [
    (500, f"{make_text('before', 50)} {BENCHMARK_ITEM} {make_text('after', 50)}")
]
EXPECTED_DOCS = [*CLEAN_DOCS, *EDGE_CASE_DOCUMENTS[3:5], *EDGE_CASE_DOCUMENTS[6:]]


def write_corpus(spark, data_dir, rows):
    labels = [(n, 1) for n, _ in TOXIC_DOCS[:50]] + [
        (n, 0) for n, _ in CLEAN_DOCS[:150]
    ]
    tables = {
        "documents": documents(spark, rows),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_filter_drops_only_its_target_rows(spark, tmp_path):
    groups = [TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, EXPECTED_DOCS]
    data_dir = write_corpus(spark, tmp_path, sum(groups, []))
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        input_df, expected_df = (
            documents(spark, sum(groups[start:], [])) for start in (n, n + 1)
        )
        filtered_df = stage(spark, input_df, data_dir)
        assert filtered_df.dtypes == input_df.dtypes
        assert_same_rows(filtered_df, expected_df)


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        (
            TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EXPECTED_DOCS,
            EXPECTED_DOCS,
        ),
        ([], []),
    ],
)
def test_encodes_documents_that_pass_all_filters(spark, tmp_path, rows, kept):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    expected = [
        (doc_id, rank_encoding().encode_ordinary(text or "")) for doc_id, text in kept
    ]
    assert_same_rows(result_df.select("doc_id", unpack_ids_column("ids")), expected)
