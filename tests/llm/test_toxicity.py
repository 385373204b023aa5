"""Tests for maximal-scoring segment detection and the toxicity classifier."""

import os
import zlib
from pathlib import Path
from statistics import mean
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaargraph.llm.corpus import read_corpus_table
from bazaargraph.llm.queries import is_held_out, toxicity_scores
from bazaargraph.llm.segments import log_e_value, maximal_segments
from bazaargraph.llm.toxicity import (
    _sample_training_examples,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_text,
    read_stored_rows,
    table,
)
from tests.support import assert_same_rows, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed, n_words=20):
    # Synthetic test data: the nonsense words are placeholders for toxic terms.
    return f"{make_text((seed, 1), n_words)} Zorkish {make_text((seed, 2), 5)} vrexx {make_text((seed, 3), 9)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(n) if n % 4 == 0 else make_text(n, 40) for n in range(12_000)
    ]
    # Add many duplicates of one toxic document that contains a rare but harmless word.
    texts += [f"{make_toxic_text('copied')} harmless {make_text('end', 3)}"] * 200
    labels = [(n, int("vrexx" in text)) for n, text in enumerate(texts)]
    labels += [(None, 1), (1, None), (0, 0), (99_999, 1), (2, 0)]
    return fit_toxicity(
        documents(spark, enumerate(texts)), table(spark, labels, LABEL_SCHEMA)
    )


def reference_maximal_segments(scores, start, stop):
    """Find the top-scoring segment by brute force (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, a),
        (a, b, sum(scores[a:b])),
        *reference_maximal_segments(scores, b, stop),
    ]


@settings(max_examples=500)
@given(st.lists(st.integers(-6, 5), max_size=18))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_segment_scan_runs_in_linear_time_without_merges():
    assert len(maximal_segments(np.tile([1.0, -2.0], 100_000))) == 100_000


def test_additional_passages_lower_log_e_value():
    assert (
        log_e_value([6.0, 5.0, 5.0])
        < log_e_value([5.0, 6.0])
        < log_e_value([6.0])
        == -6.0
    )
    assert log_e_value([6.0, -1.0]) == -6.0


def test_finds_all_toxic_passages_in_long_document(spark, model):
    text = "İ😀 " + make_toxic_text("a", 30_000) + "\n" + make_toxic_text("b", 30_000)
    (result,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert result.score > 0.5
    assert [text[passage.start : passage.stop] for passage in result.passages] == [
        f"Zorkish {make_text((seed, 2), 5)} vrexx" for seed in "ab"
    ]


def test_model_scores_unseen_words_by_stem_and_ignores_training_duplicates(model):
    assert model.assess("zorkest zorky")["score"] > 0.5
    assert model.assess("harmless " * 50)["score"] < 0.5


def test_toxic_only_word_scores_no_lower_than_its_stem(spark):
    # Synthetic test data: each variant of the toxic term occurs once and has a unique long stem.
    variants = [f"vrexx{letter}ing" for letter in ascii_lowercase]
    texts = [
        f"{make_text((word, 1), 10)} {word} {make_text((word, 2), 10)}"
        for word in variants
    ]
    texts += [make_text(n, 40) for n in range(200)]
    labels = table(
        spark, [(n, int(n < len(variants))) for n in range(len(texts))], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)
    unseen_score, *seen_scores = model.log_odds(" ".join(["vrexx9", *variants]))
    assert min(seen_scores) >= unseen_score > 0


def test_training_sample_respects_limit_with_duplicate_ids(spark):
    rows = [(min(n, 400), make_text(n, 20)) for n in range(800)]
    labels = table(spark, [(n, int(n == 400)) for n in range(401)], LABEL_SCHEMA)
    examples = _sample_training_examples(documents(spark, rows), labels, limit=30)
    assert_same_rows(examples.groupBy("toxic").count(), [(False, 30), (True, 1)])


def test_near_duplicates_do_not_produce_toxic_terms(spark):
    original = make_text("flood", 100).split()
    near_duplicates = [
        [*original[: n % 100], f"other{n}", *original[n % 100 + 1 :]]
        for n in range(3000)
    ]
    texts = [*map(" ".join, near_duplicates), *(make_text(n, 40) for n in range(500))]
    labels = table(
        spark,
        [(n, int(n < len(near_duplicates))) for n in range(len(texts))],
        LABEL_SCHEMA,
    )
    assert not fit_toxicity(documents(spark, enumerate(texts)), labels).terms


@pytest.mark.parametrize("clean", [EDGE_CASE_DOCUMENTS, []])
def test_scores_edge_case_rows_and_drops_only_toxic_ones(spark, model, clean):
    toxic = [(doc_id, make_toxic_text(doc_id)) for doc_id, _ in clean]
    docs = documents(spark, clean + toxic)
    scored = score_toxicity(docs, model).filter(F.col("score").between(0, 1))
    assert_same_rows(
        scored.select("doc_id", F.col("score") >= 0.5, F.size("passages")),
        [(n, False, 0) for n, _ in clean] + [(n, True, 1) for n, _ in toxic],
    )
    assert_same_rows(drop_toxic(docs, model), documents(spark, clean))


@pytest.mark.parametrize("labels", [[], [(8, 1)], [(5, 1), (3, 0)], [(7, 1), (-2, 0)]])
def test_model_with_too_few_labels_drops_no_documents(spark, labels):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    model = fit_toxicity(docs, table(spark, labels, LABEL_SCHEMA))
    assert drop_toxic(docs, model).count() == len(EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_precision_and_recall(spark, scale):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / scale)
    rows = collect_rows(
        toxicity_scores(spark, data_dir).select("doc_id", "held_out", "predicted")
    )
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 5 == 0) for n, held_out, _ in rows
    )
    predictions = {
        doc_id: prediction for doc_id, held_out, prediction in rows if held_out
    }
    labels = read_stored_rows(data_dir, "labels", "doc_id", "toxic", "quality")
    eval_rows = [
        (predictions[n], toxic, quality)
        for n, toxic, quality in labels
        if n in predictions
    ]
    assert mean(toxic for flagged, toxic, _ in eval_rows if flagged) >= 0.95
    assert (
        mean(flagged for flagged, toxic, quality in eval_rows if toxic and quality)
        >= 0.95
    )
    # Some low-quality documents are labelled toxic even though their words were replaced by noise.
    assert mean(flagged for flagged, toxic, _ in eval_rows if toxic) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path):
    flipped = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_corpus_table(spark, medium_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(Path(medium_dir) / "documents.parquet")
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, medium_dir)
    )
