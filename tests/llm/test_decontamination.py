"""Test that spaced seeds find exactly the same overlaps as a brute-force window comparison."""

import re
from collections import defaultdict
from itertools import combinations
from operator import ne
from random import Random

import pytest
from pyspark.sql import functions as F

from bazaargraph.llm import decontamination
from bazaargraph.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from bazaargraph.llm.queries import benchmark_leaks
from bazaargraph.operators import joins
from bazaargraph.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    add_conflicting_columns,
    documents,
    get_physical_plan,
    make_text,
    read_stored_rows,
    table,
)
from tests.support import assert_same_rows


def make_benchmark_df(spark, rows):
    return add_conflicting_columns(table(spark, rows, "item_id long, text string"))


def replace_words(text, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def brute_force_matches(doc, item):
    doc = doc.split()
    item = item.split()
    starts_by_offset = defaultdict(list)
    for doc_pos in range(len(doc) - 12):
        for item_pos in range(len(item) - 12):
            if (
                sum(
                    map(ne, doc[doc_pos : doc_pos + 13], item[item_pos : item_pos + 13])
                )
                <= 2
            ):
                starts_by_offset[doc_pos - item_pos].append(item_pos)
    return [
        (offset + starts[0], starts[0], starts[-1] - starts[0] + 13)
        for offset, starts in starts_by_offset.items()
    ]


def test_tolerates_at_most_two_substitutions(spark):
    item = make_text("item", 13)
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    docs = [
        (n, replace_words(item, positions)) for n, positions in enumerate(substitutions)
    ]
    assert_same_rows(
        find_overlaps(documents(spark, docs), make_benchmark_df(spark, [(1, item)])),
        [
            (n, 1, 0, 0, 13)
            for n, positions in enumerate(substitutions)
            if len(positions) <= 2
        ],
    )


@pytest.mark.parametrize(
    ("limit", "crowded"), [(0, 32), (10**6, 32), (0, 0), (10**6, 1)]
)
def test_overlaps_match_brute_force(spark, monkeypatch, limit, crowded):
    monkeypatch.setattr(decontamination, "CROWDED_SEED", crowded)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    rng = Random(5)
    items = [
        make_text(n, size) for n, size in enumerate((14, 40, 64, 65, 117, 200))
    ] + ["la " * 20]
    items += [
        f"{make_text('template', 12)} {make_text(('own', n), 30)}" for n in range(3)
    ]
    docs = items[-1:]
    for n in range(70):
        words = rng.choice(items).split()
        excerpt = " ".join(
            words[rng.randrange(len(words) // 2) :][: rng.randint(10, 150)]
        )
        mutated = replace_words(excerpt, rng.sample(range(150), rng.randrange(40)))
        docs.append(
            f"{make_text(('a', n), n % 5)} {mutated} {make_text(('b', n), n % 3)}"
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        for overlap in brute_force_matches(doc, item)
    ]
    input_dfs = documents(spark, enumerate(docs)), make_benchmark_df(
        spark, enumerate(items)
    )
    assert len(expected) > 40
    assert_same_rows(find_overlaps(*input_dfs, broadcast_seeds=limit), expected)


def test_shared_template_does_not_cause_join_explosion(spark):
    template = make_text("template", 11)
    benchmark_df = make_benchmark_df(
        spark, [(n, f"{template} item{n} asks{n} this{n}") for n in range(5000)]
    )
    prefixes = [template, replace_words(template, [0])]
    docs_df = documents(
        spark, [(n, f"{prefixes[n % 2]} doc{n} goes{n} on") for n in range(10_000)]
    )
    grouped_flags = flag_contaminated(docs_df, benchmark_df).groupBy(
        F.col("doc_id") % 2, "leak_start", "leak_stop"
    )
    assert_same_rows(grouped_flags.count(), [(0, 0, 13, 5000), (1, None, None, 5000)])


@pytest.mark.parametrize("crowded", [32, 0])
def test_handles_edge_case_rows_in_both_inputs(spark, monkeypatch, crowded):
    monkeypatch.setattr(decontamination, "CROWDED_SEED", crowded)
    item = make_text("item", 20)
    short_item = make_text("short", 8)
    too_short_item = make_text("tiny", 7)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (None, item),
            (1, short_item),
            (1, short_item),
            (2, too_short_item),
            (3, None),
            (4, ""),
        ],
    )
    reformatted_item = item.upper().replace(" ", ",\n")
    contaminated_rows = [
        (None, f"{make_text('long', 50_000)} {reformatted_item}"),
        *[(7, f"{short_item}. {item}")] * 2,
    ]
    clean_rows = [
        *EDGE_CASE_DOCUMENTS,
        (30, too_short_item),
        (31, replace_words(short_item, [7])),
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    assert_same_rows(
        flag_contaminated(docs_df, benchmark_df),
        [(doc_id, False, None, None) for doc_id, _ in clean_rows]
        + [(None, True, 50_000, 50_020), *[(7, True, 0, 28)] * 2],
    )
    expected_overlaps = [
        (None, None, 50_000, 0, 20),
        (7, 1, 0, 0, 8),
        (7, None, 8, 0, 20),
    ]
    assert_same_rows(find_overlaps(docs_df, benchmark_df), expected_overlaps)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), documents(spark, clean_rows)
    )


@pytest.mark.parametrize(("n_docs", "n_items"), [(0, 1), (1, 0)])
def test_empty_input_has_no_overlaps(spark, n_docs, n_items):
    rows = [(1, make_text(1, 20))]
    clean_df = drop_contaminated(
        documents(spark, rows * n_docs), make_benchmark_df(spark, rows * n_items)
    )
    assert clean_df.count() == n_docs


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    monkeypatch.setattr(decontamination, "materialize", record_plan_and_materialize)
    items = [
        normalize(text) for (text,) in read_stored_rows(medium_dir, "benchmark", "text")
    ]
    docs = [
        (n, normalize(text))
        for n, text in read_stored_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        benchmark_leaks(spark, medium_dir).select("doc_id", "contaminated"),
        [(doc_id, any(item in text for item in items)) for doc_id, text in docs],
    )
    assert plans and not re.search("Python|Arrow|Pandas|RDD", "".join(plans))
