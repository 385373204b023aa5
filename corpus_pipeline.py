"""Corpus pipeline: toxicity filtering, near-deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Every stage except the last filters the rows of ``docs`` and preserves all columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.llm.corpus import read_corpus_table
from bazaargraph.llm.decontamination import drop_contaminated
from bazaargraph.llm.queries import encode_with_digests, train_toxicity_model
from bazaargraph.llm.simhash import drop_near_duplicates
from bazaargraph.llm.toxicity import drop_toxic
from bazaargraph.session import build_session
from bazaargraph.sources.scratch import clear_scratch, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic passage, using a model trained on the labels in ``sf_dir``.

    Empty texts are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id from each group of near duplicates.

    All null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item in ``sf_dir``. Empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's token ids and a digest of the decoded text. Empty texts have no tokens."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline over a folder of corpus tables, and save the encoded documents."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.data_dir).write.parquet(args.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
