"""Detect toxic passages as the maximal-scoring segments of a text's per-word log-odds.

Each word is scored by its log-odds in toxic versus clean text, smoothed with Dirichlet priors.
Neutral words score slightly below zero, so a segment only extends while toxic words are frequent.
In clean text of n words, the top segment score follows an extreme-value distribution: the expected
number of segments that reach a score S (the E-value) is about K n exp(-S). K is fitted on clean
examples, and a passage is flagged if its E-value is at most ``SIGNIFICANCE``. As a result, a short
toxic passage is not diluted by a long document, and length alone does not cause false positives.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bazaargraph.functions.values import hash_uniform
from bazaargraph.llm.arrays import limit_arrow_batch_size, text_batch_slices
from bazaargraph.llm.corpus import text_or_empty
from bazaargraph.llm.segments import log_e_value, maximal_segments
from bazaargraph.operators.joins import broadcast_if_small
from bazaargraph.operators.ranking import get_top_k_per_group
from bazaargraph.sources.scratch import materialize

# Maximum number of labelled training documents per class.
MAX_EXAMPLES = 10_000

# Maximum number of words, and of stems per length. The terms with the strongest evidence are kept.
MAX_TERMS = 100_000

# Maximum E-value of a toxic passage (its expected count in clean text of the same length).
SIGNIFICANCE = 0.01

# A word's prior comes from other occurrences of its longest stem, a stem's from the next shorter.
_STEM_LENGTHS = (4, 5, 6)

# Suffix that distinguishes a whole word from a stem with the same letters.
_WORD_END = " "

# Total pseudo-count of a term's Dirichlet prior over the two classes.
_PRIOR_COUNT = 8.0

# Log-likelihood ratio above which a term's observed toxic rate is considered significant.
_MIN_LOG_LIKELIHOOD_RATIO = 10.0

# Terms below this toxic-to-clean odds ratio indicate a language or topic rather than toxicity.
_MIN_ODDS_RATIO = 4.0

# Examples are near-duplicates if their MinHash values match for any of these seeds.
_MINHASH_SEEDS = range(3)
_SHINGLE_WORDS = 5

_WORD_PATTERN = re.compile(r"\w+")

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "stop": pa.int32(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_ASSESSMENT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "passages": pa.list_(_PASSAGE_TYPE),
        "n_words": pa.int32(),
        "best_log_odds": pa.float64(),
    }
)


def _split_words(text: str) -> list[str]:
    return " ".join(_WORD_PATTERN.findall(text)).lower().split()


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of term log-odds and the fitted E-value constant K (``chances_per_word``)."""

    terms: dict[str, float] = field(default_factory=dict)
    background: float = 0.0
    chances_per_word: float = 0.0

    def log_odds(self, text: str) -> np.ndarray:
        """Return each word's log-odds, falling back to its longest stem, then ``background``."""
        words = _split_words(text)
        word_scores = {}
        get_term_score = self.terms.get
        for word in set(words):
            whole_word = word + _WORD_END
            score = self.background
            for stem_length in _STEM_LENGTHS:
                score = get_term_score(whole_word[:stem_length], score)
            word_scores[word] = get_term_score(whole_word, score)
        return np.fromiter(map(word_scores.get, words), float)

    def assess(self, text: str, significance: float = SIGNIFICANCE) -> dict:
        """Return a text's overall score and its significant passages, with character offsets."""
        scores = self.log_odds(text)
        segments = maximal_segments(scores)
        log_search_space = math.log(max(1.0, self.chances_per_word * len(scores)))
        best_score = max((segment.score for segment in segments), default=0.0)
        significant = [
            s for s in segments if log_search_space - s.score <= math.log(significance)
        ]
        normalized_scores = [
            segment.score - log_search_space for segment in significant
        ] or [best_score - log_search_space]
        spans = (
            [match.span() for match in _WORD_PATTERN.finditer(text)]
            if significant
            else []
        )
        return {
            "score": significance
            / (significance + math.exp(log_e_value(normalized_scores))),
            "passages": [
                (
                    spans[start][0],
                    spans[stop - 1][1],
                    score,
                    math.exp(log_search_space - score),
                )
                for start, stop, score in significant
            ],
            "n_words": len(scores),
            "best_log_odds": best_score,
        }


def _assess_toxicity(
    model: ToxicityModel, significance: float = SIGNIFICANCE
) -> Column:
    if not 0 < significance < 1:
        raise ValueError("the significance must lie between 0 and 1")

    @F.arrow_udf(from_arrow_type(_ASSESSMENT_TYPE))
    def assess_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.assess(text.as_py(), significance) for text in texts],
            _ASSESSMENT_TYPE,
        )

    return assess_texts(text_or_empty())


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop most near-duplicates with MinHash, so their neutral words are not learned as toxic."""
    words = F.split("text", r"\s+")
    shifted = [
        F.slice(words, offset + 1, F.size(words)) for offset in range(_SHINGLE_WORDS)
    ]
    shingles = F.transform(F.arrays_zip(*shifted), lambda shingle: F.xxhash64(shingle))

    def minhash(seed: int) -> Column:
        return F.array_min(
            F.transform("shingles", lambda hashed: F.xxhash64(F.lit(seed), hashed))
        )

    with_signatures = examples.withColumn("shingles", shingles).select(
        "toxic", "text", F.array(*map(minhash, _MINHASH_SEEDS)).alias("hashes")
    )
    for seed in _MINHASH_SEEDS:
        bucketed = with_signatures.withColumn("family", F.col("hashes")[seed])
        with_signatures = get_top_k_per_group(
            bucketed, ["toxic", "family"], ["text"], 1
        )
    return with_signatures.select("text", "toxic")


def _sample_by_hash(ids: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest id hashes. The ids must be distinct.

    A pre-filter passes about twice that many rows to the final task, so the risk of a short sample
    is negligible.
    """
    id_hash = hash_uniform(["doc_id"], 0)
    return (
        ids.where(id_hash * ids.count() <= 2 * limit + 100)
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample ``(text, toxic)`` rows for up to ``limit`` labelled ids per class, one text per id."""
    doc_labels = materialize(
        labels.select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    toxic, clean = (
        _sample_by_hash(doc_labels.where(condition), limit)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_labels = broadcast_if_small(toxic.union(clean), 2 * limit)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return _drop_near_duplicate_examples(
        get_top_k_per_group(texts, ["doc_id"], ["text"], 1)
    )


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count each word's distinct contexts per class, returning ``(word, toxic, clean)``.

    A context is the previous and next word. A passage repeated many times therefore counts once,
    which keeps its neutral words from being learned as toxic.
    """

    @F.arrow_udf("array<string>")
    def split_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_batch_slices(texts):
                yield pa.array(
                    map(_split_words, texts[batch_slice].to_pylist()),
                    pa.list_(pa.string()),
                )

    context_hash = F.hash(
        F.get("words", F.col("at") - 1), F.get("words", F.col("at") + 1)
    )
    return (
        examples.select("toxic", split_words("text").alias("words"))
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .select("word", "toxic", context_hash)
        .where(F.isnotnull("word"))
        .distinct()
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )


def _log_likelihood_ratio(expected_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's observed toxic rate against ``expected_rate``."""
    total_count = F.col("toxic") + F.col("clean")
    return sum(
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (total_count * rate))
        for name, rate in (("toxic", expected_rate), ("clean", 1 - expected_rate))
    )


def _smoothed_toxic_rate(toxic: Column, clean: Column, prior: Column | float) -> Column:
    """Return the toxic rate, smoothed towards ``prior`` with pseudo-counts."""
    return (toxic + _PRIOR_COUNT * prior) / (toxic + clean + _PRIOR_COUNT)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _fit_lexicon(word_counts: DataFrame, max_terms: int) -> ToxicityModel:
    """Fit log-odds for terms associated with toxic text, and one background value for the rest."""
    n_toxic, n_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (n_toxic and n_clean):
        return ToxicityModel()
    base_rate = n_toxic / (n_toxic + n_clean)
    toxic = F.col("toxic")
    clean = F.col("clean")
    stem = F.col("stem")
    is_toxic_term = (toxic / n_toxic > _MIN_ODDS_RATIO * clean / n_clean) & (
        _log_likelihood_ratio(base_rate) > _MIN_LOG_LIKELIHOOD_RATIO
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("toxic", "clean")
    ]
    inherited_prior = _smoothed_toxic_rate(
        stem["toxic"] - toxic, stem["clean"] - clean, stem["prior"]
    )
    prior = F.coalesce(inherited_prior, F.lit(base_rate))
    toxic_rate = _smoothed_toxic_rate(toxic, clean, prior).alias("share")
    counts = F.struct("toxic", "clean", prior.alias("prior")).alias("counts")
    whole_word = F.concat("word", F.lit(_WORD_END))

    # ``stem`` holds the counts and prior of the word's longest stem in the lexicon so far.
    null_stem = F.lit(None).cast("struct<toxic: long, clean: long, prior: double>")
    terms = {}
    word_counts = word_counts.withColumn("stem", null_stem)
    for term in [
        *(F.left(whole_word, F.lit(stem_length)) for stem_length in _STEM_LENGTHS),
        whole_word,
    ]:
        word_counts = word_counts.withColumn("term", term)
        selected_terms = materialize(
            word_counts.groupBy("term", "stem")
            .agg(*totals)
            .where(is_toxic_term | stem.isNotNull())
            .orderBy(_log_likelihood_ratio(base_rate).desc(), "term")
            .limit(max_terms)
            .select("term", toxic_rate, counts)
        )
        terms |= {
            row.term: _logit(row.share) - _logit(base_rate)
            for row in selected_terms.collect()
        }
        word_counts = (
            word_counts.join(
                broadcast_if_small(selected_terms.drop("share"), max_terms),
                "term",
                "left",
            )
            .where(F.isnull("counts") | (F.col("term") != whole_word))
            .withColumn("stem", F.coalesce("counts", "stem"))
            .drop("counts")
        )
    background_rate = (
        word_counts.where(stem.isNull())
        .agg(*totals)
        .select(_smoothed_toxic_rate(toxic, clean, base_rate))
    )
    return ToxicityModel(
        terms,
        background=min(0.0, _logit(background_rate.first()[0]) - _logit(base_rate)),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_examples`` documents per class of ``labels.toxic``.

    Labels with a null id, a null value or no matching document are ignored. A document with
    conflicting labels is treated as toxic. If several texts share an id, the first in sort order
    is used. If either class has no words, the model flags nothing.
    """
    limit_arrow_batch_size(docs.sparkSession)
    examples = materialize(_sample_training_examples(docs, labels, max_examples))
    model = _fit_lexicon(materialize(_count_word_contexts(examples)), max_terms)
    # Log-odds scores fix the Gumbel distribution's scale at 1, so only its location is estimated.
    clean_scores = examples.where(~F.col("toxic")).select(
        _assess_toxicity(model).alias("found")
    )
    exposure = F.sum(F.col("found.n_words") * F.exp(-F.col("found.best_log_odds")))
    (chances_per_word,) = clean_scores.agg(F.try_divide(F.count("*"), exposure)).first()
    return replace(model, chances_per_word=chances_per_word or 0.0)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Score each row's text, returning ``(doc_id, score, passages, n_words, best_log_odds)``.

    The score is between 0 and 1, and is at least 0.5 exactly when there is a significant passage.
    A passage covers the character range ``[start, stop)``. Null or empty texts have no passages,
    and long texts are not truncated. Rows, including duplicates, are scored independently without
    a shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)
    assessment = _assess_toxicity(model, significance).alias("found")
    return docs.select("doc_id", assessment).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a significant toxic passage, keeping all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.where(_assess_toxicity(model, significance)["score"] < 0.5)
