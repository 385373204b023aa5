"""Benchmark decontamination using spaced seeds, implemented with built-in Spark functions only.

A document overlaps a benchmark item if they share a 13-word window with at most two word
substitutions. Matching ignores case and punctuation.

A seed is the hash of the words selected by a mask that skips some positions. For any two
substituted positions, at least one mask placement avoids both, so an equi-join on seeds has no
false negatives. Each seed hit gives a candidate alignment, which is then verified word by word.

A hot seed, shared by many items (e.g. items generated from one template), would align every
document containing it with all of those items. To avoid this fan-out, the full windows around such
hits are hashed once per combination of substituted positions, so only matching windows are joined.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaargraph.functions.values import explode_rows
from bazaargraph.llm.corpus import document_key, drop_documents, text_or_empty
from bazaargraph.operators.joins import (
    broadcast_or_salted_join,
    broadcast_if_small,
    lookup_join,
)
from bazaargraph.sources.scratch import materialize

# Broadcast a benchmark with at most this many seeds to avoid shuffling the corpus.
BROADCAST_SEEDS = 1_000_000

# A seed with more benchmark occurrences than this is hot. Affects performance, not results.
CROWDED_SEED = 32

# Items are split into overlapping chunks ("pieces") of this many words to bound the work per hit.
_PIECE_WORDS = 64

# Number of 64-bit cells in the Bloom filter used when the benchmark is too large to broadcast.
_SIEVE_CELLS = 2**22

_WORD = r"[\p{L}\p{N}\p{M}]++"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks guaranteed to detect a match; 0 marks a skipped word.

    Items shorter than ``window`` must match exactly and in full. Items with fewer than
    ``min_words`` words are skipped, since such phrases occur in clean text by chance.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        if (
            not min(map(len, self.masks))
            <= self.min_words
            <= self.window
            <= _PIECE_WORDS
        ):
            raise ValueError(
                f"needs shortest mask <= min_words <= window <= {_PIECE_WORDS}"
            )
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {changed}"
                )


def _word_hashes() -> Column:
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _with_seeds(texts: DataFrame, config: SpacedSeeds) -> DataFrame:
    """Explode ``words`` into one row per mask placement, with its position ``at`` and ``seed``."""
    position, size = F.col("at"), F.size("words")

    def hash_seed(mask_id: int, mask: str) -> Column:
        selected = [
            F.get("words", position + i) for i, bit in enumerate(mask) if bit == "1"
        ]
        return F.when(
            position + len(mask) <= size, F.xxhash64(F.lit(mask_id), *selected)
        )

    seeds = F.array(
        *[hash_seed(mask_id, mask) for mask_id, mask in enumerate(config.masks)]
    )
    return (
        texts.select("*", F.explode(F.sequence(F.lit(0), size)).alias("at"))
        .select("*", F.explode(seeds).alias("seed"))
        .filter(F.isnotnull("seed"))
    )


def _chunk_benchmark(benchmark: DataFrame, config: SpacedSeeds) -> DataFrame:
    """Return ``(item_id, item_start, piece, words)`` chunks that overlap to cover every window."""
    last_start = F.greatest(F.size("words") - config.window, F.lit(0))
    starts = F.sequence(F.lit(0), last_start, F.lit(_PIECE_WORDS - config.window + 1))
    return (
        benchmark.select("item_id", _word_hashes().alias("words"))
        .withColumn("item_start", F.explode(starts))
        .withColumn("words", F.slice("words", F.col("item_start") + 1, _PIECE_WORDS))
        .filter(F.size("words") >= config.min_words)
        .withColumn("piece", F.xxhash64("words"))
        .distinct()
    )


def _prefilter_seeds(seeds: DataFrame, index: DataFrame) -> DataFrame:
    """Filter ``seeds`` with a fixed-size Bloom filter of ``index``; false positives may remain."""
    cell = F.pmod("seed", F.lit(_SIEVE_CELLS)).alias("cell")
    bits = F.expr("shiftleft(1L, int(seed >> 58)) | shiftleft(1L, int(seed >> 52))")
    bloom_filter = index.groupBy(cell).agg(F.bit_or(bits).alias("bits"))
    candidates = seeds.select("*", cell).join(F.broadcast(bloom_filter), "cell")
    return candidates.filter(F.col("bits").bitwiseAND(bits) == bits).select(
        *seeds.columns
    )


def _preceding_hash(config: SpacedSeeds) -> Column:
    """Hash the words spanned by the longest mask placed one position before ``at``."""
    position = F.col("at")
    span = max(map(len, config.masks))
    return F.when(position > 0, F.xxhash64(F.slice("words", position, span)))


def _build_seed_index(chunks: DataFrame, config: SpacedSeeds) -> DataFrame:
    """Build an inverted index of ``(seed, piece, piece_at, length, piece_lead)`` postings.

    A hot seed gets a single placeholder row instead of one per occurrence, with a null ``piece``
    that spans all windows around the seed.
    """
    postings = _with_seeds(chunks, config).select(
        "seed", "piece", "at", F.size("words"), _preceding_hash(config)
    )
    postings = materialize(
        postings.toDF("seed", "piece", "piece_at", "length", "piece_lead")
    )
    hot_seeds = materialize(
        postings.groupBy("seed").count().filter(F.col("count") > CROWDED_SEED)
    )
    if not (n_hot_seeds := hot_seeds.count()):
        return postings
    margin = config.window - min(map(len, config.masks))
    placeholders = hot_seeds.select(
        "seed", *map(F.lit, (None, margin, margin + config.window, None))
    )
    # A hot-seed hit aligns with no chunk, so the next hit must be treated as the start of a run.
    previous_position = (
        Window.partitionBy("piece").orderBy("piece_at").rangeBetween(-1, -1)
    )
    regular_postings = (
        broadcast_or_salted_join(
            postings, hot_seeds, n_hot_seeds, "seed", "piece", "left"
        )
        .withColumn(
            "piece_lead",
            F.when(F.count("count").over(previous_position) == 0, F.col("piece_lead")),
        )
        .filter(F.isnull("count"))
    )
    return materialize(regular_postings.drop("count").union(placeholders))


def _find_alignments(
    texts: DataFrame, index: DataFrame, config: SpacedSeeds, limit: int
) -> DataFrame:
    """Return candidate alignments as ``(key, piece, shift, found)``.

    ``found`` holds the words of the text that align with the chunk at offset ``shift``.
    """
    shift = (F.col("at") - F.col("piece_at")).alias("shift")
    # Consecutive hits give the same alignment, so only the first of each run is needed.
    is_first = F.coalesce(F.col("lead") != F.col("piece_lead"), F.lit(True))
    seeds = _with_seeds(texts, config)
    if index.count() <= limit:
        hits = seeds.join(F.broadcast(index), "seed").withColumn(
            "lead", _preceding_hash(config)
        )
        hits = hits.filter(is_first).withColumn("shift", shift)
    else:
        seeds = (
            _prefilter_seeds(seeds, index)
            .withColumn("lead", _preceding_hash(config))
            .drop("words")
        )
        shifts = lookup_join(seeds, index, "seed").filter(is_first)
        hits = texts.join(
            shifts.select("key", "piece", "length", shift).distinct(), "key"
        )
    start = F.greatest("shift", F.lit(0))
    aligned_words = F.slice(
        "words", start + 1, F.col("shift") + F.col("length") - start
    )
    return hits.select("key", "piece", "shift", aligned_words.alias("found")).distinct()


def _verify_alignments(alignments: DataFrame, config: SpacedSeeds) -> DataFrame:
    """Keep alignments that have a matching window, with the matched range ``[first, stop)``."""
    offset = F.greatest(-F.col("shift"), F.lit(0))
    word_matches = F.transform(
        "found", lambda word, i: word == F.get("words", offset + i)
    )
    window = F.least(F.size("words"), F.lit(config.window))
    min_matches = window - F.when(
        window == config.window, config.substitutions
    ).otherwise(0)

    def get_match_start(_: Column, i: Column) -> Column:
        n_matches = F.size(F.array_remove(F.slice("agree", i + 1, window), False))
        return F.when(
            (i + window <= F.size("agree")) & (n_matches >= min_matches), offset + i
        )

    match_range = {
        "first": F.array_min("starts"),
        "stop": F.array_max("starts") + window,
    }
    return (
        alignments.withColumn("agree", word_matches)
        .withColumn("starts", F.transform("agree", get_match_start))
        .select("key", "piece", "shift", explode_rows(match_range))
        .filter(F.isnotnull("first"))
    )


def _extract_windows(contexts: DataFrame, config: SpacedSeeds) -> DataFrame:
    """Return ``(key, start, words)`` windows around hot-seed hits, truncated at the end of text."""
    start = F.explode(
        F.sequence(F.lit(0), F.lit(config.window - min(map(len, config.masks))))
    )
    return (
        contexts.withColumn("at", start)
        .withColumn("start", F.greatest("shift", F.lit(0)) + F.col("at"))
        .select(
            "key",
            "start",
            F.slice("found", F.col("at") + 1, config.window).alias("words"),
        )
        .filter(F.size("words") >= config.min_words)
        .distinct()
    )


def _variant_hashes(config: SpacedSeeds) -> Column:
    """Hash a full window once per combination of masked positions, or a short window unmasked."""
    position_sets = F.lit(
        list(map(list, combinations(range(config.window), config.substitutions)))
    )

    def hash_variant(positions: Column) -> Column:
        def mask_word(word: Column, i: Column) -> Column:
            return F.when(F.array_contains(positions, i), 0).otherwise(word)

        return F.xxhash64(F.transform("words", mask_word))

    masked_hashes = F.transform(position_sets.cast("array<array<int>>"), hash_variant)
    exact_hash = F.array(F.xxhash64("words"))
    return F.when(F.size("words") == config.window, masked_hashes).otherwise(exact_hash)


def _match_hot_seeds(
    doc_contexts: DataFrame,
    chunk_contexts: DataFrame,
    config: SpacedSeeds,
    every_item: bool,
) -> DataFrame:
    """Join windows around hot seeds on variant hashes, in ``_verify_alignments`` column order."""
    is_complete = (F.size("words") == config.window) | (F.col("start") == 0)
    location = F.struct(
        F.col("key").alias("piece"), "start", F.size("words").alias("size")
    )
    targets = _extract_windows(chunk_contexts, config).filter(is_complete)
    targets = targets.select(
        F.explode(_variant_hashes(config)).alias("variant"), location.alias("place")
    )
    if not every_item:
        targets = targets.groupBy("variant").agg(F.min("place").alias("place"))
    targets = materialize(targets)

    windows = materialize(_extract_windows(doc_contexts, config))
    prefix_hashes = [
        F.xxhash64(F.slice("words", 1, n))
        for n in range(config.min_words, config.window)
    ]
    variant = F.explode(F.concat(_variant_hashes(config), F.array(*prefix_hashes)))
    probes = windows.select("words").distinct().withColumn("variant", variant)
    matches = lookup_join(
        probes, broadcast_if_small(targets, targets.count()), "variant"
    )
    matches = materialize(matches.select("words", "place").distinct())
    first = F.col("place.start")
    return broadcast_or_salted_join(
        windows, matches, matches.count(), "words", "key"
    ).select(
        "key", "place.piece", F.col("start") - first, first, first + F.col("place.size")
    )


def _find_matching_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SpacedSeeds,
    limit: int,
    every_item: bool,
) -> DataFrame:
    """Find all document windows that match a benchmark item, merged into one span per alignment.

    Reports every matching item if ``every_item`` is set, otherwise at least one per window.
    """
    item_chunks = materialize(_chunk_benchmark(benchmark, config))
    n_chunks = item_chunks.count()
    chunks = item_chunks.select("piece", "words").distinct()
    texts = docs.select(document_key().alias("key"), _word_hashes().alias("words"))
    index = _build_seed_index(chunks, config)
    is_hot = F.isnull("piece")
    alignments = materialize(_find_alignments(texts, index, config, limit))
    # Chunk rows are wide, so scale up the row count used for the broadcast decision.
    candidates = broadcast_or_salted_join(
        alignments, chunks, n_chunks * _PIECE_WORDS // 8, "piece", "key"
    )
    verified = _verify_alignments(candidates, config)
    if not (doc_contexts := alignments.filter(is_hot)).isEmpty():
        chunk_contexts = _find_alignments(
            chunks.toDF("key", "words"), index.filter(is_hot), config, limit
        )
        verified = verified.union(
            _match_hot_seeds(doc_contexts, chunk_contexts, config, every_item)
        )
    if not every_item:
        first_occurrence = F.min(F.struct("item_id", "item_start")).alias("use")
        item_chunks = (
            item_chunks.groupBy("piece").agg(first_occurrence).select("piece", "use.*")
        )
    item_start = F.col("item_start")
    first = F.col("first")
    return (
        broadcast_or_salted_join(
            materialize(verified), item_chunks.drop("words"), n_chunks, "piece", "key"
        )
        .groupBy("key", "item_id", (F.col("shift") - item_start).alias("diagonal"))
        .agg(
            F.min(F.col("shift") + first).alias("doc_start"),
            F.min(item_start + first).alias("item_start"),
            (F.max(item_start + F.col("stop")) - F.min(item_start + first)).alias(
                "n_words"
            ),
        )
        .drop("diagonal")
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SpacedSeeds = SpacedSeeds(),
    broadcast_seeds: int = BROADCAST_SEEDS,
) -> DataFrame:
    """Return ``(doc_id, item_id, doc_start, item_start, n_words)`` for each matching alignment.

    ``benchmark`` has columns ``(item_id, text)``. Positions are zero-based word offsets, and an
    overlap spans the first through the last matching window. Neither documents nor items are
    truncated. Null and empty texts never match, null ids are valid, and duplicate rows count once.
    Other columns are ignored. ``broadcast_seeds`` affects only the query plan, not the result.
    """
    overlaps = _find_matching_windows(
        docs, benchmark, config, broadcast_seeds, every_item=True
    )
    return overlaps.select(
        "key.doc_id", "item_id", "doc_start", "item_start", "n_words"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``(doc_id, contaminated, leak_start, leak_stop)`` for every row of ``docs``.

    The range covers all of a document's overlaps (see ``find_overlaps``) and is null if there are
    none. Items are not listed, so the cost stays linear no matter how many share a passage.
    """
    stop = F.col("doc_start") + F.col("n_words")
    leaks = (
        _find_matching_windows(
            docs, benchmark, config, BROADCAST_SEEDS, every_item=False
        )
        .groupBy("key")
        .agg(F.min("doc_start").alias("leak_start"), F.max(stop).alias("leak_stop"))
    )
    contaminated = F.isnotnull("leak_start").alias("contaminated")
    flagged = docs.select(document_key().alias("key")).join(leaks, "key", "left")
    return flagged.select("key.doc_id", contaminated, "leak_start", "leak_stop")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap the benchmark (see ``find_overlaps``), keeping all columns."""
    overlaps = _find_matching_windows(
        docs, benchmark, config, BROADCAST_SEEDS, every_item=False
    )
    return drop_documents(docs, overlaps.select("key"))
