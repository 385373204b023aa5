"""Exact top-k search by inner product, through selection on histograms rather than sorting.

Blocks of queries meet blocks of candidates in tiles of bounded size. In each pass the tiles score
all their pairs but hand on only counts per range of scores. The summed counts show which range
holds a query's k-th score, and the next pass looks into that range alone. Scores are computed anew
each time, which is cheaper than storing them. The last pass keeps what reaches the k-th score.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bazaargraph.llm.arrays import list_offsets
from bazaargraph.session import get_shuffle_partitions
from bazaargraph.sources.scratch import IterationCheckpointer, materialize

# About the most queries, and the most candidates, of one tile.
BLOCK_ROWS = 8192

# Each pass narrows the range of a k-th score by this factor.
N_BUCKETS = 2048

# The queries that a tile scores at a time.
_QUERY_BATCH_ROWS = 128

# Scores must stay below this in size, so that their differences fit 64 bits too.
_SCORE_LIMIT = 2**61

# Stands for the score of a query's own row, below every range.
_EXCLUDED_SCORE = -_SCORE_LIMIT - 1

# Turns some queries, the candidates' ids and the matrix of their scores into columns.
_ScoreReducer = Callable[[pa.Table, np.ndarray, np.ndarray], list[np.ndarray]]


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Each component x as floor(scale * x); null if any is null or not finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _score_query_batches(
    queries: pa.Table, ids: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """A few queries at a time, with their exact scores against all of a tile's candidates."""
    rough_candidates = candidates.astype(np.float64)
    largest = np.abs(rough_candidates).max(initial=0)
    for start in range(0, len(queries), _QUERY_BATCH_ROWS):
        strip = queries.slice(start, _QUERY_BATCH_ROWS)
        vectors = _to_padded_matrix(strip["vector"])[:, : candidates.shape[1]]
        rough = vectors.astype(np.float64)
        width = vectors.shape[1]
        is_own = strip["query_id"].to_numpy()[:, None] == ids
        estimates = rough @ rough_candidates[:, :width].T
        if np.abs(rough).sum(axis=1).max() * largest < 2**53:
            scores = estimates.astype(np.int64)
        elif np.abs(estimates[~is_own]).max(initial=0) < _SCORE_LIMIT:
            scores = vectors @ candidates[:, :width].T
        else:
            raise OverflowError(
                "an inner product is too large; quantize at a smaller scale"
            )
        scores[is_own] = _EXCLUDED_SCORE
        yield strip, scores


class _BlockCrossJoin:
    """Brings every block of queries together with every block of the candidates."""

    def __init__(
        self, candidates: DataFrame, n_candidates: int, block_rows: int
    ) -> None:
        self._candidates = candidates
        self._block_rows = block_rows
        self._n_columns = self._n_blocks(n_candidates)

    def _n_blocks(self, n_rows: int) -> int:
        return max(1, math.ceil(n_rows / self._block_rows))

    def scan(
        self, queries: DataFrame, n_queries: int, summary: _ScoreReducer, *names: str
    ) -> DataFrame:
        """Score all pairs, and return the named integer columns that ``summary`` makes of them."""
        n_blocks = {"row": self._n_blocks(n_queries), "column": self._n_columns}
        schema = pa.schema([(name, pa.int64()) for name in names])

        def dealt(rows: DataFrame, id_name: str, own: str, other: str) -> GroupedData:
            return (
                rows.withColumn(
                    own, F.pmod(F.hash(id_name, "vector"), F.lit(n_blocks[own]))
                )
                .withColumn(
                    other, F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other] - 1)))
                )
                .repartition(get_shuffle_partitions(rows.sparkSession), *n_blocks)
                .groupBy(*n_blocks)
            )

        def scan_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            if not len(candidates):
                return schema.empty_table()
            candidates = candidates.sort_by("vec_id")
            ids = candidates["vec_id"].to_numpy()
            found = [
                pa.record_batch(summary(strip, ids, scores), schema)
                for strip, scores in _score_query_batches(
                    queries, ids, _to_padded_matrix(candidates["vector"])
                )
            ]
            return pa.Table.from_batches(found, schema)

        tiles = dealt(queries, "query_id", "row", "column").cogroup(
            dealt(self._candidates, "vec_id", "column", "row")
        )
        return tiles.applyInArrow(
            scan_tile, ", ".join(f"{name} long" for name in names)
        )


def _histogram_reducer(k: int, n_buckets: int) -> _ScoreReducer:
    """Count each query's scores in the buckets of its range; one more bucket takes all above.

    Below the bucket in which a tile alone has seen k scores, nothing can matter or is sent.
    """

    def count_scores(
        queries: pa.Table, _: np.ndarray, scores: np.ndarray
    ) -> list[np.ndarray]:
        low = queries["low"].to_numpy()
        step = queries["step"].to_numpy()
        rows, columns = np.nonzero(scores >= low[:, None])
        buckets = np.minimum(
            (scores[rows, columns] - low[rows]) // step[rows], n_buckets
        )
        shape = len(queries), n_buckets + 1
        counts = np.bincount(
            rows * shape[1] + buckets, minlength=math.prod(shape)
        ).reshape(shape)
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, buckets = np.nonzero((counts > 0) & (n_above < k))
        return [queries["query_id"].to_numpy()[rows], buckets, counts[rows, buckets]]

    return count_scores


def _top_k_reducer(k: int) -> _ScoreReducer:
    """Keep the scores above the k-th, and of those equal to it the k with the least ids."""

    def keep_best(
        queries: pa.Table, ids: np.ndarray, scores: np.ndarray
    ) -> list[np.ndarray]:
        kth = queries["low"].to_numpy()[:, None]
        ties = scores == kth
        rows, columns = np.nonzero((scores > kth) | ties & (ties.cumsum(axis=1) <= k))
        return [
            queries["query_id"].to_numpy()[rows],
            ids[columns],
            scores[rows, columns],
        ]

    return keep_best


def _narrow_score_ranges(ranges: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """Move each ``low`` to the bucket of the k-th score, or of the last if there are fewer."""
    from_top = Window.partitionBy("query_id").orderBy(F.desc("bucket"))
    kth_buckets = (
        counts.groupBy("query_id", "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("n_above", F.sum("count").over(from_top) - F.col("count"))
        .filter(F.col("n_above") < k)
        .groupBy("query_id")
        .agg(F.min("bucket").alias("bucket"))
    )
    low = F.col("low") + F.col("bucket") * F.col("step")
    return ranges.join(kth_buckets, "query_id").select(
        "query_id", "vector", low.alias("low"), F.col("step").alias("width")
    )


def _l2_norm() -> Column:
    return F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(x, 2))
    )


def _filter_valid_vectors(rows: DataFrame, id_name: str) -> DataFrame:
    rows = rows.select(F.col(id_name).cast("long"), F.col("vector").cast("array<long>"))
    return rows.filter(F.isnotnull(id_name) & F.forall("vector", F.isnotnull))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k best candidates, or all if fewer.

    ``queries`` hold ``(query_id, vector)`` and ``candidates`` hold ``(vec_id, vector)``, in
    integers. A candidate with the query's own id is left out, and ties go to the lesser id.

    Rows with a null id, vector or component take no part. Missing components count as zero. A
    repeated row counts once, and a query id with several vectors takes the least. Other columns
    are ignored. Neither side is broadcast, so both may grow with the data.
    """
    if k < 1 or n_buckets < 2:
        raise ValueError("the search needs a positive k and at least two buckets")
    candidates = materialize(_filter_valid_vectors(candidates, "vec_id").distinct())
    n_candidates, longest = candidates.agg(F.count("*"), F.max(_l2_norm())).first()
    tiles = _BlockCrossJoin(candidates, n_candidates, block_rows)

    # No score exceeds the product of the two norms. The margin covers their rounding.
    reach = F.least(
        _l2_norm() * (longest or 0.0) * 1.001 + 1, F.lit(float(_SCORE_LIMIT))
    ).cast("long")
    passes = IterationCheckpointer()
    ranges = passes.advance(
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
        .withColumns({"low": -reach, "width": 2 * reach + 1})
    )
    n_queries = ranges.count()
    is_open = F.col("width") > 1
    step = F.call_function("div", F.col("width") + n_buckets - 1, F.lit(n_buckets))
    while n_open := ranges.filter(is_open).count():
        unsettled = ranges.filter(is_open).withColumn("step", step)
        counts = tiles.scan(
            unsettled,
            n_open,
            _histogram_reducer(k, n_buckets),
            "query_id",
            "bucket",
            "count",
        )
        ranges = passes.advance(
            ranges.filter(~is_open).union(_narrow_score_ranges(unsettled, counts, k))
        )

    best = tiles.scan(
        ranges, n_queries, _top_k_reducer(k), "query_id", "vec_id", "score"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
