"""Maximum-scoring segments of a sequence of scores, and how likely they are to occur by chance."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open index range ``[start, stop)`` and the sum of its scores."""

    start: int
    stop: int
    score: float


class _CandidateSegment(NamedTuple):
    """A segment that may still be extended, with the cumulative score before and after it."""

    start: int
    stop: int
    before: float
    after: float
    # Index of the nearest earlier candidate that starts at a lower cumulative score, or -1.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments, ordered by position.

    These are defined recursively: the highest-scoring segment, then the highest-scoring segments
    to its left and right, and so on. Runs in linear time (Ruzzo and Tompa, 1999).
    """
    cumsum = np.concatenate(([0.0], np.cumsum(scores)))
    idx = np.flatnonzero(scores > 0)
    candidates: list[_CandidateSegment] = []
    for start, before, after in zip(
        idx.tolist(), cumsum[idx].tolist(), cumsum[idx + 1].tolist()
    ):
        stop, lower_idx = start + 1, len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].before >= before:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].after >= after:
                break
            to_merge = candidates[lower_idx]
            del candidates[lower_idx:]
            start = to_merge.start
            before = to_merge.before
            lower_idx = to_merge.lower
        candidates.append(_CandidateSegment(start, stop, before, after, lower_idx))
    return [
        Segment(span.start, span.stop, span.after - span.before) for span in candidates
    ]


def log_e_value(normalized_scores: Sequence[float]) -> float:
    """Return the log E-value of a text's segments.

    The E-value is the number of segment sets expected to score at least this high by chance.
    A normalized score is a segment's log-odds minus the log of the text's search space size, so
    the highest one follows a Gumbel distribution. The top scores are summed (Karlin and Altschul,
    1993), using the number of segments that minimizes the E-value.
    """
    top_score, *other_scores = sorted(normalized_scores, reverse=True)
    total, min_log_e = top_score, -top_score
    for count, score in enumerate(other_scores, start=2):
        if score <= 0:
            break
        total += score
        log_factorials = math.lgamma(count + 1) + math.lgamma(count)
        min_log_e = min(
            min_log_e, (count - 1) * math.log(total) - total - log_factorials
        )
    return min_log_e
