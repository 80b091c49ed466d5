"""SetSketch: a compact, register-based summary of a set (Ertl, "SetSketch: Filling the Gap between MinHash and
HyperLogLog", 2021).

Each element draws an exponentially distributed value for each register. A register stores the minimum, quantised to
a power of ``BASE``. The sketch of a union is the element-wise maximum of the sketches, and the more similar two sets
are, the more of their registers match.
"""

import numpy as np

from starlayer.llm.arrays import GOLDEN_GAMMA, mix64

# With these values, 16 bits cover cardinalities from 1 to 10**18, and unrelated sets collide in 1 of 4,000 registers.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = "<u2"

_SIMILARITY_GRID = np.linspace(0, 1, 101)


def sketch(elements: np.ndarray, offsets: np.ndarray, num_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes, delimited by ``offsets``. An empty set gives all zeros.

    Each element's values are generated in ascending order using exponential spacings and assigned to random
    registers. An element stops drawing once it cannot lower any minimum of its set, so a large set costs about one
    draw per element.
    """
    num_sets = len(offsets) - 1
    minima = np.full((num_sets, num_registers), np.inf)
    set_idx = np.repeat(np.arange(num_sets), np.diff(offsets))
    last_values = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        draws = np.arange(
            num_drawn,
            num_drawn + np.clip(num_drawn // 2, 1, num_registers),
            dtype=np.uint64,
        )
        bits = mix64(elements + GOLDEN_GAMMA * (draws[:, None] + 1))
        spacings = np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40) / (
            -RATE * num_registers
        )
        values = last_values + spacings.cumsum(axis=0)
        register_idx = ((bits & 0xFFFFFF).view(np.int64) * num_registers) >> 24
        np.minimum.at(
            minima.ravel(),
            (set_idx * num_registers + register_idx).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_values = values[-1, active]
        num_drawn = num_drawn + len(draws)
    return np.clip(
        np.floor(1 - np.log(minima) / np.log(BASE)), 0, np.iinfo(REGISTER_DTYPE).max
    ).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Maximum-likelihood Jaccard similarity for pairs of sketches whose set sizes are known and non-zero."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        comparisons = (left > right, left < right, left == right)
        self._counts = [
            comparison.sum(axis=1, keepdims=True) for comparison in comparisons
        ]
        self._our_share = (left_sizes / (left_sizes + right_sizes))[:, None]
        self._greatest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )
        log_likelihoods = self._log_likelihood(
            self._greatest[:, None] * _SIMILARITY_GRID
        )
        self._peak = log_likelihoods.max(axis=1)
        self.similarity = (
            self._greatest * _SIMILARITY_GRID[log_likelihoods.argmax(axis=1)]
        )

    def may_reach(self, threshold: float, risk: float) -> np.ndarray:
        """Return whether each pair's similarity could reach ``threshold``, with a false negative rate below ``risk``."""
        threshold_log_likelihood = self._log_likelihood(
            np.minimum(threshold, self._greatest)[:, None]
        )[:, 0]
        is_plausible = (self.similarity >= threshold) | (
            threshold_log_likelihood - self._peak > np.log(risk)
        )
        return is_plausible & (self._greatest >= threshold)

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        left_share = self._our_share
        right_share = 1 - self._our_share
        p_greater, p_less = (
            -np.log1p(-exclusive_share * (BASE - 1) / BASE) / np.log(BASE)
            for exclusive_share in (
                left_share - right_share * similarity,
                right_share - left_share * similarity,
            )
        )
        outcomes = zip(
            self._counts, (p_greater, p_less, 1 - p_greater - p_less), strict=True
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )
