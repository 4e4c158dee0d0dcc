"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top bits of a hash select a bucket. Each bucket's minimum hash is stored in a 16-bit register as
its leading zero count and the ten bits after the leading one. An empty bucket's register is 0.
"""

import numpy as np

from riskframes.llm.arrays import chain_hashes

BUCKET_BITS, MANTISSA_BITS = 8, 10
NUM_BUCKETS = 1 << BUCKET_BITS

# Number of remaining hash bits that a double can represent exactly.
_VALUE_BITS = 53


def build_sketches(
    hashes: np.ndarray, set_indices: np.ndarray, num_sets: int
) -> np.ndarray:
    """Build one row of registers per set from each element's 64-bit hash and set index."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    values = (hashes & np.uint64((1 << _VALUE_BITS) - 1) | np.uint64(1)) / float(
        1 << _VALUE_BITS
    )
    min_values = np.ones(num_sets * NUM_BUCKETS)
    np.minimum.at(min_values, set_indices * NUM_BUCKETS + buckets, values)
    fractions, exponents = np.frexp(min_values)
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        ((1 - exponents) << MANTISSA_BITS | mantissas)
        .astype("<u2")
        .reshape(num_sets, NUM_BUCKETS)
    )


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Compute LSH band keys by hashing each band of `band_size` registers. Every sketch must be non-empty.

    Each empty bucket copies the first non-empty bucket in its own pseudorandom probe sequence, so short
    and long texts have the same register collision probability (Shrivastava's optimal densification).
    """
    bucket_ids = np.arange(NUM_BUCKETS, dtype=np.uint64)
    tagged = registers | bucket_ids << np.uint64(16)
    densified = tagged.copy()
    rows, empty_buckets = np.nonzero(registers == 0)
    for probes in np.argsort(
        chain_hashes(bucket_ids[:, None] + np.uint64(1), bucket_ids), axis=0
    ):
        if not len(rows):
            break
        densified[rows, empty_buckets] = tagged[rows, probes[empty_buckets]]
        still_empty = registers[rows, probes[empty_buckets]] == 0
        rows = rows[still_empty]
        empty_buckets = empty_buckets[still_empty]
    num_bands = NUM_BUCKETS // band_size
    keys = bucket_ids[:num_bands] + np.uint64(1)
    for offset in range(band_size):
        keys = chain_hashes(
            keys, densified[:, offset : num_bands * band_size : band_size]
        )
    return keys.view(np.int64)


def leading_zero_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return, for each set size, the probability that a bucket's minimum hash has 0, 1, 2, ... leading zeros."""
    survival_probs = np.exp(
        set_sizes[:, None] * np.log1p(-(0.5 ** np.arange(BUCKET_BITS, 64)))
    )
    return np.diff(survival_probs, axis=1)


def estimate_jaccard(
    sketch: np.ndarray,
    candidates: np.ndarray,
    sketch_probs: np.ndarray,
    candidate_probs: np.ndarray,
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of non-empty buckets with matching registers.

    The estimate is corrected for the expected number of collisions caused by hash truncation.
    """
    num_matches = np.count_nonzero((candidates == sketch) & (sketch != 0), axis=1)
    expected_collisions = (
        candidate_probs @ sketch_probs * (NUM_BUCKETS / (1 << MANTISSA_BITS))
    )
    return (num_matches - expected_collisions) / np.maximum(
        np.count_nonzero(candidates | sketch, axis=1), 1
    )
