"""MinHash signatures of word shingles, encoded as LSH band keys and odd sketches.

Odd sketches are from Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities
Using Odd Sketches" (2014). Each MinHash value flips one bit of a bitmap. Values shared by two texts
cancel out in the XOR of their bitmaps, so the remaining bits count the values that differ. The more
similar the texts, the fewer of those collide and the more accurate the estimate.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from millrace.llm.batches import to_list_array, map_texts, to_struct_array
from millrace.llm.words import (
    hash_strings,
    mix64,
    ngram_hashes,
    sorted_unique,
    split_words,
)

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024
# Upper bound on the probability that a pair exactly at the threshold shares no band.
LSH_MISS_PROBABILITY = 1e-5
# A pair is pruned only if its sketch estimate is this many standard errors below the threshold.
SKETCH_MARGIN = 5.0

_SALTS = mix64(np.arange(NUM_PERMUTATIONS, dtype=np.uint64))
# Multiplying by an odd number permutes the 32-bit integers.
_MULTIPLIERS = _SALTS.astype(np.uint32) | np.uint32(1)
_BLOCK_SHINGLES = 256


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ASCII-lowercased word shingles.

    A text with fewer than ``shingle_size`` words has one shingle, and one with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    ngrams = ngram_hashes(
        hash_strings(words.distinct)[words.codes], words.owners, shingle_size
    )[-1]
    ngrams = mix64(ngrams)
    offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1)).tolist()
    return [
        sorted_unique(ngrams[a:b][: max(b - a - shingle_size + 1, 1)])
        for a, b in pairwise(offsets)
    ]


def _compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    values = shingles.astype(np.uint32) | np.uint32(1)
    minhashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _BLOCK_SHINGLES):
        permuted = values[start : start + _BLOCK_SHINGLES, None] * _MULTIPLIERS
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    return minhashes


def _build_odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    bits = (minhashes % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
        len(minhashes)
    )[:, None]
    flips = np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(minhashes))
    return (
        np.packbits(flips.astype(np.uint8) & 1)
        .view(np.int64)
        .reshape(len(minhashes), -1)
    )


def _count_shared_shingles(
    shingles: np.ndarray, candidate_sets: list[np.ndarray]
) -> np.ndarray:
    is_shared = pc.is_in(pa.array(np.concatenate(candidate_sets)), pa.array(shingles))
    starts = np.cumsum([0, *map(len, candidate_sets)])[:-1]
    return np.add.reduceat(
        is_shared.to_numpy(zero_copy_only=False), starts, dtype=np.int64
    )


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.view(np.int64).ravel(), [matrix.shape[1]] * len(matrix))


def estimate_similarities(sketches: np.ndarray) -> np.ndarray:
    """Estimate the pairwise Jaccard similarity, from 0 to 1, between rows of odd sketches."""
    hamming_distances = np.zeros((len(sketches), len(sketches)), np.uint16)
    for words in sketches.view(np.uint64).T:
        hamming_distances += np.bitwise_count(words[:, None] ^ words)
    n_differing = (
        -SKETCH_BITS
        / 2
        * np.log(np.maximum(1 - hamming_distances * (2 / SKETCH_BITS), 1e-9))
    )
    return np.maximum(1 - n_differing / (2 * NUM_PERMUTATIONS), 0.0)


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches near-duplicate texts by the Jaccard similarity of their shingle sets."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and odd sketches a threshold from 0.5 to 1"
            )

    @cached_property
    def band_rows(self) -> int:
        """The most rows per band within ``LSH_MISS_PROBABILITY``, to minimize false positives."""
        return max(
            rows
            for rows in range(1, NUM_PERMUTATIONS + 1)
            if (1 - self.threshold**rows) ** (NUM_PERMUTATIONS // rows)
            <= LSH_MISS_PROBABILITY
        )

    @cached_property
    def least_estimate(self) -> float:
        """The pruning cutoff: the threshold minus a margin for sampling and bit collision error."""
        sampling_var = self.threshold * (1 - self.threshold) / NUM_PERMUTATIONS
        load = 8 * NUM_PERMUTATIONS * (1 - self.threshold) / SKETCH_BITS
        collision_var = (
            SKETCH_BITS / 4 * (math.expm1(load) - load) / (2 * NUM_PERMUTATIONS) ** 2
        )
        return self.threshold - SKETCH_MARGIN * math.sqrt(sampling_var + collision_var)

    def signature(self, text: Column | str) -> Column:
        """Return a struct of a shingle set's ``n_shingles``, ``digest``, ``bands``, ``sketch``."""
        schema = "n_shingles bigint, digest binary, bands array<bigint>, sketch array<bigint>"
        return map_texts(text, self._signatures, schema)

    def merged(self, members: pa.Table, hub_id: int) -> np.ndarray:
        """Merge the near duplicates in a small group and return each member's updated ``root``.

        Members with different roots and a similar enough ``sketch`` are verified against the full
        shingle sets of their ``text``, using integer arithmetic. The hub is processed first, and
        members merged into it are never compared with each other.
        """
        roots = members["root"].to_numpy().copy()
        sketches = pc.list_flatten(members["sketch"]).to_numpy().reshape(len(roots), -1)
        is_candidate = estimate_similarities(sketches) >= self.least_estimate
        is_candidate &= roots[:, None] != roots
        if not is_candidate.any():
            return roots
        candidate_texts = pc.if_else(
            is_candidate.any(axis=1), members["text"].combine_chunks(), ""
        )
        shingle_sets = build_shingle_sets(candidate_texts, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        threshold = Fraction(self.threshold).limit_denominator()

        def merge_matches(member: int) -> None:
            candidates = np.flatnonzero(is_candidate[member] & (roots != roots[member]))
            is_candidate[:, member] = False
            if len(candidates):
                shared = _count_shared_shingles(
                    shingle_sets[member], [shingle_sets[i] for i in candidates]
                )
                unions = sizes[member] + sizes[candidates] - shared
                matches = candidates[
                    shared * threshold.denominator >= unions * threshold.numerator
                ]
                matched_roots = roots[np.append(matches, member)]
                roots[np.isin(roots, matched_roots)] = (
                    hub_id if hub_id in matched_roots else roots[member]
                )

        for member in np.flatnonzero(members["doc_id"].to_numpy() == hub_id):
            merge_matches(member)
        for member in np.flatnonzero(roots != hub_id):
            merge_matches(member)
        return roots

    def _signatures(self, texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        minhashes = mix64(
            np.stack([_compute_minhashes(shingles) for shingles in shingle_sets])
            + _SALTS
        )
        rows = self.band_rows
        bands = (
            minhashes[:, : NUM_PERMUTATIONS // rows * rows]
            .reshape(len(shingle_sets), -1, rows)
            .sum(axis=2)
        )
        return to_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            digest=pa.array(
                [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
            ),
            bands=_rows(bands),
            sketch=_rows(_build_odd_sketches(minhashes)),
        )
