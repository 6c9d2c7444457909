"""Vectorized tokenization and n-gram hashing for batches of texts, using flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, in their original order.

    Attributes:
        distinct: the vocabulary of unique tokens.
        codes: for each token occurrence, its index in ``distinct``.
        owners: for each token occurrence, the index of its source text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_non_empty = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_non_empty)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def ngram_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, max_n: int
) -> list[np.ndarray]:
    """Hash the n-gram starting at each position, for every n from 1 to ``max_n``.

    An n-gram is truncated at the end of its text and gets the hash of that shorter n-gram.
    """
    ngrams = [hashes]
    for offset in range(1, max_n):
        extended = ngrams[-1].copy()
        is_same_text = text_indices[offset:] == text_indices[:-offset]
        np.copyto(
            extended[:-offset],
            mix64(extended[:-offset]) + hashes[offset:],
            where=is_same_text,
        )
        ngrams.append(extended)
    return ngrams


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
