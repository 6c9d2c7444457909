"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
has a fixed random vector of +1 and -1. A trigram's vector is the product of its letter vectors,
each rotated by its position, and a text's vector is the sum over its trigrams. A language's
prototype is the sum over its texts, and a text is assigned to the prototype with the highest
cosine similarity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import batches
from millrace.llm.words import mix64

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000

# Three code points fit into one 64-bit integer.
_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
# Number of trigram vectors to unpack and sum at a time, and approximate text size per batch.
_NGRAMS_PER_BLOCK = 256
_SCORING_BATCH_BYTES = 256 << 10


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and packed code points of every trigram occurrence.

    Texts are lowercased and normalized to one space before, between and after runs of letters.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    is_letter = np.char.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    letters = np.where(is_letter, code_points, _SPACE)[keep_mask].astype(np.uint64)
    text_indices = np.repeat(
        np.arange(len(texts)), np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )
    trigrams = (
        letters[:-2] << 2 * _CODE_POINT_BITS
        | letters[1:-1] << _CODE_POINT_BITS
        | letters[2:]
    )
    is_same_text = text_indices[:-2] == text_indices[2:]
    return text_indices[2:][is_same_text], trigrams[is_same_text]


def build_letter_vectors(code_points: np.ndarray) -> np.ndarray:
    """Return a random bit vector per code point, packed in 64-bit words. A set bit encodes -1."""
    word_indices = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    return mix64(code_points[:, None] * np.uint64(len(word_indices)) + word_indices)


def _bind_trigrams(trigrams: np.ndarray) -> np.ndarray:
    """Return the vector of each trigram. On packed bits, multiplying signs is an XOR."""
    vectors = np.zeros((len(trigrams), DIMENSIONS // 64), np.uint64)
    for position in range(_NGRAM_SIZE):
        code_points = (
            trigrams >> position * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
        )
        vectors ^= np.roll(build_letter_vectors(code_points), position, axis=1)
    return vectors


def bundle_trigrams(
    texts: pa.Array, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the trigram vectors of each group of texts.

    Each distinct trigram is bound once and weighted by its counts in a matrix product.
    """
    text_indices, trigrams = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    unique_trigrams = encoded.dictionary.to_numpy()
    flat_indices = (
        encoded.indices.to_numpy().astype(np.int64) * n_groups + group_ids[text_indices]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    # Single precision is exact for integers below 2 ** 24.
    dtype = np.float32 if len(trigrams) < 1 << 24 else np.float64
    negative_counts = np.zeros((n_groups, DIMENSIONS), dtype)
    for start in range(0, len(unique_trigrams), _NGRAMS_PER_BLOCK):
        bits = np.unpackbits(
            _bind_trigrams(unique_trigrams[start : start + _NGRAMS_PER_BLOCK]).view(
                np.uint8
            ),
            axis=1,
        )
        block = slice(
            *np.searchsorted(
                flat_indices, [start * n_groups, (start + len(bits)) * n_groups]
            )
        )
        weights = np.zeros((len(bits), n_groups), dtype)
        weights.flat[flat_indices[block] - start * n_groups] = counts[block]
        negative_counts += weights.T @ bits.astype(dtype)
    totals = np.bincount(flat_indices % n_groups, counts, n_groups)
    return totals[:, None] - 2.0 * negative_counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms, norms, 1.0)


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in alphabetical order, each with an L2-normalized prototype vector."""

    languages: Sequence[str]
    prototypes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Predict the language of each full text, as a struct of ``lang`` and ``score``.

        ``score`` is the cosine similarity to the nearest prototype, clipped at 0. Ties go to the
        first language. A text that is null or has no letters yields 'und' with score 0, as does
        every text if the model has no languages.
        """
        return_type = "lang string, score double"
        return batches.map_texts(text, self._nearest, return_type, _SCORING_BATCH_BYTES)

    def _nearest(self, texts: pa.Array) -> pa.Array:
        profiles = bundle_trigrams(texts, np.arange(len(texts)), len(texts))
        # The last column is a sentinel for 'und', which outranks a cosine only for an empty profile.
        undetermined = np.where(profiles.any(axis=1), -2.0, 2.0)
        similarities = np.column_stack(
            [_l2_normalize(profiles) @ self.prototypes.T, undetermined]
        )
        return batches.to_struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(
                similarities.argmax(axis=1)
            ),
            score=similarities[:, :-1].max(axis=1, initial=0.0).round(12),
        )


def fit_languages(
    examples: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageProfiles:
    """Fit one prototype per language by summing the trigram vectors of its texts.

    Rows with a null language or no letters contribute nothing, duplicate rows count each time, and
    other columns are ignored. Each task emits one partial sum per language, so a dominant language
    does not become a hot key. Raises ``ValueError`` for over ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = examples.select(
        batches.sanitize_text(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    ).filter("lang IS NOT NULL")
    label_rows = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(label_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has more than {MAX_LANGUAGES} values; is it a language column?"
        )
    labels = sorted(row.lang for row in label_rows)

    def aggregate_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(labels), DIMENSIONS))
        for batch in batches.rebatch_by_text_size(record_batches):
            encoded_labels = batch["lang"].dictionary_encode()
            label_ids = [
                labels.index(label) for label in encoded_labels.dictionary.to_pylist()
            ]
            sums[label_ids] += bundle_trigrams(
                batch["text"], encoded_labels.indices.to_numpy(), len(label_ids)
            )
        yield batches.to_vector_entries(sums)

    partial_sums = labelled.mapInArrow(aggregate_partition, batches.VECTOR_ENTRY_SCHEMA)
    sums = batches.sum_vectors(partial_sums, len(labels), DIMENSIONS)
    nonzero_indices = np.flatnonzero(sums.any(axis=1))
    return LanguageProfiles(
        [labels[i] for i in nonzero_indices], _l2_normalize(sums[nonzero_indices])
    )
