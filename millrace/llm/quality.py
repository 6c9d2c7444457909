"""A text quality classifier: a support vector machine over naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012). A text is represented as its set of
hashed n-grams, each scaled by its log-count ratio between positive and negative examples. The hinge
loss is minimized by dual coordinate descent (Hsieh et al., 2008), and margins are calibrated to
probabilities with a sigmoid fitted on cross-validated margins (Platt, 1999).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import batches
from millrace.llm.words import (
    TokenizedTexts,
    hash_strings,
    mix64,
    ngram_hashes,
    sorted_unique,
    split_words,
)
from millrace.storage.scratch import Scratch

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
# N-grams in fewer labelled texts than this overfit to those texts rather than predict the class.
MIN_DOC_FREQUENCY = 3
# Binary n-gram features get less informative as texts grow, so long texts are scored in passages.
PASSAGE_WORDS = 500
FOLDS = 4
MAX_EPOCHS = 30
TOLERANCE = 0.05


def _shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape: its case, character class, and leading and trailing symbols."""
    shape = np.zeros(len(words), np.uint64)
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_numeric,
    ):
        shape = shape * np.uint64(2) + predicate(words).to_numpy(zero_copy_only=False)
    for start, stop in ((0, 1), (-1, None)):
        edge_chars = pc.utf8_slice_codeunits(words, start, stop).dictionary_encode()
        symbols = pc.if_else(
            pc.utf8_is_alnum(edge_chars.dictionary), "", edge_chars.dictionary
        )
        shape = mix64(shape) + hash_strings(symbols)[edge_chars.indices.to_numpy()]
    return shape


def extract_binary_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays.

    Features are n-grams of up to two words and of up to three word shapes. A word that repeats the
    previous word gets a special shape.
    """
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    shapes = _shapes(words.distinct)[words.codes]
    shapes[1:][(np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)] = 0
    ngrams = ngram_hashes(word_hashes, words.owners, 2) + ngram_hashes(
        shapes, words.owners, 3
    )
    features = (np.stack(ngrams) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    pairs = sorted_unique((features | words.owners << FEATURE_BITS).ravel())
    return pairs >> FEATURE_BITS, pairs & (NUM_FEATURES - 1)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log-count ratio of class 1 to 0 from per-class document frequencies.

    Both classes are smoothed in proportion to their size, so rarity alone favours neither.
    """
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / class_totals + 1 / class_totals.mean()
    return np.where(
        counts.sum(axis=0) >= MIN_DOC_FREQUENCY,
        np.log(frequencies[1] / frequencies[0]),
        0.0,
    )


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[features]
    return values / (np.linalg.norm(values) or 1.0)


def fit_hinge(
    examples: Sequence[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear hinge-loss model by dual coordinate descent and return its weights and bias.

    Each step solves for one example's dual coefficient in ``[0, cost]``. Examples well beyond the
    margin are dropped from the active set (shrinking) and rechecked once the rest have converged.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    alphas = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    active = all_rows = range(len(examples))
    for _ in range(MAX_EPOCHS):
        max_violation, still_active = 0.0, []
        for row in rng.permutation(active):
            features = examples[row]
            values = _scale_features(features, ratios)
            gradient = signs[row] * (weights[features] @ values + bias) - 1
            curvature = values @ values + 1
            step = min(max(alphas[row] - gradient / curvature, 0.0), cost) - alphas[row]
            if step:
                alphas[row] += step
                weights[features] += step * signs[row] * values
                bias += step * signs[row]
            max_violation = max(max_violation, abs(step) * curvature)
            if alphas[row] or gradient < 4 * TOLERANCE:
                still_active.append(row)
        if max_violation < TOLERANCE and active is all_rows:
            break
        active = all_rows if max_violation < TOLERANCE else still_active
    return weights, bias


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept for the margins using damped Newton steps."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        coefs += step / max(1.0, np.abs(step).max())
    return coefs


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier whose size is independent of the corpus.

    Attributes:
        discriminates: whether the training data contained both classes.
    """

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float
    discriminates: bool

    def score(self, text: Column | str) -> Column:
        """Return the probability that a full text, of any length, has label 1.

        The margin is averaged over equal-length passages of at least ``PASSAGE_WORDS`` words.
        Null and empty texts have no features, so they are scored by the intercept alone.
        """
        return batches.map_texts(text, self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        lengths = np.bincount(words.owners, minlength=len(texts))
        n_passages = np.maximum(lengths // PASSAGE_WORDS, 1)
        offsets = np.cumsum(n_passages) - n_passages
        text_indices = words.owners
        positions = (
            np.arange(len(text_indices)) - (np.cumsum(lengths) - lengths)[text_indices]
        )
        word_passage_ids = (
            offsets[text_indices]
            + positions * n_passages[text_indices] // lengths[text_indices]
        )
        passage_ids, features = extract_binary_features(
            words._replace(owners=word_passage_ids)
        )
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(passage_ids, values**2, n_passages.sum()))
        dot_products = np.bincount(
            passage_ids, values * self.weights[features], n_passages.sum()
        )
        margins = (
            np.add.reduceat(dot_products / np.where(norms, norms, 1.0), offsets)
            / n_passages
        )
        return pa.array(_sigmoid(margins + self.intercept))


def fit_quality(
    examples: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    cost: float = 10.0,
    sample_rows: int = 10_000,
    sample_bytes: int = 64 << 20,
) -> QualityModel:
    """Fit a classifier to the rows whose label is 0 or 1; other rows and columns are ignored.

    The log-count ratios use counts aggregated in Spark over all those rows, including duplicates.
    A null text is treated as empty. Unless both classes are present, every text gets the smoothed
    prior of label 1, which is 0.5 for empty input.

    Args:
        cost: the weight of the hinge loss relative to L2 regularization (the SVM's C parameter).
        sample_rows: the maximum number of rows, sampled by hash, used to fit the hinge-loss model.
        sample_bytes: the maximum total text size of that sample. A text counts for at most
            ``NUM_FEATURES`` bytes, since only its features are collected.
    """
    labelled = examples.select(
        batches.sanitize_text(text_col).alias("text"),
        F.col(label_col).cast("int").alias("label"),
    ).filter("label IN (0, 1)")
    with Scratch(examples.sparkSession) as scratch:
        hashed = labelled.withColumn("draw", F.xxhash64("text", "label"))
        materialized = scratch.pin(hashed, good=F.sum("label"))
        n_positive = materialized.metrics["good"] or 0
        if n_positive in (0, materialized.size):
            prior_log_odds = np.log(
                (n_positive + 1) / (materialized.size - n_positive + 1)
            )
            return QualityModel(
                np.zeros(NUM_FEATURES), np.zeros(NUM_FEATURES), prior_log_odds, False
            )
        counts = _count_doc_frequencies(materialized.rows)
        sample, labels = _sample_examples(materialized.rows, sample_rows, sample_bytes)
    ratios = log_count_ratios(counts)
    weights, bias = fit_hinge(sample, 2 * labels - 1, ratios, cost)
    slope, intercept = fit_sigmoid(
        _out_of_fold_margins(sample, labels, counts, cost), labels == 1
    )
    return QualityModel(ratios, slope * weights, slope * bias + intercept, True)


def _count_doc_frequencies(examples: DataFrame) -> np.ndarray:
    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for batch in batches.rebatch_by_text_size(record_batches):
            text_indices, features = extract_binary_features(split_words(batch["text"]))
            flat_indices = (
                batch["label"].to_numpy()[text_indices] * NUM_FEATURES + features
            )
            counts += np.bincount(flat_indices, minlength=len(counts))
        yield batches.to_vector_entries(counts)

    return batches.sum_vectors(
        examples.mapInArrow(count_partition, batches.VECTOR_ENTRY_SCHEMA),
        2,
        NUM_FEATURES,
    )


def _sample_examples(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and labels of the distinct rows with the lowest ``draw`` hashes."""
    sizes = examples.select(
        "draw", F.least(F.octet_length("text"), F.lit(NUM_FEATURES))
    ).distinct()
    candidates = sizes.orderBy("draw").limit(max_rows).collect()
    n_within_budget = sum(
        total <= max_bytes for total in accumulate(size for _, size in candidates)
    )

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        text_indices, features = extract_binary_features(split_words(texts))
        lengths = np.bincount(text_indices, minlength=len(texts))
        return batches.to_list_array(features.astype(np.int32), lengths)

    sampled = examples.filter(
        F.col("draw") <= candidates[max(n_within_budget, 1) - 1].draw
    ).distinct()
    features = batches.map_texts("text", extract_feature_lists, "array<int>").alias(
        "features"
    )
    table = sampled.select("draw", "label", features).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    return table["features"].to_numpy()[order], table["label"].to_numpy()[order]


def _out_of_fold_margins(
    sample: np.ndarray, labels: np.ndarray, counts: np.ndarray, cost: float
) -> np.ndarray:
    """Compute each example's margin using ratios and weights fitted with its fold held out."""
    margins = np.zeros(len(sample))
    folds = np.zeros(len(sample), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(sample)) % FOLDS
    for fold in range(FOLDS):
        held_out = np.flatnonzero(folds == fold)
        train_mask = folds != fold
        train_counts = counts.copy()
        for row in held_out:
            train_counts[labels[row], sample[row]] -= 1
        ratios = log_count_ratios(train_counts)
        weights, bias = fit_hinge(
            sample[train_mask], 2 * labels[train_mask] - 1, ratios, cost
        )
        for row in held_out:
            margins[row] = (
                weights[sample[row]] @ _scale_features(sample[row], ratios) + bias
            )
    return margins
