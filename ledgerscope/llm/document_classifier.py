"""Document-level classifier trained on quality and toxicity labels.

Each defect type has its own logistic regression over text statistics and a word log-odds score,
which weights each word by how much more often its subword features occur with that defect.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ledgerscope.llm.arrays import to_list_array, list_sums
from ledgerscope.llm.blocks import CountTables, count_blocks, map_blocks
from ledgerscope.llm.word_evidence import (
    NUM_HASH_BUCKETS,
    compute_odds_ratios,
    iter_hashed_features,
    compute_word_log_odds,
)
from ledgerscope.llm.words import WordBatch, split_normalized_words, split_words
from ledgerscope.scale.joins import join_back
from ledgerscope.scale.scratch import materialize, scratch_scope

# Maps each defect's label column to the value that marks a document as defective.
DEFECT_LABELS = {"quality": 0, "toxic": 1}

_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b"#$%&*<>|~^\\{}[]=_@",
    b"!?",
    b".,;:",
    b"\n",
)
_CLASS_OF_BYTE = bytes(
    next((n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
    for byte in range(256)
)

# Word scores are computed out of fold to avoid target leakage. An example's own label would make
# its rare words look predictive, so the model would expect a stronger signal than unseen texts have.
_NUM_FOLDS = 5

_L2_PENALTY = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ClippedLogisticRegression:
    """Logistic regression that clips features to their training range to avoid extrapolation."""

    weights: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the defect for each row of features."""
        return features.clip(self.lowest, self.highest) @ self.weights


@dataclass(frozen=True)
class DocumentClassifier:
    """Per-defect subword odds ratios and regressions, plus the base rate of defect-free texts."""

    ratios: np.ndarray
    regressions: tuple[ClippedLogisticRegression, ...]
    base_rate: float

    def probability(self, text: Column | str) -> Column:
        """Return the probability that a text is defect-free, or 0 if it is null or blank."""

        def predict(texts: pa.StringArray) -> pa.DoubleArray:
            defect_log_odds = map(
                ClippedLogisticRegression.log_odds,
                self.regressions,
                _extract_features(texts, self.ratios),
            )
            clean_probs = np.exp(
                -sum(np.logaddexp(0, log_odds) for log_odds in defect_log_odds)
            )
            return pc.if_else(
                pc.equal(pc.ascii_trim_whitespace(texts), ""), 0.0, clean_probs
            )

        return map_blocks(predict, "double", text)


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> DocumentClassifier:
    """Fit the classifier on at most ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` has columns ``doc_id``, ``quality`` and ``toxic``. Null labels are treated as unknown.
    Examples are deduplicated by text and have a defect if any duplicate does. A defect with no
    positive examples is assumed to be rare, so with no labels every non-blank text passes.
    """
    with scratch_scope(docs.sparkSession):
        return _fit_classifier(_sample_training_examples(docs, labels, max_examples))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    defect_flags = [
        (col(column) == value).alias(column) for column, value in DEFECT_LABELS.items()
    ]
    sampled_labels = (
        labels.select("doc_id", *defect_flags)
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), *DEFECT_LABELS)
        .limit(max_examples)
    )
    return materialize(
        join_back(
            docs.select("doc_id", "text").dropna(),
            materialize(sampled_labels),
            "doc_id",
            "inner",
        )
        .groupBy("text")
        .agg(*[F.max(defect).alias(defect) for defect in DEFECT_LABELS])
        .withColumn("fold", pmod(xxhash64("text"), lit(_NUM_FOLDS)))
    )


def _fit_classifier(examples: DataFrame) -> DocumentClassifier:
    counts = _count_feature_occurrences(examples)
    # Each task computes ratios for one fold at a time because they are far larger than the counts.
    ratios = _compute_odds_ratios(counts)
    out_of_fold_ratios = {}
    num_features = _extract_features(pa.array([""]), ratios)[0].shape[1]

    def featurize(texts: pa.StringArray, folds: pa.Int64Array) -> pa.ListArray:
        rows = np.empty((len(texts), len(DEFECT_LABELS) * num_features))
        for fold in folds.unique().to_pylist():
            if fold not in out_of_fold_ratios:
                out_of_fold_ratios.clear()
                out_of_fold_ratios[fold] = _compute_odds_ratios(
                    counts, without_fold=fold
                )
            indices = np.flatnonzero(folds.to_numpy() == fold)
            rows[indices] = np.hstack(
                _extract_features(texts.take(indices), out_of_fold_ratios[fold])
            )
        return to_list_array(rows.ravel(), rows.shape[1] * np.arange(len(texts) + 1))

    sorted_examples = examples.sortWithinPartitions("fold")
    table = sorted_examples.select(
        xxhash64("text").alias("key"),
        map_blocks(featurize, "array<double>", "text", "fold").alias("features"),
        *[col(defect).cast("double") for defect in DEFECT_LABELS],
    ).toArrow()
    table = table.sort_by("key")
    features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(-1, len(DEFECT_LABELS), num_features)
    )
    targets = np.array([table[defect].to_numpy() for defect in DEFECT_LABELS])
    regressions = tuple(
        _fit_logistic_regression(features[:, n], target)
        for n, target in enumerate(targets)
    )
    num_clean = np.count_nonzero(~(targets == 1).any(axis=0))
    return DocumentClassifier(ratios, regressions, (num_clean + 1) / (len(table) + 2))


def _extract_features(texts: pa.StringArray, ratios: np.ndarray) -> list[np.ndarray]:
    """Return one feature matrix per defect, with one row per text."""
    text_stats = _compute_text_statistics(split_words(texts))
    words = split_normalized_words(texts)
    return [
        np.column_stack([*text_stats, log_odds])
        for log_odds in compute_word_log_odds(words, ratios)
    ]


def _compute_text_statistics(words: WordBatch) -> list[np.ndarray]:
    """Compute the intercept, length, character-class fraction and repetition features."""
    sizes = np.diff(words.text_starts)
    word_counts = np.maximum(words.counts, 1)
    classes = np.frombuffer(words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    positions = np.flatnonzero(classes != 0)
    classes, offsets = classes[positions], np.searchsorted(positions, words.text_starts)
    fractions = [
        list_sums(classes == n + 1, offsets) / sizes for n in range(len(_BYTE_CLASSES))
    ]

    shingles, offsets = words.shingles(3)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_duplicate[offsets[:-1]] = False
    fractions.append(list_sums(is_duplicate, offsets) / np.diff(offsets))
    return [
        np.ones(len(sizes)),
        np.log(word_counts),
        np.log(sizes / word_counts),
        *fractions,
        *np.sqrt(fractions),
    ]


def _count_feature_occurrences(examples: DataFrame) -> CountTables:
    """Count hashed features in negative and positive examples, indexed by fold and then defect."""

    def update_counts(
        counts: np.ndarray, texts: pa.StringArray, *defects: pa.Array
    ) -> None:
        labels = np.array(
            [defect.cast(pa.int64()).fill_null(-1).to_numpy() for defect in defects]
        )
        has_label = (labels >= 0).astype(counts.dtype)
        table_indices = np.arange(len(defects))[:, None]
        offsets = np.ravel_multi_index((table_indices, labels.clip(0), 0), counts.shape)
        for text_indices, buckets in iter_hashed_features(
            split_normalized_words(texts)
        ):
            for offset, weight in zip(offsets, has_label, strict=True):
                np.add.at(
                    counts.ravel(), offset[text_indices] + buckets, weight[text_indices]
                )

    return count_blocks(
        update_counts,
        (len(DEFECT_LABELS), 2, NUM_HASH_BUCKETS),
        examples,
        "text",
        *DEFECT_LABELS,
        by="fold",
    )


def _compute_odds_ratios(
    counts: CountTables, without_fold: int | None = None
) -> np.ndarray:
    """Compute the odds ratios for each defect, optionally holding out one fold."""
    ratios = np.empty((len(DEFECT_LABELS), NUM_HASH_BUCKETS), np.float32)
    for defect in range(len(DEFECT_LABELS)):
        total = np.zeros(counts.shape, np.uint64)
        for fold in set(range(_NUM_FOLDS)) - {without_fold}:
            total += counts[fold * len(DEFECT_LABELS) + defect]
        ratios[defect] = compute_odds_ratios(total)
    return ratios


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> ClippedLogisticRegression:
    """Fit a ridge logistic regression by Newton's method. The first feature is the intercept."""
    features, targets = features[~np.isnan(targets)], targets[~np.isnan(targets)]
    weights = np.zeros(features.shape[1])
    weights[0] = np.log((targets.sum() + 0.01) / (len(targets) - targets.sum() + 1))
    if len(set(targets)) < 2:
        return ClippedLogisticRegression(
            weights, np.ones_like(weights), np.ones_like(weights)
        )
    # Scaling the penalty by the variance is equivalent to standardising the features.
    penalties = _L2_PENALTY * features.var(axis=0) + 1e-4

    def loss(coefs: np.ndarray) -> float:
        log_odds = features @ coefs
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + penalties @ coefs**2 / 2
        )

    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probs - targets) + penalties * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return ClippedLogisticRegression(
        weights, features.min(axis=0), features.max(axis=0)
    )
