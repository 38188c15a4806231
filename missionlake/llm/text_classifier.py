"""Document-level text classifier: logistic regression on surface features and term log-odds.

Surface features detect low-quality text: symbols, excessive capitalization, lists and repetition. For term features,
each hashed word and stem is scored by the label's log-odds among the training texts that contain it, and a text is
represented by its strongest scores. A few discriminative words therefore carry the same weight in long and short
texts. Terms that a text repeats frequently (topic terms) are counted separately: there are few of them, so a handful
of examples is enough to learn which ones matter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missionlake.llm import arrays
from missionlake.llm.tasks import SLICE_BYTES, Columns, map_partitions
from missionlake.llm.words import ALPHANUMERIC, Words

# Bit width of a hashed term, which determines the model size. The lowest bit flags a topic term.
_TERM_BITS = 20
_STEM_BYTES = (4, 5)
# A repeated word or stem also counts as a topic term if it occurs at least once per this many words.
_WORDS_PER_THEME_USE = 300
# Pseudo-count, in texts, that shrinks each term's odds toward the base rate.
_SMOOTHING = 8
# Log-odds thresholds. Term features sum the excess over each threshold.
_PRIOR_STRENGTHS = (0.5, 1, 2, 3)
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 50
# The fraction of bytes in each of these classes is a feature.
_BYTE_CLASSES = [
    arrays.make_byte_class(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        ".,",
        "!?",
        "#$%&*+<=>@\\^_`{|}~",
        "\n",
    )
]


@dataclass(frozen=True)
class TermCounts:
    """Per-class training text counts and term document frequencies for one label."""

    texts: np.ndarray
    by_term: np.ndarray

    @property
    def base_rate(self) -> float:
        return (self.texts[1] + 1) / (self.texts.sum() + 2)

    @cached_property
    def log_odds(self) -> np.ndarray:
        return self.odds_of(self.by_term)

    def odds_of(self, counts: np.ndarray) -> np.ndarray:
        """Return each term's smoothed log-odds relative to the base rate, given its per-class counts."""
        pseudo_counts = _SMOOTHING * np.array(
            [1 - self.base_rate, self.base_rate], np.float32
        )
        log_ratios = np.log1p(counts.astype(np.float32) / pseudo_counts)
        return log_ratios[:, 1] - log_ratios[:, 0]


@dataclass(frozen=True)
class TextClassifier:
    """A trained model holding the term counts and feature weights for each label."""

    counts: dict[str, TermCounts]
    weights: dict[str, np.ndarray]

    def log_odds(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the positive-class log-odds of each text, keyed by label."""
        text_batch, logits = _TextBatch(texts), {}
        for label, weights in self.weights.items():
            features = text_batch.features(
                self.counts[label].log_odds[text_batch.terms]
            )
            logits[label] = weights[0] + (features * weights[1:]).sum(axis=1)
        return logits


def fit(train_df: DataFrame, labels: Sequence[str]) -> TextClassifier:
    """Train a classifier on ``text`` and label columns whose values are 0, 1 or null.

    ``train_df`` should be bounded in size and cheap to re-read. Texts stay on the executors; only the term counts
    and a few features per example are collected to the driver.
    """
    train_df = train_df.select(
        F.col("text").cast("binary"), *(F.col(label).cast("int") for label in labels)
    )
    counts = _count_terms(train_df, labels)
    counts_bc = train_df.sparkSession.sparkContext.broadcast(counts)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for text_batch, classes_by_label in _iter_labelled_slices(batches, labels):
            for label, classes in classes_by_label.items():
                # Use leave-one-out counts so that each example is featurized like an unseen text.
                loo_counts = counts_bc.value[label].by_term[text_batch.terms] - (
                    classes[text_batch.owners, None] == [0, 1]
                )
                features = text_batch.features(
                    counts_bc.value[label].odds_of(loo_counts)
                )[classes >= 0]
                yield {
                    "label": [label] * len(features),
                    "target": classes[classes >= 0],
                    "features": arrays.to_list_array(
                        features.ravel(), [features.shape[1]] * len(features)
                    ),
                }

    feature_table = map_partitions(
        train_df, featurize, "label string, target int, features array<double>"
    ).toArrow()
    n_features = _TextBatch(pa.array([b""])).features(np.empty(0)).shape[1]
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    names = feature_table["label"].to_numpy()
    targets = feature_table["target"].to_numpy()
    weights = {
        label: _fit_logistic_regression(
            features[names == label], targets[names == label]
        )
        for label in labels
    }
    return TextClassifier(counts, weights)


class _TextBatch:
    """A batch of texts and their distinct terms. ``owners`` holds the text index of each entry in ``terms``."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = words = Words(texts, ALPHANUMERIC)
        hash_arrays = [words.hashes, *(words.stem_hashes(size) for size in _STEM_BYTES)]
        keys = np.sort(
            _keys(
                np.tile(words.owners, len(hash_arrays)),
                np.concatenate(hash_arrays),
                _TERM_BITS - 1,
            )
        )
        run_offsets = arrays.run_offsets(keys)
        keys = keys[run_offsets[:-1]] << 1
        term_freqs = np.diff(run_offsets)
        is_topic_term = (term_freqs > 1) & (
            term_freqs * _WORDS_PER_THEME_USE >= words.counts[keys >> _TERM_BITS]
        )
        keys = np.concatenate([keys, keys[is_topic_term] | 1])
        self.owners = keys >> _TERM_BITS
        self.terms = keys & (1 << _TERM_BITS) - 1

    def features(self, log_odds: np.ndarray) -> np.ndarray:
        """Build the feature matrix, one row per text, from the log-odds of each entry in ``terms``."""
        n_texts = len(self._words.counts)
        selected = np.flatnonzero(np.abs(log_odds) > _PRIOR_STRENGTHS[0])
        # Sum topic terms and regular terms in separate bins.
        bins = 2 * self.owners[selected] + (self.terms[selected] & 1)
        margins = (
            np.maximum(sign * log_odds[selected] - cutoff, 0)
            for sign in (1, -1)
            for cutoff in _PRIOR_STRENGTHS
        )
        term_features = [
            np.log1p(np.bincount(bins, margin, 2 * n_texts)).reshape(n_texts, 2)
            for margin in margins
        ]
        return np.column_stack([*self._shape, *term_features])

    @cached_property
    def _shape(self) -> list[np.ndarray]:
        words = self._words
        n_texts = len(self._words.counts)
        data = words.data.tobytes()
        lengths = words.ends - words.starts
        trigram_starts, trigram_hashes = words.window_hashes(3)
        repeats = np.flatnonzero(
            (words.hashes[1:] == words.hashes[:-1])
            & (words.owners[1:] == words.owners[:-1])
        )
        word_stats = [
            np.bincount(words.owners[repeats], minlength=n_texts),
            np.bincount(words.owners, lengths <= 3, n_texts),
            np.bincount(words.owners, np.minimum(lengths, 20), n_texts),
            _count_duplicates(words.owners, words.hashes, n_texts),
            _count_duplicates(words.owners[trigram_starts], trigram_hashes, n_texts),
        ]
        class_positions = (
            np.flatnonzero(arrays.byte_class_mask(data, byte_class))
            for byte_class in _BYTE_CLASSES
        )
        byte_counts = [
            np.diff(np.searchsorted(positions, words.text_offsets))
            for positions in class_positions
        ]
        # Smooth the denominators so that a single capital letter or period does not dominate a very short text.
        byte_fractions = [
            count / (np.diff(words.text_offsets) + 20) for count in byte_counts
        ]
        return [
            np.log1p(words.counts),
            *(count / (words.counts + 1) for count in word_stats),
            *byte_fractions,
        ]


def _keys(text_indices: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Pack each text index and the top ``bits`` bits of the corresponding hash into one integer key."""
    return text_indices << bits | (hashes >> (64 - bits)).view(np.int64)


def _count_duplicates(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    deduped_indices = arrays.distinct(_keys(text_indices, hashes, 40)) >> 40
    return np.bincount(text_indices, minlength=n_texts) - np.bincount(
        deduped_indices, minlength=n_texts
    )


def _iter_labelled_slices(
    batches: Iterator[pa.RecordBatch], labels: Sequence[str]
) -> Iterator[tuple[_TextBatch, dict]]:
    """Yield text batches with their classes keyed by label, using -1 for nulls."""
    for rows in (
        batch[span]
        for batch in batches
        for span in arrays.slice_by_bytes(batch["text"], SLICE_BYTES)
    ):
        yield _TextBatch(rows["text"]), {
            label: rows[label].fill_null(-1).to_numpy() for label in labels
        }


def _count_terms(train_df: DataFrame, labels: Sequence[str]) -> dict[str, TermCounts]:
    # Axes are (label, term, class). An extra term slot at the end stores the total number of texts.
    shape = len(labels), (1 << _TERM_BITS) + 1, 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape, np.int32)
        for batch, classes_by_label in _iter_labelled_slices(batches, labels):
            for label_counts, classes in zip(
                counts, classes_by_label.values(), strict=True
            ):
                for target in (0, 1):
                    np.add.at(
                        label_counts[:, target],
                        batch.terms[classes[batch.owners] == target],
                        np.int32(1),
                    )
                    label_counts[-1, target] += np.count_nonzero(classes == target)
        yield {"cell": np.flatnonzero(counts), "texts": counts[counts > 0]}

    count_table = (
        map_partitions(train_df, count, "cell int, texts int")
        .groupBy("cell")
        .agg(F.sum("texts"))
        .toArrow()
    )
    totals = np.zeros(shape, np.int32)
    totals.flat[count_table[0].to_numpy()] = count_table[1].to_numpy()
    return {
        label: TermCounts(counts[-1], counts[:-1])
        for label, counts in zip(labels, totals, strict=True)
    }


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return ridge logistic regression weights, intercept first. Fit only the base rate if a class is missing."""
    if len(set(targets)) < 2:
        return np.append(
            np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)),
            np.zeros(features.shape[1]),
        )
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    design = np.column_stack([np.ones(len(targets)), (features - mean) / std])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (targets - probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    return np.append(weights[0] - weights[1:] @ (mean / std), weights[1:] / std)
