"""Training utilities for both classifiers: sparse features, bounded sampling and an optimizer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from remitweave.llm.frames import compute_text_metrics
from remitweave.scaling.scratch import stage


class SparseRows(NamedTuple):
    """Sets of feature ids in CSR layout. Row i is `features[bounds[i] : bounds[i + 1]]`."""

    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def distinct(
        cls, row_indices: np.ndarray, features: np.ndarray, num_rows: int
    ) -> SparseRows:
        """Build `num_rows` rows from unordered (row, feature) pairs, removing duplicates."""
        pairs = np.sort(row_indices << 32 | features.astype(np.int64))
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return cls(
            pairs.astype(np.int32),
            np.searchsorted(pairs, np.arange(num_rows + 1) << 32),
        )

    @classmethod
    def from_arrow(cls, feature_lists: pa.ChunkedArray) -> SparseRows:
        """Build rows from Arrow lists of feature ids. Inverse of `to_arrow`."""
        feature_lists = feature_lists.combine_chunks()
        sizes = feature_lists.value_lengths().to_numpy()
        return cls(
            feature_lists.flatten().to_numpy(),
            np.append(0, np.cumsum(sizes, dtype=np.int64)),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array with one list of feature ids per row."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.features)

    @property
    def sizes(self) -> np.ndarray:
        """The number of features in each row."""
        return np.diff(self.bounds)

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index."""
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        offsets = np.append(0, np.cumsum(sizes))
        positions = np.arange(offsets[-1]) + np.repeat(
            self.bounds[row_indices] - offsets[:-1], sizes
        )
        return SparseRows(self.features[positions], offsets)

    def only(self, mask: np.ndarray) -> SparseRows:
        """Filter `features` with a boolean mask, preserving all rows."""
        return SparseRows(
            self.features[mask], np.append(0, np.cumsum(mask))[self.bounds]
        )

    def united(self, other: SparseRows) -> SparseRows:
        """Return the row-wise union of these features and those of `other`."""
        row_range = np.arange(len(self.sizes))
        row_indices = np.append(self.spread(row_range), other.spread(row_range))
        return SparseRows.distinct(
            row_indices, np.append(self.features, other.features), len(row_range)
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row, given one scalar or vector per entry in `features`."""
        sums = np.zeros((len(self.bounds) - 1, *values.shape[1:]), values.dtype)
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(values, self.bounds[:-1][is_nonempty])
        return sums

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each row's scalar or vector once per feature in that row."""
        return np.repeat(values, self.sizes, axis=0)


def collect_examples(
    labeled_df: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    max_examples: int,
    max_features: int,
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels for a sample capped by `max_examples` and `max_features`.

    Examples are sampled, ordered and deduplicated by a hash of `text` and `label`.
    """
    metrics = compute_text_metrics(
        lambda texts: {"ids": featurize(texts).to_arrow()}, "ids array<int>"
    )
    examples_df = labeled_df.select(xxhash64("text", "label"), "label", metrics["ids"])
    examples_df = stage(
        examples_df.toDF("draw", "label", "ids").withColumn("size", F.size("ids"))
    )
    candidates = (
        examples_df.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    sampled_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_features
    ]
    is_sampled = (
        col("draw") <= int(sampled_hashes[-1]) if len(sampled_hashes) else lit(False)
    )
    sample = (
        examples_df.filter(is_sampled)
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
    return SparseRows.from_arrow(sample["ids"]), sample["label"].to_numpy()


class AdaGrad:
    """Optimizer with a weight vector and adaptive step size per feature (Duchi et al., 2011)."""

    def __init__(self, weights: np.ndarray, rate: float, damping: float):
        self.weights = weights.astype(np.float32)
        self._rate = rate
        self._squares = np.full(len(weights), damping**2, np.float32)

    def step(self, features: np.ndarray, gradients: np.ndarray) -> None:
        """Sum the per-occurrence gradients by feature and apply one gradient descent update."""
        unique_features, inverse = np.unique(features, return_inverse=True)
        gradient_sums = np.stack(
            [np.bincount(inverse, column) for column in gradients.T], axis=1
        )
        self._squares[unique_features] += np.square(gradient_sums).mean(axis=1)
        self.weights[unique_features] -= (
            self._rate
            * gradient_sums
            / np.sqrt(self._squares[unique_features])[:, None]
        )


def minibatches(
    num_rows: int, size: int, epochs: int, least_steps: int
) -> Iterator[np.ndarray]:
    """Yield batches of row indices, shuffled with a fixed seed.

    Small datasets run extra epochs to reach approximately `least_steps` steps.
    """
    rng = np.random.default_rng(0)
    steps_per_epoch = -(-num_rows // size)
    for _ in range(max(epochs, least_steps // steps_per_epoch) if num_rows else 0):
        yield from np.array_split(rng.permutation(num_rows), steps_per_epoch)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
