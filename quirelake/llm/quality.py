"""A text quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Each text is represented as two sequences: words and word shapes. A shape encodes the classes of a
word's first and last characters and whether it repeats earlier text, so low-quality text is
detected even in out-of-vocabulary words. Feature values are n-gram counts divided by the word
count, which makes scores independent of length.
The updates follow McMahan et al. 2013, "Ad click prediction: a view from the trenches".
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.llm import arrays, blocks, words
from quirelake.llm.arrays import GOLDEN_GAMMA, Values, mix
from quirelake.llm.stored import store
from quirelake.operators.sampling import uniform_draw
from quirelake.sources.scratch import scratch_scope

BIAS = 0
MAX_HASH_BITS = 24
REPEAT_WORDS = 3


@dataclass(frozen=True)
class Features:
    """N-grams of up to `max_ngram` words and word shapes, hashed to `hash_bits` bits."""

    hash_bits: int = 20
    max_ngram: int = 2

    def __post_init__(self):
        if not 1 <= self.hash_bits <= MAX_HASH_BITS:
            raise ValueError(f"hash_bits must be from 1 to {MAX_HASH_BITS}")

    def of(self, texts: Values) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch's feature indices (one column per word) and per-text word offsets."""
        for data, offsets in words.iter_text_batches(texts):
            tokenized = words.split_words(data, offsets)
            hashes = [
                words.hash_ngrams(tokens, tokenized.offsets, n)
                for tokens in (tokenized.hashes, _shapes(data, tokenized))
                for n in range(1, self.max_ngram + 1)
            ]
            features = (np.stack(hashes) >> (64 - self.hash_bits)).view(np.int64)
            yield np.maximum(features, BIAS + 1), tokenized.offsets

    def vectors(self, texts: Values) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sparse vector as indices and values, including the bias term."""
        for features, offsets in self.of(texts):
            for start, end in pairwise(offsets):
                text_features = features[:, start:end].astype(np.int32)
                indices, counts = np.unique(text_features, return_counts=True)
                frequencies = np.append(counts / max(end - start, 1), 1).astype(
                    np.float32
                )
                yield np.append(indices, np.int32(BIAS)), frequencies


def _shapes(data: np.ndarray, tokenized: words.Words) -> np.ndarray:
    char_class = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_class[ord(first) : ord(last) + 1] = ord(first)
    char_class[0x80:] = ord("a")

    text_ids = arrays.owners(np.diff(tokenized.offsets)).view(np.uint64)
    ngram_hashes = (
        words.hash_ngrams(tokenized.hashes, tokenized.offsets, REPEAT_WORDS)
        + text_ids * GOLDEN_GAMMA
    )
    ngram_ids = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    is_repeated_ngram = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) == 0
    repeats_previous_word = (
        np.diff(tokenized.hashes + text_ids, prepend=np.uint64(0)) == 0
    )
    edge_classes = (char_class[data[tokenized.starts]] << 8) + char_class[
        data[tokenized.ends - 1]
    ]
    return mix((edge_classes * 2 + is_repeated_ngram) * 2 + repeats_previous_word)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """Per-feature learning rates `alpha / (beta + sqrt(n))` with L1 and L2 penalties.

    The state has two rows: `z`, the adjusted gradient sums, and `n`, the squared gradient sums.
    """

    alpha: float = 1.0
    beta: float = 0.3
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far. Many are exactly zero."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` in place with one training example."""
        z = state[0].take(indices)
        n = state[1].take(indices)
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient * gradient
        state[0, indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, indices] = new_n


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature."""

    features: Features
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null texts and texts with no words use only the bias."""
        features = self.features
        n_features = len(self.weights)
        nonzero_indices = np.flatnonzero(self.weights).astype(np.int32)
        nonzero_weights = self.weights[nonzero_indices]

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(n_features, np.float32)
            weights[nonzero_indices] = nonzero_weights
            for texts in batches:
                yield pa.array(QualityModel(features, weights).probabilities(texts))

        text = F.col(text) if isinstance(text, str) else text
        return F.arrow_udf(score_batches, "double")(text.cast("string"))

    def probabilities(self, texts: Values) -> np.ndarray:
        """Score each text within a task: the sigmoid of its sparse dot product with the weights."""
        margins = [np.zeros(0)]
        for features, offsets in self.features.of(texts):
            n_words = np.diff(offsets)
            word_scores = self.weights[features].sum(axis=0)
            totals = np.bincount(arrays.owners(n_words), word_scores, len(n_words))
            margins.append(totals / np.maximum(n_words, 1))
        return _sigmoid(np.concatenate(margins) + self.weights[BIAS])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    rounds: int = 2,
    epochs: int = 2,
    features: Features = Features(),
    ftrl: Ftrl = Ftrl(),
    shard_bytes: int = blocks.BLOCK_BYTES,
) -> QualityModel:
    """Fit a model on the documents that have a `label` of 0 or 1 in `labels`.

    At most `max_examples` labels are sampled by a hash of `doc_id`. The examples are hashed into
    shards of `shard_bytes`. In each of `rounds`, every shard trains for `epochs` from the same
    starting state, and Spark averages the updates. The model does not depend on partitioning.

    Null ids and other labels are ignored, and rows are not deduplicated. With no examples, every
    score is 0.5. Features are extracted from `text` only.
    """
    valid_labels = labels.filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    draw = uniform_draw(F.col("doc_id"), seed=0).alias("draw")
    candidates = valid_labels.select("doc_id", F.col("label").cast("int"), draw)
    # Oversample first to keep the sort input small, regardless of the number of labels.
    oversampled = candidates.filter(
        F.col("draw") * valid_labels.count() < 2 * max_examples + 100
    )
    sampled_labels = F.broadcast(
        oversampled.orderBy("draw", "label").limit(max_examples)
    )
    state = np.zeros((2, 2**features.hash_bits), np.float32)
    with scratch_scope():
        examples = store(blocks.select_id_and_text(docs).join(sampled_labels, "doc_id"))
        n_bytes = examples.agg(F.sum(blocks.estimate_row_bytes())).first()[0] or 1
        n_shards = math.ceil(n_bytes / shard_bytes)
        sharded = examples.withColumn(
            "shard", F.pmod(F.xxhash64("draw"), F.lit(n_shards))
        )
        for _ in range(rounds):
            deltas = _summed_changes(sharded, state, epochs, features, ftrl)
            mean_deltas = (
                np.stack([deltas["z"].to_numpy(), deltas["n"].to_numpy()]) / n_shards
            )
            state[:, deltas["feature"].to_numpy()] += mean_deltas
    return QualityModel(features, ftrl.weights(*state))


def _summed_changes(
    examples: DataFrame, state: np.ndarray, epochs: int, features: Features, ftrl: Ftrl
) -> pa.Table:
    """Train each shard and sum the `z` and `n` deltas, returning at most one row per feature."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("draw", "label", "text")]
        )
        labeled_vectors = list(
            zip(features.vectors(shard["text"]), shard["label"].to_pylist())
        )
        local_state = state_bc.value.copy()
        for vector, label in labeled_vectors * epochs:
            ftrl.update(local_state, *vector, label)
        # Skip features whose weight is zeroed by the L1 penalty both before and after training.
        active = np.flatnonzero(
            np.maximum(abs(local_state[0]), abs(state_bc.value[0])) > ftrl.l1
        )
        delta_z, delta_n = local_state[:, active] - state_bc.value[:, active]
        return pa.table({"feature": active, "z": delta_z, "n": delta_n})

    try:
        deltas = examples.groupBy("shard").applyInArrow(
            train_shard, "feature bigint, z float, n float"
        )
        return deltas.groupBy("feature").sum("z", "n").toDF(*deltas.columns).toArrow()
    finally:
        state_bc.destroy()
