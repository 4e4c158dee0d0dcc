"""Bag-of-subwords toxicity classifier (Joulin et al., "Bag of Tricks for Efficient Text Classification").

A word embedding is the sum of its hashed character n-gram embeddings, and a text embedding is the mean of
its word embeddings. A linear softmax layer, trained jointly with the embeddings, outputs a probability.
Out-of-vocabulary and misspelt words still share most of their n-grams with known words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from riskframes.llm.arrays import (
    chain_hashes,
    iter_chunk_slices,
    lengths_to_offsets,
    iter_sorted_groups,
    sum_segments,
)
from riskframes.llm.frames import make_chunked_text_udf, stage, limit_arrow_batch_size
from riskframes.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts

THRESHOLD = 0.3
NGRAM_LENGTHS = range(3, 8)
NUM_BUCKETS = 1 << 21
# Smoothing term added to the word count when averaging, so that one spurious n-gram cannot dominate a short text.
PADDING_WORDS = 30

_WORDS_PER_BATCH = 4_096
_SCORING_CHUNK_BYTES = 8 << 20
_MOMENTUM = 0.8
_SQUARES_MOMENTUM = 0.99
_VECTOR_STEP = 1.0
_SOFTMAX_STEP = 0.1
_LEAST_NOISE, _LEAST_ERROR = 0.01, 0.03
# Converts the two class logits to the log-odds of the toxic class.
_LOG_ODDS = np.array([-1, 1], np.float32)
_MODEL_SCHEMA = (
    "buckets array<long>, vectors array<float>, softmax array<float>, bias array<float>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse n-gram bucket embeddings (unlisted buckets are zero) and the softmax weights and biases."""

    buckets: np.ndarray
    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    bytes_per_task: int = 8 << 20,
    dimensions: int = 8,
    steps: int = 70,
    sparsity: float = 3.0,
) -> ToxicityModel:
    """Train on the full text of at most `max_rows` documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Documents are sampled by hash and split into shards of about `bytes_per_task`, which train in parallel.
    The shard embeddings are concatenated into an ensemble that averages their logits. An n-gram's embedding
    stays zero unless its association with the label is `sparsity` times stronger than expected by chance.

    Null labels and IDs are ignored, and conflicting labels resolve to toxic. A model trained without
    toxic examples scores everything near 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    label = col("toxic").cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = stage(sample.groupBy("doc_id", "label").agg(F.max("text").alias("text")))
    num_shards = max(
        1,
        ceil(
            (examples.agg(F.sum(octet_length("text"))).first()[0] or 0) / bytes_per_task
        ),
    )
    shard_models = (
        examples.withColumn("share", pmod(F.hash("doc_id"), lit(num_shards)))
        .repartitionById(num_shards, "share")
        .sortWithinPartitions("share", "doc_id")
        .mapInArrow(
            partial(
                _train_shards, dimensions=dimensions, steps=steps, sparsity=sparsity
            ),
            _MODEL_SCHEMA,
        )
        .collect()
    )
    buckets = np.unique(
        np.array(
            [bucket for model in shard_models for bucket in model.buckets], np.int64
        )
    )
    vectors = np.zeros((len(buckets), len(shard_models), dimensions), np.float32)
    for shard_idx, model in enumerate(shard_models):
        vectors[np.searchsorted(buckets, model.buckets), shard_idx] = np.reshape(
            model.vectors, (-1, dimensions)
        )
    softmax = np.reshape([model.softmax for model in shard_models], (-1, 2)) / max(
        1, len(shard_models)
    )
    bias = np.mean(
        [model.bias for model in shard_models] or [_prior_logits(np.zeros(0))], axis=0
    )
    return ToxicityModel(
        buckets, vectors.reshape(len(buckets), len(softmax)), softmax, bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (the probability that the full text is toxic) and `predicted` (1 if `score >= threshold`, else 0).

    Null and empty texts are scored from the softmax bias alone, and identical texts get identical scores.
    Existing `score` and `predicted` columns are overwritten.
    """
    scored = docs.withColumn("score", _build_score_column(docs, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that `score_toxicity` scores below the threshold, preserving the input schema."""
    return docs.filter(_build_score_column(docs, model) < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    # The output layer is linear, so applying it to each embedding up front gives the same logits more cheaply.
    linear_model = (
        model.buckets,
        model.vectors @ model.softmax @ _LOG_ODDS,
        model.bias @ _LOG_ODDS,
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(linear_model)
    return make_chunked_text_udf(
        partial(_predict_probabilities, model=broadcast_model),
        "double",
        _SCORING_CHUNK_BYTES,
    )("text")


def _predict_probabilities(texts: pa.Array, model: Broadcast) -> pa.Array:
    buckets, weights, bias = model.value
    logits = np.zeros(NUM_BUCKETS, np.float32)
    logits[buckets] = weights
    words = TokenizedTexts(texts, LOWER_ALPHANUMERIC)
    codes, vocabulary = words.encode()
    batch_logits = [
        sum_segments(logits[ngrams], offsets)
        for ngrams, offsets in _iter_subword_buckets(vocabulary)
    ]
    word_logits = np.concatenate([np.zeros(0), *batch_logits])
    return pa.array(
        _sigmoid(
            sum_segments(word_logits[codes], words.firsts)
            / (words.counts + PADDING_WORDS)
            + bias
        )
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _iter_subword_buckets(
    words: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hash buckets and per-word offsets for each batch of words. Spaces mark word boundaries."""
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch_text = (
            b"".join([b" ", *words[start : start + _WORDS_PER_BATCH]])
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(batch_text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        spaces = np.flatnonzero(code_points == ord(" "))
        max_lengths = (
            np.repeat(spaces[1:], np.diff(spaces)) - np.arange(len(code_points) - 1) + 1
        )
        hashes, columns = code_points, []
        for length in range(2, NGRAM_LENGTHS.stop):
            hashes = chain_hashes(hashes, np.roll(code_points, 1 - length))
            if length in NGRAM_LENGTHS:
                columns.append(hashes[:-1].astype(np.int32) & (NUM_BUCKETS - 1))
        ngram_counts = np.clip(
            max_lengths - NGRAM_LENGTHS.start + 1, 0, len(NGRAM_LENGTHS)
        )
        yield np.stack(columns, axis=1)[
            max_lengths[:, None] >= NGRAM_LENGTHS
        ], lengths_to_offsets(ngram_counts)[spaces]


class _BagOfNgrams:
    """A batch of texts represented as a sparse linear map from n-gram bucket weights to per-text averages."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts, LOWER_ALPHANUMERIC)
        self.codes, vocabulary = words.encode()
        self.firsts = words.firsts
        self.lengths = words.counts + PADDING_WORDS
        batches = [
            (np.zeros(0, np.int32), np.zeros(1, np.int64)),
            *_iter_subword_buckets(vocabulary),
        ]
        self.grams = np.concatenate([ngrams for ngrams, _ in batches])
        self.offsets = lengths_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in batches])
        )

    def renumber(self, bucket_to_index: np.ndarray) -> None:
        """Remap bucket IDs, dropping buckets mapped to -1."""
        ngrams = bucket_to_index[self.grams]
        self.grams, self.offsets = (
            ngrams[ngrams >= 0],
            lengths_to_offsets(ngrams >= 0)[self.offsets],
        )

    def averages(self, per_bucket: np.ndarray) -> np.ndarray:
        """Compute per-text averages from bucket weights (the forward pass)."""
        return (
            sum_segments(
                sum_segments(per_bucket.take(self.grams), self.offsets)[self.codes],
                self.firsts,
            )
            / self.lengths
        )

    def shares(self, per_text: np.ndarray, num_buckets: int) -> np.ndarray:
        """Apply the transposed map to backpropagate a gradient from texts to buckets."""
        per_word = np.bincount(
            self.codes, np.repeat(per_text / self.lengths, np.diff(self.firsts))
        )
        return np.bincount(
            self.grams, np.repeat(per_word, np.diff(self.offsets)), num_buckets
        ).astype(np.float32)


class _Adam:
    """Row-wise Adam optimiser that updates an array in place, with one step size per row."""

    def __init__(self, values: np.ndarray, learning_rate: float):
        self.values = values
        self.rate = learning_rate
        self.mean = 0.0
        self.squares = 0.0
        self.steps = 0

    def descend(self, gradient: np.ndarray) -> np.ndarray:
        """Apply one gradient update and return each row's step size."""
        self.steps += 1
        self.mean += (1 - _MOMENTUM) * (gradient - self.mean)
        self.squares += (1 - _SQUARES_MOMENTUM) * (
            np.square(gradient).mean(axis=-1, keepdims=True) - self.squares
        )
        step_size = self.rate / (
            np.sqrt(self.squares / (1 - _SQUARES_MOMENTUM**self.steps)) + 1e-9
        )
        self.values -= step_size * self.mean / (1 - _MOMENTUM**self.steps)
        return step_size


def _prior_logits(labels: np.ndarray) -> np.ndarray:
    return np.log([len(labels) - labels.sum() + 1, labels.sum() + 0.01]).astype(
        np.float32
    )


def _train_shards(batches: Iterator, **settings: float) -> Iterator[pa.RecordBatch]:
    for shard in iter_sorted_groups(batches, "share"):
        model = _train(shard["text"], shard["label"].to_numpy(), **settings)
        yield pa.record_batch(
            {name: [values.ravel()] for name, values in vars(model).items()}
        )


def _train(
    texts: pa.Array, labels: np.ndarray, dimensions: int, steps: int, sparsity: float
) -> ToxicityModel:
    """Minimise cross-entropy with a group-lasso penalty on the embeddings."""
    chunks = [(chunk, _BagOfNgrams(texts[chunk])) for chunk in iter_chunk_slices(texts)]
    # Drop n-grams that are too rare to be significant even if they occur only in toxic texts.
    buckets = np.flatnonzero(
        sum(bags.shares(bags.lengths, NUM_BUCKETS) for _, bags in chunks) > sparsity
    )
    bucket_to_index = np.full(NUM_BUCKETS, -1, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    for _, bags in chunks:
        bags.renumber(bucket_to_index)
    noise_scale = (
        np.sqrt(sum(bags.shares(1 / bags.lengths, len(buckets)) for _, bags in chunks))[
            :, None
        ]
        + _LEAST_NOISE
    )

    vectors = np.zeros((len(buckets), dimensions), np.float32)
    bias = _prior_logits(labels)
    softmax = np.random.default_rng(0).standard_normal((dimensions, 2), np.float32)
    vector_optimiser = _Adam(vectors, _VECTOR_STEP)
    softmax_optimiser = _Adam(softmax, _SOFTMAX_STEP)
    bias_optimiser = _Adam(bias, _SOFTMAX_STEP)
    for _ in range(steps):
        direction = softmax @ _LOG_ODDS
        per_bucket = vectors @ direction
        errors = (
            _sigmoid(
                np.concatenate([bags.averages(per_bucket) for _, bags in chunks])
                + bias @ _LOG_ODDS
            )
            - labels
        )
        bucket_gradient = sum(
            bags.shares(errors[chunk], len(buckets)) for chunk, bags in chunks
        )
        softmax_optimiser.descend(np.outer(bucket_gradient @ vectors, _LOG_ODDS))
        bias_optimiser.descend(errors.sum() * _LOG_ODDS)
        step_sizes = vector_optimiser.descend(np.outer(bucket_gradient, direction))
        penalty = float(
            sparsity
            * np.linalg.norm(direction)
            * max(np.sqrt(np.square(errors).mean()), _LEAST_ERROR)
        )
        norms = np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12
        vectors *= np.maximum(0, 1 - step_sizes * noise_scale * penalty / norms)
    is_nonzero = vectors.any(axis=1)
    return ToxicityModel(buckets[is_nonzero], vectors[is_nonzero], softmax, bias)
