"""Language identification using unigram models over the subword pieces of a public vocabulary.

Each language assigns a probability to every piece. A text's likelihood is the sum over all of its
segmentations, which the forward algorithm computes without enumerating them. Training runs
expectation-maximisation on the same lattices. The vocabulary stays fixed.

Pieces do not cross word boundaries, so a text's likelihood is the product of its word likelihoods,
and each distinct word in a chunk is scored only once.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when

from riskframes.llm.arrays import iter_chunk_slices, lengths_to_offsets, sum_segments
from riskframes.llm.frames import (
    make_chunked_text_udf,
    make_temp_column_name,
    stage,
    uniform,
    limit_arrow_batch_size,
)
from riskframes.llm.words import TokenizedTexts
from riskframes.operators.rows import repartition_for_parallelism

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_LANGUAGES = 256

# Runs without whitespace are scored in segments of this many bytes. Scaling the probabilities by the
# per-byte factor keeps each segment's likelihood within the range of a double.
_STRETCH_BYTES, _SCALE_PER_BYTE = 40, 1e5
_CHUNK_BYTES = 8 << 20
_LATTICE_CELLS = 120_000
_WORD_COUNT_SCHEMA = "language int, word binary, n long"


@dataclass(frozen=True)
class LanguageModel:
    """The probability of each piece (rows) in each language (columns), and the language priors."""

    pieces: list[bytes]
    languages: list[str]
    probabilities: np.ndarray
    priors: np.ndarray


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read the pieces from a tiktoken rank file, defaulting to the multilingual one in `TOKENIZER_DIR`."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb"
    ) as rank_file:
        return [base64.b64decode(line.split()[0]) for line in rank_file if line.strip()]


def fit_language_model(
    docs: DataFrame,
    pieces: list[bytes],
    docs_per_language: int = 5_000,
    iterations: int = 3,
    smoothing: float = 0.02,
) -> LanguageModel:
    """Fit a model on the rows that have both `lang` and `text`. If there are none, the model has no languages.

    About `docs_per_language` full texts per language are sampled by hash and deduplicated. Words stay on
    the executors; only one count per language and piece is collected to the driver. All single bytes are
    added to the vocabulary so that any text can be segmented.
    """
    spark = docs.sparkSession
    pieces = sorted({*filter(None, pieces), *(bytes([byte]) for byte in range(256))})
    labeled_docs = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("lang"), "text"
    )
    doc_counts = dict(
        sorted(labeled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has over {MAX_LANGUAGES} values.")
    piece_counts = np.ones((len(pieces), len(doc_counts)))
    if doc_counts:
        limit_arrow_batch_size(spark)
        language_index = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast(
            "int"
        )
        sample = labeled_docs.filter(
            uniform("text") * lit(list(doc_counts.values()))[language_index]
            < docs_per_language
        )
        partial_counts = (
            sample.select(language_index.alias("language"), "text")
            .distinct()
            .mapInArrow(_count_words_by_language, _WORD_COUNT_SCHEMA)
        )
        word_counts = stage(
            repartition_for_parallelism(partial_counts, "language", "word")
            .groupBy("language", "word")
            .agg(F.sum("n").alias("n"))
        )
        trie = spark.sparkContext.broadcast(_build_trie(pieces))
        for _ in range(iterations):
            weights = spark.sparkContext.broadcast(
                _scale_probabilities(pieces, piece_counts / piece_counts.sum(axis=0))
            )
            expected_counts = word_counts.mapInArrow(
                partial(_compute_expected_counts, trie=trie, weights=weights),
                "cell long, uses double",
            )
            totals = (
                expected_counts.groupBy("cell")
                .agg(F.sum("uses").alias("uses"))
                .toArrow()
            )
            piece_counts = np.full(piece_counts.shape, smoothing)
            piece_counts.flat[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        pieces,
        list(doc_counts),
        piece_counts / piece_counts.sum(axis=0),
        priors / priors.sum(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and `score`, its posterior probability.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no languages.
    Ties resolve to the first language in code point order. Existing columns with these names are overwritten.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (
            _build_trie(model.pieces),
            _scale_probabilities(model.pieces, model.probabilities),
            np.log(model.priors),
        )
    )
    chunk_bytes = _CHUNK_BYTES * 4 // max(4, len(model.languages))
    classify_udf = make_chunked_text_udf(
        partial(_classify, model=broadcast_model),
        "language int, score double",
        chunk_bytes,
    )
    prediction_col = make_temp_column_name()
    has_letter = col("text").rlike(r"\p{L}")
    output_columns = {
        "lang_pred": when(
            has_letter, lit(model.languages)[col(prediction_col)["language"]]
        ).otherwise(UNDETERMINED),
        "score": when(has_letter, col(prediction_col)["score"]).otherwise(0.0),
    }
    return (
        docs.withColumn(prediction_col, classify_udf("text"))
        .withColumns(output_columns)
        .drop(prediction_col)
    )


def _scale_probabilities(pieces: list[bytes], probabilities: np.ndarray) -> np.ndarray:
    lengths = np.minimum([len(piece) for piece in pieces], _STRETCH_BYTES)
    return probabilities * (_SCALE_PER_BYTE**lengths)[:, None]


def _build_trie(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build a nibble trie, returning each node's children and the id of the piece ending there (-1 if none).

    Node 0 is the dead state and node 1 is the root.
    """
    edges, terminals = {}, {}
    for piece_id, piece in enumerate(pieces):
        node = 1
        for byte in piece:
            node = edges.setdefault(node * 16 + (byte >> 4), len(edges) + 2)
            node = edges.setdefault(node * 16 + (byte & 15), len(edges) + 2)
        terminals[node] = piece_id
    children = np.zeros((len(edges) + 2) * 16, np.int32)
    node_to_piece = np.full(len(edges) + 2, -1, np.int32)
    children[list(edges)], node_to_piece[list(terminals)] = list(edges.values()), list(
        terminals.values()
    )
    return children, node_to_piece


def _split_into_segments(
    words: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split words into segments of at most `_STRETCH_BYTES` bytes.

    Return the concatenated bytes with each word's trailing space moved to the front, the segment byte
    offsets, and the index of each word's first segment.
    """
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_offsets = lengths_to_offsets(-(-word_lengths // _STRETCH_BYTES))
    segment_lengths = np.full(word_offsets[-1], _STRETCH_BYTES)
    segment_lengths[word_offsets[1:] - 1] = (word_lengths - 1) % _STRETCH_BYTES + 1
    return (
        np.frombuffer(b"".join([b" ", *words]), np.uint8),
        lengths_to_offsets(segment_lengths),
        word_offsets,
    )


class _Lattice:
    """Segmentation lattice for a batch of segments. Nodes are byte boundaries and edges are piece matches."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, trie: tuple[np.ndarray, np.ndarray]
    ):
        children, node_to_piece = trie
        lengths = np.diff(offsets)
        self.firsts = offsets[:-1] - offsets[0] + np.arange(len(lengths))
        self.lasts = self.firsts + lengths
        # Edges are grouped by start, then by length. Each group has at most one edge per segment.
        self.edges = []
        for start in range(lengths.max()):
            active = np.flatnonzero(lengths > start)
            nodes = 1
            end = start
            while len(active):
                byte_values = data[offsets[active] + end]
                nodes = children[
                    children[nodes * 16 + (byte_values >> 4)] * 16 + (byte_values & 15)
                ]
                end = end + 1
                piece_ids = node_to_piece[nodes]
                if len(matches := np.flatnonzero(piece_ids >= 0)):
                    self.edges.append(
                        (
                            active[matches],
                            self.firsts[active[matches]] + start,
                            end - start,
                            piece_ids[matches],
                        )
                    )
                extendable = np.flatnonzero((nodes > 0) & (lengths[active] > end))
                active = active[extendable]
                nodes = nodes[extendable]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Run the forward pass: sum the weights of all paths to each position, per column of `weights`."""
        alpha = np.zeros((self.lasts[-1] + 1, *weights.shape[1:]))
        alpha[self.firsts] = 1
        for _, starts, length, piece_ids in self.edges:
            incoming = alpha.take(starts, axis=0) * weights.take(piece_ids, axis=0)
            alpha[starts + length] = alpha.take(starts + length, axis=0) + incoming
        return alpha

    def expected_uses(self, weights: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by segment frequency."""
        alpha = self.forward(weights)
        expected_counts = np.zeros(len(weights))
        beta = np.zeros(len(alpha))
        beta[self.lasts] = 1
        segment_scales = frequencies / alpha[self.lasts]
        for segment_ids, starts, length, piece_ids in reversed(self.edges):
            outgoing = weights[piece_ids] * beta[starts + length]
            beta[starts] += outgoing
            np.add.at(
                expected_counts,
                piece_ids,
                alpha[starts] * outgoing * segment_scales[segment_ids],
            )
        return expected_counts


def _count_words_by_language(batches: Iterator) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(
                batch["language"].to_numpy() == language.as_py()
            )
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
                word_ids, unique_words = TokenizedTexts(texts[chunk]).encode()
                columns = [
                    pa.repeat(language, len(unique_words)),
                    pa.array(unique_words, pa.binary()),
                    np.bincount(word_ids),
                ]
                yield pa.record_batch(columns, ["language", "word", "n"])


def _compute_expected_counts(
    batches: Iterator, trie: Broadcast, weights: Broadcast
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(weights.value.shape)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            language_batch = batch.filter(batch["language"].to_numpy() == language)
            data, offsets, word_offsets = _split_into_segments(
                language_batch["word"].to_numpy(zero_copy_only=False)
            )
            frequencies = np.repeat(
                language_batch["n"].to_numpy(), np.diff(word_offsets)
            )
            for start in range(0, len(frequencies), _LATTICE_CELLS):
                lattice = _Lattice(
                    data, offsets[start : start + _LATTICE_CELLS + 1], trie.value
                )
                chunk_frequencies = frequencies[start : start + _LATTICE_CELLS]
                expected_counts[:, language] += lattice.expected_uses(
                    weights.value[:, language].copy(), chunk_frequencies
                )
    nonzero_indices = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "uses": expected_counts.flat[nonzero_indices]}
    )


def _compute_log_likelihoods(
    texts: pa.Array, trie: tuple[np.ndarray, np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Compute each text's log-likelihood per language, up to an additive term shared by all languages."""
    words = TokenizedTexts(texts)
    word_ids, unique_words = words.encode()
    data, offsets, word_offsets = _split_into_segments(unique_words)
    scores = np.empty((len(offsets) - 1, weights.shape[1]))
    chunk_size = _LATTICE_CELLS // weights.shape[1]
    for start in range(0, len(scores), chunk_size):
        lattice = _Lattice(data, offsets[start : start + chunk_size + 1], trie)
        scores[start : start + chunk_size] = np.log(
            lattice.forward(weights)[lattice.lasts]
        )
    return sum_segments(
        sum_segments(scores, word_offsets).take(word_ids, axis=0), words.firsts
    )


def _classify(texts: pa.Array, model: Broadcast) -> pa.Array:
    trie, weights, log_priors = model.value
    scores = _compute_log_likelihoods(texts, trie, weights) + log_priors
    posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return pa.StructArray.from_arrays(
        [scores.argmax(axis=1).astype(np.int32), posterior], ["language", "score"]
    )
