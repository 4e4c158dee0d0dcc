"""Near-duplicate detection using HyperMinHash LSH, corrected similarity estimates and exact verification.

1. Deduplicate documents with identical shingle sets.
2. Bucket documents that share a band of registers. Pairs whose estimated similarity is near or above
   the threshold are merged into candidate clusters.
3. Shuffle each candidate's text once, to its cluster, and verify matches on the full shingle sets.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    count,
    every,
    explode,
    first,
    lit,
    xxhash64,
)

from riskframes.llm import hyperminhash
from riskframes.llm.arrays import lengths_to_offsets, concat_ranges, sum_segments
from riskframes.llm.components import (
    SimilarityPredicate,
    connected_components,
    build_similarity_edges,
)
from riskframes.llm.frames import make_chunked_text_udf, make_temp_column_name, stage
from riskframes.llm.words import LOWER_CASE, TokenizedTexts, fold_windows


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    band_size: int = 5,
    slack: float = 0.15,
    sketches_per_block: int = 512,
    shingles_per_block: int = 100_000,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` (its component's smallest id) and `kept`.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of
    shingles, or by a single shingle of all its words if it is too short. Two documents match if their
    Jaccard similarity is at least `threshold`. There are no false positives. With the defaults, a pair
    exactly at the threshold is missed about once in a million, because it shares none of the 51 bands or
    is underestimated by more than `slack`. Block sizes bound per-task memory and do not affect the result.

    Texts without words and rows with a null id never match and are kept. Rows that share an id are treated
    as one document, which can match on any of its texts. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    sketch_udf = make_chunked_text_udf(
        partial(_sketch_texts, width=shingle_words),
        "size long, fingerprint binary, registers binary",
    )
    sketches = stage(
        texts.select("id", sketch_udf("text").alias("sketch")).select("id", "sketch.*")
    )
    valid_sketches = sketches.filter(col("id").isNotNull() & (col("size") > 0))
    by_fingerprint = valid_sketches.groupBy("fingerprint", "size")
    representatives = stage(
        by_fingerprint.agg(
            F.min("id").alias("id"), first("registers").alias("registers")
        )
    )
    exact_matches = valid_sketches.join(
        representatives.select("fingerprint", col("id").alias("other")), "fingerprint"
    )

    # A set of n shingles has a Jaccard similarity of at most n / (n + 1) with any other set.
    comparable = representatives.filter(
        col("size") / (col("size") + 1) >= threshold
    ).drop("fingerprint")
    make_approx_predicate = partial(_make_sketch_predicate, least=threshold - slack)
    candidate_edges = build_similarity_edges(
        _build_lsh_buckets(comparable, band_size),
        comparable,
        make_approx_predicate,
        sketches_per_block,
    )

    clusters = connected_components(candidate_edges).select(
        "component", explode(array("id", "component"))
    )
    cluster_members = clusters.toDF("group", "id").distinct().join(comparable, "id")
    candidates = stage(
        cluster_members.select("group", "id", col("size").alias("weight"))
    )
    candidate_texts = stage(
        texts.join(candidates.hint("shuffle_hash"), "id", "left_semi").distinct()
    )
    make_exact_predicate = partial(
        _make_text_predicate, width=shingle_words, least=Fraction(str(threshold))
    )
    verified_edges = build_similarity_edges(
        candidates, candidate_texts, make_exact_predicate, shingles_per_block
    )

    components = connected_components(
        exact_matches.filter(col("id") != col("other"))
        .select("id", "other")
        .union(verified_edges)
    )
    component_id = coalesce("component", "id")
    return sketches.join(components, "id", "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one document per group found by `near_duplicate_groups`, preserving all columns.

    If several rows share a kept id, keep the one whose text sorts first in code point order. Rows with a
    null id are always kept.
    """
    groups = near_duplicate_groups(docs, **options)
    id_stats = groups.groupBy("doc_id").agg(
        every("kept").alias("kept"), count("*").alias("n")
    )
    duplicate_ids = stage(id_stats.filter(~col("kept") | (col("n") > 1)))
    temp_col = make_temp_column_name()

    def filter_docs_by_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            ids.select(col("doc_id").alias(temp_col)),
            col("doc_id") == col(temp_col),
            how,
        )

    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    ranked_duplicates = filter_docs_by_id(
        stage(duplicate_ids.filter("kept")), "left_semi"
    ).withColumn(temp_col, row_number)
    return filter_docs_by_id(duplicate_ids, "left_anti").union(
        ranked_duplicates.filter(col(temp_col) == 1).drop(temp_col)
    )


def _build_lsh_buckets(sketches: DataFrame, band_size: int) -> DataFrame:
    """Return the members of each LSH bucket that has more than one document.

    Buckets with identical members, which are common for highly similar pairs, are deduplicated.
    """
    bands_udf = make_chunked_text_udf(
        partial(_compute_bands, band_size=band_size), "array<long>"
    )
    doc_bands = sketches.select("id", bands_udf("registers").alias("bands")).select(
        "id", explode("bands").alias("band")
    )
    buckets = doc_bands.groupBy("band").agg(
        bit_xor(xxhash64("id")).alias("group"), count("*").alias("size")
    )
    members = doc_bands.join(stage(buckets.filter(col("size") > 1)), "band")
    return stage(members.select("group", "id").distinct()).withColumn("weight", lit(1))


def _build_shingles(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's starting word index, length in words and text index."""
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    text_indices = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    return (
        concat_ranges(words.firsts[:-1], shingle_counts),
        np.minimum(words.counts, width)[text_indices],
        text_indices,
    )


def _sketch_texts(texts: pa.Array, width: int) -> pa.Array:
    words = TokenizedTexts(texts, LOWER_CASE)
    starts, lengths, text_indices = _build_shingles(words, width)
    hashes = np.empty(len(starts), np.uint64)
    is_short = lengths < width
    hashes[~is_short] = fold_windows(words.hashes(), width)[starts[~is_short]]
    hashes[is_short] = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, words.phrases(starts[is_short], lengths[is_short])
        ),
        np.uint64,
    )
    offsets = lengths_to_offsets(
        np.bincount(text_indices, minlength=len(texts))
    ).tolist()
    shingle_sets = [
        _unique_sorted(hashes[start:end]) for start, end in pairwise(offsets)
    ]
    columns = {
        "size": pa.array(map(len, shingle_sets), pa.int64()),
        "fingerprint": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "registers": pa.array(
            map(bytes, hyperminhash.build_sketches(hashes, text_indices, len(texts))),
            pa.binary(),
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _unique_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _decode_registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), "<u2"
    ).reshape(-1, hyperminhash.NUM_BUCKETS)


def _compute_bands(registers: pa.Array, band_size: int) -> pa.Array:
    keys = hyperminhash.compute_band_keys(_decode_registers(registers), band_size)
    return pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
    )


def _make_sketch_predicate(tile: pa.RecordBatch, least: float) -> SimilarityPredicate:
    registers = _decode_registers(tile["registers"])
    probs = hyperminhash.leading_zero_probabilities(tile["size"].to_numpy())

    def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        return (
            hyperminhash.estimate_jaccard(
                registers[index], registers[candidates], probs[index], probs[candidates]
            )
            >= least
        )

    return is_similar


def _make_text_predicate(
    tile: pa.RecordBatch, width: int, least: Fraction
) -> SimilarityPredicate:
    words = TokenizedTexts(tile["text"], LOWER_CASE)
    starts, lengths, text_indices = _build_shingles(words, width)
    shingle_ids = (
        pa.array(words.phrases(starts, lengths), pa.large_binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    vocab_size = shingle_ids.max(initial=0) + 1
    text_indices, shingle_ids = np.divmod(
        _unique_sorted(text_indices * vocab_size + shingle_ids), vocab_size
    )
    set_sizes = np.bincount(text_indices, minlength=len(tile))
    # Only shingles that occur in at least two texts can contribute to an intersection.
    is_shared = np.bincount(shingle_ids, minlength=vocab_size)[shingle_ids] > 1
    shingle_ids, counts = shingle_ids[is_shared], np.bincount(
        text_indices[is_shared], minlength=len(tile)
    )
    offsets = lengths_to_offsets(counts)

    def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        has_shingle = np.zeros(vocab_size, np.int64)
        has_shingle[shingle_ids[offsets[index] : offsets[index + 1]]] = 1
        overlap = sum_segments(
            has_shingle[
                shingle_ids[concat_ranges(offsets[candidates], counts[candidates])]
            ],
            lengths_to_offsets(counts[candidates]),
        )
        return (
            overlap * least.denominator
            >= (set_sizes[index] + set_sizes[candidates] - overlap) * least.numerator
        )

    return is_similar
