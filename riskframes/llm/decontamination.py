"""Detect benchmark contamination in training text using a broadcast hash index of the benchmark's word n-grams."""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from riskframes.llm.arrays import build_coverage_mask, lengths_to_offsets, concat_ranges
from riskframes.llm.frames import (
    make_chunked_text_udf,
    get_columns,
    make_temp_column_name,
    stage,
    replace_text,
)
from riskframes.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts, fold_windows

# Approximate amount of benchmark text indexed per pass. The index is about ten times as large.
BYTES_PER_PASS = 8 << 20

_FILTER_BITS = 24
_CONTAMINATION_SCHEMA = "struct<n_words long, n_hit long, hit_spans array<array<int>>, item_ids array<{}>, clean_text string>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` (half-open ranges of word indices) and sorted `item_ids`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each `benchmark`
    item (`item_id`, `text`) is split into overlapping n-grams of `width` words; a shorter item forms a
    single n-gram. A document word counts as a hit if it is part of a matching n-gram.

    The benchmark's size is computed before broadcasting, and the corpus is scanned once per
    `bytes_per_pass` of benchmark text. Null texts in either input have no words. Duplicate items count
    once, and items with a null id produce hits but are omitted from `item_ids`. Duplicate documents get
    identical annotations, existing columns with the output names are overwritten, and an empty
    benchmark produces no hits.
    """
    scanned, result = _scan(docs, benchmark, width, bytes_per_pass, cut=False)
    col_names = ("n_words", "n_hit", "hit_spans", "item_ids")
    return scanned.withColumns(
        {col_name: result[col_name] for col_name in col_names}
    ).drop(result)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Drop documents with any hit, as defined by `mark_contamination`. Null and empty texts are kept."""
    scanned, result = _scan(docs, benchmark, width, bytes_per_pass, cut=False)
    return scanned.filter(result["n_hit"] == 0).drop(result)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Remove the words flagged by `mark_contamination`, keeping all documents. Null texts stay null."""
    scanned, result = _scan(docs, benchmark, width, bytes_per_pass, cut=True)
    return replace_text(scanned, result["clean_text"]).drop(result)


def _scan(
    docs: DataFrame, benchmark: DataFrame, width: int, bytes_per_pass: int, cut: bool
) -> tuple[DataFrame, Column]:
    items = (
        benchmark.select("item_id", "text").filter(col("text").isNotNull()).distinct()
    )
    num_passes = max(
        1,
        ceil((items.agg(F.sum(octet_length("text"))).first()[0] or 0) / bytes_per_pass),
    )
    result_type = _CONTAMINATION_SCHEMA.format(
        items.schema["item_id"].dataType.simpleString()
    )
    temp_name = make_temp_column_name()
    scanned = docs.withColumn(temp_name, lit(None).cast(result_type))
    for pass_id in range(num_passes):
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_id
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(shard, width)
        )
        scan_udf = make_chunked_text_udf(
            partial(
                _detect_contamination,
                index=index,
                cut=cut and pass_id == num_passes - 1,
            ),
            result_type,
        )
        result = scan_udf(
            "text", col(temp_name)["hit_spans"], col(temp_name)["item_ids"]
        )
        scanned = (stage(scanned) if pass_id else scanned).select(
            *get_columns(docs), result.alias(temp_name)
        )
    return scanned, col(temp_name)


def _build_ngram_index(items: pa.Table, width: int) -> dict:
    """Index the distinct n-grams of each length, sorted by hash, with the ids of the items containing them."""
    words = TokenizedTexts(items["text"].combine_chunks(), LOWER_ALPHANUMERIC)
    word_hashes = words.hashes()
    text_indices = words.owners()
    lengths = np.minimum(words.counts, width)
    bit_filter = np.zeros(1 << _FILTER_BITS, bool)
    tables = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        starts = words.window_starts(length)
        starts = starts[lengths[text_indices[starts]] == length]
        hashes = fold_windows(word_hashes, length)[starts]
        bit_filter[_hash_to_filter_slots(hashes)] = True
        item_ids = items["item_id"].take(text_indices[starts])
        ngrams = pa.table(
            {"hash": hashes, "phrase": words.phrases(starts, length), "item": item_ids}
        )
        distinct_ngrams = (
            ngrams.group_by(["hash", "phrase"])
            .aggregate([("item", "distinct")])
            .sort_by("hash")
        )
        tables[length] = distinct_ngrams.combine_chunks().to_batches()[0]
    return {
        "filter": np.packbits(bit_filter, bitorder="little"),
        "windows": tables,
        "id_type": items["item_id"].type,
    }


def _hash_to_filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int32)


def _find_ngram_matches(
    words: TokenizedTexts, hashes: np.ndarray, length: int, index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and index rows of matching n-grams of the given length.

    Candidates are checked against the bit filter, looked up by hash, then verified by exact comparison.
    """
    ngrams = index["windows"][length]
    slots = _hash_to_filter_slots(hashes)
    starts = np.flatnonzero(index["filter"][slots >> 3] >> (slots & 7) & 1)
    starts = starts[
        starts + length <= words.firsts[np.searchsorted(words.firsts, starts, "right")]
    ]
    lower, upper = (
        np.searchsorted(ngrams["hash"].to_numpy(), hashes[starts], side)
        for side in ("left", "right")
    )
    starts, rows = np.repeat(starts, upper - lower), concat_ranges(lower, upper - lower)
    phrases = np.array(words.phrases(starts, length), object)
    is_match = phrases == ngrams["phrase"].take(rows).to_numpy(zero_copy_only=False)
    return starts[is_match], rows[is_match]


def _detect_contamination(
    texts: pa.Array,
    known_spans: pa.Array,
    known_items: pa.Array,
    index: Broadcast,
    cut: bool,
) -> pa.Array:
    words = TokenizedTexts(texts, LOWER_ALPHANUMERIC)
    word_hashes = words.hashes()
    text_indices = words.owners()
    text_offsets = np.repeat(
        words.firsts[:-1], known_spans.value_lengths().fill_null(0)
    )
    hit_mask = build_coverage_mask(
        len(words),
        *(known_spans.flatten().flatten().to_numpy().reshape(-1, 2).T + text_offsets)
    )
    matched_ids = [set(ids or ()) for ids in known_items.to_pylist()]
    for length, ngrams in index.value["windows"].items():
        starts, rows = _find_ngram_matches(
            words, fold_windows(word_hashes, length), length, index.value
        )
        hit_mask |= build_coverage_mask(len(words), starts, starts + length)
        item_ids_by_row = {
            row: ngrams["item_distinct"][row].as_py()
            for row in np.unique(rows).tolist()
        }
        for text_index, row in set(zip(text_indices[starts].tolist(), rows.tolist())):
            matched_ids[text_index].update(item_ids_by_row[row])

    continues_span = (
        hit_mask & np.roll(hit_mask, 1) & (np.diff(text_indices, prepend=-1) == 0)
    )
    span_starts = np.flatnonzero(hit_mask & ~continues_span)
    span_ends = np.flatnonzero(hit_mask & ~np.roll(continues_span, -1))
    spans = (
        np.column_stack((span_starts, span_ends + 1))
        - words.firsts[text_indices[span_starts], None]
    )
    span_offsets = lengths_to_offsets(
        np.bincount(text_indices[span_starts], minlength=len(texts))
    )
    columns = {
        "n_words": words.counts,
        "n_hit": np.bincount(text_indices[hit_mask], minlength=len(texts)),
        "hit_spans": pa.ListArray.from_arrays(
            span_offsets, pa.array(spans.tolist(), pa.list_(pa.int32()))
        ),
        "item_ids": pa.array(
            [sorted(ids) for ids in matched_ids], pa.list_(index.value["id_type"])
        ),
        "clean_text": (
            words.without(hit_mask) if cut else pa.nulls(len(texts), pa.string())
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))
