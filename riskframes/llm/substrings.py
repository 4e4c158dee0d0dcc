"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word n-grams, so equal windows have equal
minimisers. Consecutive windows with the same minimiser form a super-k-mer, which is compressed and
shuffled to that minimiser's partition. There, windows are counted exactly by sorting.

A minimiser shared by many texts would cause skew, so its super-k-mers are salted across partitions.
Each partition then emits one representative (`witness`) per distinct window for a second, exact count.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, count, struct, substring

from riskframes.llm.arrays import iter_chunk_slices, build_coverage_mask
from riskframes.llm.frames import (
    join_annotations,
    document_key_columns,
    make_chunked_text_udf,
    get_columns,
    make_temp_column_name,
    stage,
    limit_arrow_batch_size,
)
from riskframes.llm.words import TokenizedTexts, fold_windows

# Salt a minimiser with at least this many super-k-mers in one chunk, to bound each partition's share of the corpus.
HOT_MINIMISER_THRESHOLD = 8

_CODEBOOK_BYTES = 112_000
_CODEBOOK_SAMPLES = 8_000
_SAMPLE_CHARS = 400
_ZSTD_FORMAT = zstandard.FORMAT_ZSTD1_MAGICLESS
_DOC_KEY = ["doc_id", "text_hash"]
_SPAN_SCHEMA = "doc_id long, text_hash long, start int, length int"
_SUPER_KMER_SCHEMA = (
    f"{_SPAN_SCHEMA}, minimiser long, salt int, split boolean, packed binary"
)
_REPEAT_SCHEMA = f"{_SPAN_SCHEMA}, witness binary"


def find_repeated_spans(
    docs: DataFrame,
    width: int = 35,
    minimiser_words: int = 4,
    strings_per_sort: int = 8_000,
) -> DataFrame:
    """Return the spans (`doc_id`, `text_hash`, `start`, `length`, in words) whose windows all occur more than once.

    Spans may overlap. `minimiser_words` and `strings_per_sort` control partitioning and
    per-task memory use; they do not affect the result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    codebook = _train_compression_dict(docs)
    generate_super_kmers = partial(
        _generate_super_kmer_batches,
        width=width,
        minimiser_words=min(minimiser_words, width),
        codebook=codebook,
    )
    find_repeats = partial(
        _find_partition_repeats,
        width=width,
        strings_per_sort=strings_per_sort,
        codebook=codebook,
    )
    partition_results = stage(
        docs.select(
            *(value.alias(name) for name, value in document_key_columns().items()),
            "text",
        )
        # Salts depend on which texts share a chunk, so row order must be deterministic across task retries.
        .sortWithinPartitions(*_DOC_KEY)
        .mapInArrow(generate_super_kmers, _SUPER_KMER_SCHEMA)
        .repartition("minimiser", "salt")
        .sortWithinPartitions("minimiser")
        .mapInArrow(find_repeats, _REPEAT_SCHEMA)
    )
    cross_partition_repeats = (
        partition_results.filter(col("witness").isNotNull())
        .withColumn("sightings", count("*").over(Window.partitionBy("witness")))
        .filter(col("sightings") > 1)
        .drop("sightings")
    )
    return (
        partition_results.filter(col("witness").isNull())
        .union(cross_partition_repeats)
        .drop("witness")
    )


def remove_repeats(docs: DataFrame, width: int = 35, **layout: int) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text`, the text without the words covered by a repeated window.

    Text is split on ASCII whitespace, and a window is `width` consecutive words. Every occurrence is
    removed, including repeats within a document and across duplicate rows. The remaining text keeps its
    formatting. A null text has no words and an empty `kept_text`. Ids may be null or duplicated,
    existing columns with the output names are overwritten, and empty input gives empty output.
    """
    spans = find_repeated_spans(docs, width, **layout)
    spans_by_doc = stage(
        spans.groupBy(*_DOC_KEY).agg(
            collect_set(struct("start", "length")).alias("spans")
        )
    )
    joined, annotations = join_annotations(docs, spans_by_doc, document_key_columns())
    remove_spans_udf = make_chunked_text_udf(
        _remove_spans, "n_words long, n_removed long, kept_text string"
    )
    result_col = make_temp_column_name()
    cleaned = joined.select(
        *get_columns(docs),
        remove_spans_udf("text", annotations["spans"]).alias(result_col),
    )
    new_columns = {
        name: col(result_col)[name] for name in ("n_words", "n_removed", "kept_text")
    }
    return cleaned.withColumns(new_columns).drop(result_col)


def _train_compression_dict(docs: DataFrame) -> bytes:
    """Train a zstd dictionary for short strings. Compression is lossless regardless of the sample used."""
    samples = docs.select(substring("text", 1, _SAMPLE_CHARS).cast("binary")).take(
        _CODEBOOK_SAMPLES
    )
    samples = [bytes(sample) for (sample,) in samples if sample]
    try:
        return zstandard.train_dictionary(
            _CODEBOOK_BYTES, samples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on; fall back to compressing without a dictionary.
        return b""


def _generate_super_kmer_batches(
    batches: Iterator, width: int, minimiser_words: int, codebook: bytes
) -> Iterator[pa.RecordBatch]:
    params = zstandard.ZstdCompressionParameters(
        format=_ZSTD_FORMAT, compression_level=3, write_dict_id=False
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(codebook), compression_params=params
    )
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            yield _build_super_kmers(
                batch[chunk_slice], width, minimiser_words, compressor
            )


def _build_super_kmers(
    docs: pa.RecordBatch, width: int, minimiser_words: int, compressor
) -> pa.RecordBatch:
    words = TokenizedTexts(docs["text"])
    windows = words.window_starts(width)
    doc_idx = words.owners()[windows]
    ngram_hashes = fold_windows(words.hashes(), minimiser_words)
    minimisers = fold_windows(ngram_hashes, width - minimiser_words + 1, np.minimum)[
        windows
    ].view(np.int64)

    # Periodic text can keep the same minimiser indefinitely, so cap each super-k-mer at `width` windows.
    window_idx = np.arange(len(windows))
    is_run_start = (np.diff(doc_idx, prepend=-1) != 0) | (
        np.diff(minimisers, prepend=0) != 0
    )
    first_windows = np.flatnonzero(
        (window_idx - np.maximum.accumulate(window_idx * is_run_start)) % width == 0
    )
    starts, doc_idx, minimisers = (
        windows[first_windows],
        doc_idx[first_windows],
        minimisers[first_windows],
    )
    lengths = np.diff(first_windows, append=len(windows)) + width - 1
    super_kmers = words.phrases(starts, lengths)
    salts, is_hot = _salt_hot_minimisers(minimisers, super_kmers)
    columns = {
        "start": (starts - words.firsts[doc_idx]).astype(np.int32),
        "length": lengths.astype(np.int32),
        "minimiser": minimisers,
        "salt": salts,
        "split": is_hot,
        "packed": pa.array(
            [text and compressor.compress(text) for text in super_kmers], pa.binary()
        ),
    }
    return pa.record_batch(
        {name: docs[name].take(doc_idx) for name in _DOC_KEY} | columns
    )


def _salt_hot_minimisers(
    minimisers: np.ndarray, super_kmers: list[bytes | None]
) -> tuple[np.ndarray, np.ndarray]:
    """Salt the super-k-mers of hot minimisers, and null out copies after the second in place, as two prove a repeat.

    A hot minimiser's first super-k-mer stays unsalted, to tell the original partition that the key was split.
    """
    _, first_idx, inverse, counts = np.unique(
        minimisers, return_index=True, return_inverse=True, return_counts=True
    )
    is_hot = counts[inverse] >= HOT_MINIMISER_THRESHOLD
    seen_counts = {}
    for index in np.flatnonzero(is_hot).tolist():
        seen_counts[super_kmers[index]] = n_seen = (
            seen_counts.get(super_kmers[index], 0) + 1
        )
        if n_seen > 2:
            super_kmers[index] = None
    salts = np.where(is_hot, minimisers.sum() & 0x7FFFFFFF | 1, 0).astype(np.int32)
    salts[first_idx] = 0
    return salts, is_hot


def _find_partition_repeats(
    batches: Iterator, width: int, strings_per_sort: int, codebook: bytes
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(codebook), format=_ZSTD_FORMAT
    )
    for super_kmers in _chunk_by_minimiser(batches, strings_per_sort):
        is_known_repeat = super_kmers["packed"].is_null()
        known_repeats = super_kmers.filter(is_known_repeat).select(
            [*_DOC_KEY, "start", "length", "packed"]
        )
        yield known_repeats.rename_columns({"packed": "witness"})
        yield _find_repeats(
            super_kmers.filter(pc.invert(is_known_repeat)), width, decompressor
        )


def _chunk_by_minimiser(batches: Iterator, size: int) -> Iterator[pa.RecordBatch]:
    """Yield chunks of at most `size` sorted rows, cut at minimiser boundaries. Larger groups are flagged `split`."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > size:
            minimisers = buffer["minimiser"].to_numpy()
            end = np.searchsorted(minimisers, minimisers[size])
            if end == 0:
                end = size
                column_idx = buffer.schema.get_field_index("split")
                is_split = pc.or_(buffer["split"], minimisers == minimisers[0])
                buffer = buffer.set_column(
                    column_idx, buffer.field(column_idx), is_split
                )
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer is not None:
        yield buffer


def _find_repeats(
    super_kmers: pa.RecordBatch, width: int, decompressor
) -> pa.RecordBatch:
    """Return the spans of repeated windows in a chunk, plus one `witness` per distinct window of a split minimiser."""
    words = TokenizedTexts(
        [
            decompressor.decompress(compressed)
            for compressed in super_kmers["packed"].to_numpy(zero_copy_only=False)
        ]
    )
    windows = words.window_starts(width)
    row_idx = words.owners()[windows]
    is_repeated, is_first = _flag_duplicate_windows(words, windows, width)

    continues_run = (
        is_repeated & np.roll(is_repeated, 1) & (np.diff(row_idx, prepend=-1) == 0)
    )
    run_starts = np.flatnonzero(is_repeated & ~continues_run)
    run_ends = np.flatnonzero(is_repeated & ~np.roll(continues_run, -1))
    minimisers = super_kmers["minimiser"].to_numpy()
    is_split = np.isin(
        minimisers, minimisers[super_kmers["split"].to_numpy(zero_copy_only=False)]
    )
    witness_idx = np.flatnonzero(is_first & is_split[row_idx])

    first_windows = np.concatenate((run_starts, witness_idx))
    source_rows = row_idx[first_windows]
    columns = {
        "start": (
            super_kmers["start"].to_numpy()[source_rows]
            + windows[first_windows]
            - words.firsts[source_rows]
        ).astype(np.int32),
        "length": (
            np.concatenate((run_ends, witness_idx)) - first_windows + width
        ).astype(np.int32),
        "witness": pa.array(
            [None] * len(run_starts) + words.phrases(windows[witness_idx], width),
            pa.binary(),
        ),
    }
    return pa.record_batch(
        {name: super_kmers[name].take(source_rows) for name in _DOC_KEY} | columns
    )


def _flag_duplicate_windows(
    words: TokenizedTexts, windows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for repeated windows and for the first occurrence of each distinct window.

    Windows with a unique hash are ruled out first. The rest are compared by their words to guard against collisions.
    """
    codes, _ = words.encode()
    hashes = fold_windows(codes.astype(np.uint64), width)[windows]
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_repeated = counts[inverse] > 1
    is_first = ~is_repeated
    candidates = np.flatnonzero(is_repeated)
    if len(candidates):
        window_codes = np.lib.stride_tricks.sliding_window_view(codes, width)[
            windows[candidates]
        ]
        window_codes = window_codes.view(f"V{width * codes.itemsize}").ravel()
        _, first_idx, inverse, counts = np.unique(
            window_codes, return_index=True, return_inverse=True, return_counts=True
        )
        is_repeated[candidates] = counts[inverse] > 1
        is_first[candidates[first_idx]] = True
    return is_repeated, is_first


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    flat_spans = spans.flatten()
    starts = (
        np.repeat(words.firsts[:-1], spans.value_lengths().fill_null(0))
        + flat_spans.field("start").to_numpy()
    )
    is_removed = build_coverage_mask(
        len(words), starts, starts + flat_spans.field("length").to_numpy()
    )
    n_removed = np.bincount(words.owners()[is_removed], minlength=len(texts))
    columns = [words.counts, n_removed, words.without(is_removed)]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])
