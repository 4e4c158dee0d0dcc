"""Tokenize batches of texts into word offsets in a shared buffer, and hash sliding windows of words."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from riskframes.llm.arrays import chain_hashes, lengths_to_offsets, concat_ranges

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")


def make_translation_table(
    separators: bytes = WHITESPACE, lower: bool = False
) -> bytes:
    """Build a byte translation table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    upper = string.ascii_uppercase.encode() if lower else b""
    return bytes.maketrans(separators + upper, b" " * len(separators) + upper.lower())


CASE_SENSITIVE = make_translation_table()
LOWER_CASE = make_translation_table(lower=True)
LOWER_ALPHANUMERIC = make_translation_table(NOT_ALPHANUMERIC, lower=True)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch. Null texts have no words.

    `spaced` stores every word followed by one space, with word `i` starting at offset `bounds[i]`.
    Text `t` has `counts[t]` words, starting at word index `firsts[t]`.
    """

    def __init__(
        self, texts: pa.Array | list[bytes], translation_table: bytes = CASE_SENSITIVE
    ):
        if not isinstance(texts, list):
            texts = (
                texts.cast(pa.large_binary())
                .fill_null(b"")
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
        self.texts = texts
        data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._text_starts = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        self._word_starts = boundaries[::2]
        self.spaced = data[1:][in_word[1:] | in_word[:-1]].tobytes()
        self.bounds = lengths_to_offsets(boundaries[1::2] - self._word_starts + 1)
        self.firsts = np.searchsorted(self._word_starts, self._text_starts)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def encode(self) -> tuple[np.ndarray, list[bytes]]:
        """Dictionary-encode the words and return the codes and vocabulary. Entries keep their trailing space."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.spaced)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return (
            encoded.indices.to_numpy(),
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        codes, vocabulary = self.encode()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that fits within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> list[bytes]:
        """Return the spans of `lengths` words beginning at `starts`, with a space after each word."""
        ends = self.bounds[starts + lengths].tolist()
        return [
            self.spaced[begin:end]
            for begin, end in zip(self.bounds[starts].tolist(), ends)
        ]

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the original texts with the masked words and their trailing separators removed."""
        filtered = list(self.texts)
        for text_idx in np.unique(self.owners()[drop_mask]):
            word_slice = slice(self.firsts[text_idx], self.firsts[text_idx + 1])
            offsets = np.append(
                self._word_starts[word_slice] - self._text_starts[text_idx],
                len(filtered[text_idx]),
            )
            cuts = [
                0,
                *offsets[
                    np.flatnonzero(
                        np.diff(drop_mask[word_slice], prepend=False, append=False)
                    )
                ],
                len(filtered[text_idx]),
            ]
            filtered[text_idx] = b"".join(
                filtered[text_idx][begin:end]
                for begin, end in zip(cuts[::2], cuts[1::2])
            )
        return pa.array(filtered, pa.binary()).view(pa.string())


def fold_windows(
    values: np.ndarray, width: int, combine: Callable = chain_hashes
) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining pairs of growing, possibly overlapping, subwindows."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
