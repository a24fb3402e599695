"""Split a batch of texts into dictionary-encoded words and word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from wardflow.llm.arrays import as_binaries, sizes_to_offsets, concat_ranges, mix64

WHITE_SPACE = b" \t\n\v\f\r"


class TokenizedTexts(NamedTuple):
    """Word ``i`` is ``vocabulary[codes[i]]`` and spans bytes ``starts[i]:ends[i]``; ``bounds`` groups words by text."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(
    data: np.ndarray, text_bounds: np.ndarray, separators: bytes = WHITE_SPACE
) -> TokenizedTexts:
    """Split the output of ``as_bytes`` into words on ``separators``, which must include the newline byte."""
    word_byte_table = bytes(byte not in separators for byte in range(256))
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(data.tobytes().translate(word_byte_table), bool),
            prepend=False,
        )
    )
    words_and_gaps = as_binaries(data, np.append(boundaries, len(data)))
    encoded = words_and_gaps.take(np.arange(0, len(boundaries), 2)).dictionary_encode()
    starts, ends = boundaries[::2], boundaries[1::2]
    return TokenizedTexts(
        np.searchsorted(starts, text_bounds),
        starts,
        ends,
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def build_ngrams(
    words: TokenizedTexts, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's n-grams of ``width`` words as one column of codes per position, plus per-text offsets.

    A text with at least one word but fewer than ``width`` yields one n-gram, padded with the code ``len(vocabulary)``.
    """
    word_counts = np.diff(words.bounds)
    ngram_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], ngram_counts)
    text_ends = np.repeat(words.bounds[1:], ngram_counts)
    codes = np.append(words.codes, len(words.vocabulary))
    return [
        codes[np.where(starts + offset < text_ends, starts + offset, -1)]
        for offset in range(width)
    ], sizes_to_offsets(ngram_counts)


def hash_ngrams(words: TokenizedTexts, ngram_columns: list[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each n-gram from :func:`build_ngrams`. Unlike codes, hashes are stable across batches."""
    padded_vocabulary = [*words.vocabulary.to_numpy(zero_copy_only=False), b""]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, padded_vocabulary),
        np.uint64,
        len(padded_vocabulary),
    )
    hashes = np.zeros(len(ngram_columns[0]), np.uint64)
    for codes in ngram_columns:
        hashes = mix64(hashes + word_hashes[codes])
    return hashes
