"""Tokenisation and feature extraction for the toxicity tagger.

A token is a run of letters and digits. Its features are its lowercase form and several prefixes of that form,
so a stem learnt from some words generalises to others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.arrays import as_bytes
from wardflow.llm.words import TokenizedTexts, split_words

PREFIX_LENGTHS = (4, 5, 6, 7)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Non-ASCII punctuation to trim from both ends of a token.
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚¡¿…–—\N{NO-BREAK SPACE}"


class Tokens(NamedTuple):
    """A tokenised batch of texts. ``features`` has one vocabulary-sized block per feature type, most general first."""

    data: np.ndarray
    text_bounds: np.ndarray
    words: TokenizedTexts
    features: pa.Array

    def by_spelling(self, values: pa.Array) -> np.ndarray:
        """Reshape values aligned with ``features`` to one row per feature type and one column per vocabulary entry."""
        return values.to_numpy(zero_copy_only=False).reshape(
            len(PREFIX_LENGTHS) + 1, len(self.words.vocabulary)
        )

    def offsets(self, byte_offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert ``byte_offsets`` to character offsets within the texts given by ``text_indices``."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_bounds[text_indices]
        return (
            byte_offsets
            - text_starts
            - np.searchsorted(continuation_offsets, byte_offsets)
            + np.searchsorted(continuation_offsets, text_starts)
        )


def tokenise(texts: pa.Array) -> Tokens:
    """Tokenise valid UTF-8 texts. Whole-word features are marked with a trailing space."""
    data, text_bounds = as_bytes(texts)
    words = split_words(data, text_bounds, _SEPARATORS)
    string_type = pa.large_string()
    normalized_words = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.view(string_type)), _UNICODE_PUNCTUATION
    )
    whole_words = pc.binary_join_element_wise(
        normalized_words, pa.scalar(" ", string_type), pa.scalar("", string_type)
    )
    prefixes = [
        pc.utf8_slice_codeunits(whole_words, 0, length) for length in PREFIX_LENGTHS
    ]
    return Tokens(data, text_bounds, words, pa.concat_arrays([*prefixes, whole_words]))
