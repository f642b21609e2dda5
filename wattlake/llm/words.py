"""Vectorized tokenization of text batches into words and shingles, represented as 64-bit hashes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattlake.llm.arrays import GOLDEN, RaggedArray, sizes_to_offsets, mixed, ranges
from wattlake.session import register_module_by_value

register_module_by_value(__name__)

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# Tokenization rules: split on ASCII whitespace, or keep runs of ASCII letters, digits and non-ASCII bytes.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text with a trailing space. Nulls are treated as empty strings."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    bounds = sizes_to_offsets(pc.binary_length(terminated))
    return RaggedArray(
        np.frombuffer(terminated.buffers()[2] or b"", np.uint8, bounds[-1]), bounds
    )


class Words(NamedTuple):
    """A tokenized batch: word hashes grouped by text, and word positions in the concatenated bytes."""

    hashes: RaggedArray
    starts: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray

    def prefix_hashes(self, length: int) -> RaggedArray:
        """Hash the first ``length`` bytes (at most eight) of each word longer than ``length``."""
        long_words = np.flatnonzero(self.lengths > length)
        return RaggedArray(
            mixed(self.heads[long_words] & LOW_BYTE_MASKS[length]),
            np.searchsorted(long_words, self.hashes.bounds),
        )


def split_words(texts: RaggedArray, translation_table: bytes) -> Words:
    """Tokenize the output of :func:`text_bytes` using one of the translation tables."""
    normalized = texts.values.tobytes().translate(translation_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != SPACE, prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))

    heads = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mixed(heads) + lengths.view(np.uint64) * GOLDEN
    long_words = np.flatnonzero(lengths > 8)
    n_tails = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tails)
    offsets = 8 * ranges(1, n_tails)
    tails = (
        uint64_view[starts[word_indices] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    hashes[long_words] += RaggedArray(
        mixed(mixed(tails) + offsets.view(np.uint64) * GOLDEN),
        sizes_to_offsets(n_tails),
    ).reduced(np.add)
    return Words(
        RaggedArray(mixed(hashes), np.searchsorted(starts, texts.bounds)),
        starts,
        lengths,
        heads,
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN
        combined += hashes[offset : offset + n_windows]
    return mixed(combined)


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Hash the given variable-width spans with the same hash function as :func:`rolling_hashes`."""
    combined = hashes[starts]
    for offset in range(1, widths.max(initial=0)):
        active = np.flatnonzero(widths > offset)
        combined[active] = combined[active] * GOLDEN + hashes[starts[active] + offset]
    return mixed(combined)


def window_starts(words: RaggedArray, width: int) -> RaggedArray:
    """Return the start indices of each text's ``width``-word windows. A shorter, non-empty text has one window."""
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return RaggedArray(ranges(words.bounds[:-1], counts), sizes_to_offsets(counts))


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's shingles, as defined by :func:`window_starts`, in text order."""
    hashes = rolling_hashes(
        np.concatenate([words.values, np.zeros(width - 1, np.uint64)]), width
    )
    short_texts = np.flatnonzero((words.sizes > 0) & (words.sizes < width))
    hashes[words.bounds[short_texts]] = span_hashes(
        words.values, words.bounds[short_texts], words.sizes[short_texts]
    )
    starts = window_starts(words, width)
    return RaggedArray(hashes[starts.values], starts.bounds)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes after lowercasing and splitting on whitespace."""
    return shingle_hashes(
        split_words(text_bytes(texts), WHITESPACE_TRANSLATION).hashes, width
    ).distinct()
