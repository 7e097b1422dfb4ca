"""Convert a batch of texts into a flat array of word hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the 64-bit word hashes and each text's word count."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    words = tokens.flatten().cast(pa.large_binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return hashes[encoded.indices.to_numpy()], np.bincount(
        text_indices, minlength=len(texts)
    )


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise; the result depends on argument order."""
    mixed = first * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) + second


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
