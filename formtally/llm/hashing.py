"""Word and k-mer hashing, and content-defined position selection (minimizers)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return pc.list_flatten(word_lists).dictionary_encode(), np.append(
        0, np.cumsum(lengths)
    )


def index_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, split on ASCII whitespace and dictionary-encode the words.

    Returns the 64-bit hashes of the distinct words, an index into those hashes for every word of
    every text, and each text's offsets into the words.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
    return hashes, words.indices.to_numpy(), offsets


def hash_kmers(word_hashes: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    """Hash the ``k`` consecutive word hashes beginning at each position in ``starts``."""
    kmer_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(k):
        kmer_hashes *= _GOLDEN_RATIO
        kmer_hashes += word_hashes[offset:].take(starts)
    return mix64(kmer_hashes)


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes.

    Only the high 32 bits are compared, and ties go to the leftmost hash. Identical windows always
    select the same relative position. The returned positions are non-decreasing.
    """
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _LOW_32_BITS_MASK).astype(np.int32)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
