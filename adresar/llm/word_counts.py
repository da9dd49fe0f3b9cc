"""Vectorized lowercase word counts for a batch of texts, avoiding a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordCounts(NamedTuple):
    """Per-text word counts in compressed sparse row (CSR) layout.

    `spellings` is the batch vocabulary. For each distinct word in a text, `places` holds its
    vocabulary index and `counts` its frequency. Text i's entries are at `bounds[i]:bounds[i + 1]`.
    """

    spellings: pa.Array
    places: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def _is_word_char(code_points: np.ndarray) -> np.ndarray:
    r"""Return a boolean mask of the code points that match `\w`."""
    lookup_table = np.bincount(code_points) > 0
    characters = map(chr, np.flatnonzero(lookup_table).tolist())
    lookup_table[lookup_table] = [char.isalnum() or char == "_" for char in characters]
    return lookup_table[code_points]


_ASCII_WORD_CHAR_TABLE = _is_word_char(np.arange(128)).tobytes() + bytes(128)


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    r"""Return all `\w+` matches in the lowercased texts, in order, and the match count per text."""
    encoded = [text.lower().encode() for text in texts.to_pylist()]
    joined = b" ".join([b"", *encoded, b""])
    utf8_bytes = np.frombuffer(joined, np.uint8)
    word_mask = np.frombuffer(bytearray(joined).translate(_ASCII_WORD_CHAR_TABLE), bool)
    non_ascii_mask = utf8_bytes >= 0x80
    code_points = np.frombuffer(
        utf8_bytes[non_ascii_mask].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_mask[non_ascii_mask] = _is_word_char(code_points).repeat(
        2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    starts, stops = np.flatnonzero(word_mask[1:] != word_mask[:-1]).reshape(-1, 2).T
    word_offsets = np.cumulative_sum(
        stops - starts, dtype=np.int32, include_initial=True
    )
    words = pa.StringArray.from_buffers(
        len(starts), *map(pa.py_buffer, (word_offsets, utf8_bytes[word_mask]))
    )
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    # Unlike Arrow's default pool, the system pool lets NumPy reuse freed memory.
    encoded_words = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())
    return encoded_words, np.diff(starts.searchsorted(text_offsets))


def count_words(texts: pa.Array) -> WordCounts:
    """Count the occurrences of each word in each text."""
    words, lengths = _split_words(texts)
    key_prefixes = np.arange(len(texts) + 1) << 32
    keys = key_prefixes[:-1].repeat(lengths) | words.indices.to_numpy()
    keys, counts = np.unique(keys, return_counts=True)
    return WordCounts(
        words.dictionary, keys.astype(np.int32), counts, keys.searchsorted(key_prefixes)
    )
