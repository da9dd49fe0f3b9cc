"""Split text into pre-tokens at exactly the same boundaries as tiktoken.

tiktoken does not expose its boundaries, so they are computed with the `regex` library. That
library may have newer Unicode tables, in which case it recognizes recently assigned letters that
tiktoken does not. Such characters are masked with an unassigned code point during matching.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from functools import cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken

Splitter = Callable[[str], list[str]]

# The last code point is a noncharacter, which no version of Unicode will assign.
_UNASSIGNED_CHAR = chr(sys.maxunicode)
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@cache
def _build_unsupported_chars_pattern() -> re.Pattern:
    """Build a pattern matching characters that are assigned in `regex` but not in tiktoken."""
    all_chars = (
        np.arange(sys.maxunicode, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    candidates = regex.sub(r"[\p{Cn}\p{Co}]+", "", all_chars) + _UNASSIGNED_CHAR
    # The encoder skips text that the pattern does not match and emits one token per matched byte.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoder = tiktoken.Encoding(
        "new", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.fromiter(
        map(ord, bytes(encoder.encode_ordinary(candidates)).decode()), int
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    # A single wide range rejects most characters before the many narrow ranges are checked.
    return re.compile(f"[{chr(code_points[0])}-{_UNASSIGNED_CHAR}](?<=[{ranges}])")


def _split_pre_tokens(
    text: str, pattern: regex.Pattern, recent: re.Pattern
) -> list[str]:
    masked, n_masked = recent.subn(_UNASSIGNED_CHAR, text)
    pre_tokens = pattern.findall(masked, concurrent=False)
    if not n_masked:
        return pre_tokens
    return [
        text[start:stop]
        for start, stop in pairwise(accumulate(map(len, pre_tokens), initial=0))
    ]


def make_splitter(pattern: str) -> Splitter:
    """Return a pre-tokenizer for `pattern`, whose matches must cover every input character."""
    return partial(
        _split_pre_tokens,
        pattern=regex.compile(pattern),
        recent=_build_unsupported_chars_pattern(),
    )


def split_before_spaces(texts: pa.LargeStringArray) -> pa.LargeListArray:
    """Split each text before every space that is guaranteed to be followed by non-whitespace."""
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[: text_offsets[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] |= ~(
        _MAY_START_SPACE[data[1:][spaces]] | is_boundary[1:][spaces]
    )
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), words
    )
