"""Detect short license notices in documents, using fuzzy matching to tolerate misspellings.

Text and notices are normalized to lowercase words separated by single spaces. A notice that allows
k edits is split into k + 1 seeds, so any match contains at least one seed exactly. A single
Aho-Corasick pass finds all seeds, and the `regex` library's bounded-error matching verifies the
few candidate positions around them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from adresar.llm.batches import map_values
from adresar.llm.corpus import text_or_empty, with_derived_columns


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Names of the three most common licenses. These require an exact match.
LICENSE_NAMES = (
    LicenseNotice("mit", "mit license"),
    LicenseNotice("apache", "apache license"),
    LicenseNotice("gpl", "general public license"),
)

# The license names above, plus the standard wording of common license notices.
LICENSE_NOTICES = (
    *LICENSE_NAMES,
    LicenseNotice("mit", "under the MIT License", 2),
    LicenseNotice("mit", "Permission is hereby granted, free of charge", 3),
    LicenseNotice("mit", "SPDX-License-Identifier: MIT", 1),
    LicenseNotice("apache", "under the Apache License", 2),
    LicenseNotice("apache", "Apache License, Version 2.0", 2),
    LicenseNotice("apache", "SPDX-License-Identifier: Apache", 1),
    LicenseNotice("gpl", "GNU General Public License", 2),
    LicenseNotice("gpl", "SPDX-License-Identifier: GPL"),
    LicenseNotice("lgpl", "Lesser General Public License", 2),
    LicenseNotice("agpl", "Affero General Public License", 2),
    LicenseNotice("mpl", "Mozilla Public License", 2),
    LicenseNotice("bsd", "Redistribution and use in source and binary forms", 3),
    LicenseNotice("bsd", "SPDX-License-Identifier: BSD"),
    LicenseNotice("cc-by", "Creative Commons Attribution", 2),
    LicenseNotice("cc-by", "licensed under CC BY", 1),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    LicenseNotice("cc-by-sa", "licensed under CC BY-SA", 1),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 3),
    LicenseNotice("cc-by-nc", "licensed under CC BY-NC", 1),
    LicenseNotice("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 3),
    LicenseNotice("cc-by-nd", "licensed under CC BY-ND", 1),
    LicenseNotice("public-domain", "CC0 1.0 Universal", 1),
    LicenseNotice("public-domain", "released into the public domain", 2),
    LicenseNotice("all-rights-reserved", "All rights reserved", 1),
)

_WORD_PATTERN = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_SCAN_RESULT_TYPE = """struct<n_words: bigint, notices: array<struct<
    label: string, phrase: string, word: bigint, start: bigint, stop: bigint,
    edits: int, score: double, best: boolean>>>"""


def _normalize_text(text: bytes) -> str:
    """Return the lowercased words joined by single spaces, with a leading and trailing space."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode()


class _NoticeMatch(NamedTuple):
    """A match's span in the normalized text, with its notice index and edit count."""

    start: int
    stop: int
    notice: int
    edits: int


class _LicenseScanner:
    """Scans one text at a time for license notices. The automaton and patterns are built lazily."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self.notices = notices
        self.phrases = [
            _normalize_text(notice.phrase.encode()).strip(" ") for notice in notices
        ]
        if any(len(phrase) <= n.max_edits for phrase, n in zip(self.phrases, notices)):
            raise ValueError("a notice must have more characters than it allows edits")

    @cached_property
    def seeds(self) -> ahocorasick.Automaton:
        """Automaton mapping each seed to its (notice index, end offset in the phrase) pairs."""
        locations_by_seed = defaultdict(list)
        for notice_idx, (phrase, notice) in enumerate(zip(self.phrases, self.notices)):
            n_seeds = notice.max_edits + 1
            for start, stop in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                locations_by_seed[phrase[start:stop]].append((notice_idx, stop))
        automaton = ahocorasick.Automaton()
        for seed, locations in locations_by_seed.items():
            automaton.add_word(seed, locations)
        automaton.make_automaton()
        return automaton

    @cached_property
    def patterns(self) -> list[regex.Pattern]:
        """One fuzzy regex per notice, matching whole words within its `max_edits`."""
        template = "(?<= )(?! )(?:%s){e<=%d}(?<! )(?= )"
        return [
            regex.compile(
                template % (regex.escape(phrase), notice.max_edits), regex.BESTMATCH
            )
            for phrase, notice in zip(self.phrases, self.notices)
        ]

    def matches(self, normalized: str) -> Iterator[_NoticeMatch]:
        """Verify the candidate start position of each seed hit and yield the matches."""
        hits = self.seeds.iter(normalized) if self.notices else ()
        for notice_idx, pos in {
            (n, hit_end + 1 - stop)
            for hit_end, locations in hits
            for n, stop in locations
        }:
            phrase = self.phrases[notice_idx]
            margin = self.notices[notice_idx].max_edits + 1
            if pos > 0 and normalized.startswith(f" {phrase} ", pos - 1):
                yield _NoticeMatch(pos, pos + len(phrase), notice_idx, 0)
                continue
            offset = max(pos - margin, 0)
            if match := self.patterns[notice_idx].search(
                normalized[offset : pos + len(phrase) + margin]
            ):
                start, stop = match.span()
                yield _NoticeMatch(
                    offset + start, offset + stop, notice_idx, sum(match.fuzzy_counts)
                )

    def strongest(self, matches: set[_NoticeMatch]) -> set[_NoticeMatch]:
        """Select non-overlapping matches, preferring those with the most unchanged characters."""
        selected, covered = set(), set()
        for match in sorted(
            matches, key=lambda m: (m.edits - len(self.phrases[m.notice]), m)
        ):
            if covered.isdisjoint(span := range(match.start, match.stop)):
                selected.add(match)
                covered.update(span)
        return selected

    def __call__(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        n_words = normalized.count(" ") - 1
        matches = set(self.matches(normalized))
        if not matches:
            return n_words, []
        spans = [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
        normalized_starts = accumulate(
            (stop - start + 1 for start, stop in spans), initial=1
        )
        word_idx_by_offset = {
            start: word_idx for word_idx, start in enumerate(normalized_starts)
        }
        best_matches = self.strongest(matches)
        results = []
        for match in sorted(matches):
            label, phrase, _ = self.notices[match.notice]
            first_word = word_idx_by_offset[match.start]
            last_word = word_idx_by_offset[match.stop + 1] - 1
            location = first_word, spans[first_word][0], spans[last_word][1]
            score = 1 - match.edits / len(self.phrases[match.notice])
            results.append(
                (label, phrase, *location, match.edits, score, match in best_matches)
            )
        return n_words, results


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Add the columns `n_words`, `notices` (all matches), `licenses` (sorted) and `score`.

    A word is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased.
    Each match has a `label`, a `phrase`, the index of its first `word`, `start` and exclusive
    `stop` character offsets in the original text (all zero-based), its number of `edits`, and a
    `score`, the fraction of the phrase that is unchanged. Among overlapping matches, the one with
    the most unchanged characters is flagged `best`; ties go to the earlier position, then the
    earlier notice. `licenses` holds the distinct labels of the best matches. A document's score is
    its highest match score, or 0 if nothing matches or the text is null.
    """

    def build_columns(scan: Column) -> dict[str, Column]:
        best_matches = F.filter(scan["notices"], lambda notice: notice["best"])
        return {
            "n_words": scan["n_words"],
            "notices": scan["notices"],
            "licenses": sort_array(array_distinct(best_matches["label"])),
            "score": coalesce(array_max(scan["notices"]["score"]), lit(0.0)),
        }

    scan_result = map_values(
        _LicenseScanner(notices), _SCAN_RESULT_TYPE, text_or_empty().cast("binary")
    )
    return with_derived_columns(docs, scan_result, build_columns)
