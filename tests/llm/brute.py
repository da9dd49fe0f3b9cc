"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations

import xxhash

UINT64_MASK = (1 << 64) - 1


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text, width=4):
    tokens = words(ascii_lower(text))
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + width]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) & UINT64_MASK).bit_count()


def find_pairs_within_radius(values, radius):
    return {
        (a, b)
        for a, b in combinations(sorted(set(values)), 2)
        if hamming_distance(a, b) <= radius
    }


def label_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_fingerprints(fingerprints, radius):
    """Map each ID in an ID-to-fingerprint mapping to the minimum ID in its connected component."""
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    return label_connected_components(fingerprints, edges)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_duplicate_lines(texts, max_edits, min_fuzzy_chars):
    """Return, per text, the indices of exact or fuzzy duplicates of earlier lines in the corpus."""

    def is_duplicate(a, b):
        allow_fuzzy = (
            min(len(a), len(b)) >= min_fuzzy_chars and abs(len(a) - len(b)) <= max_edits
        )
        return a == b or allow_fuzzy and levenshtein(a, b) <= max_edits

    seen, result = set(), []
    for text in texts:
        result.append([])
        for line_index, line in enumerate((text or "").split("\n")):
            if line := line.strip(" \t\r\f\v"):
                if any(is_duplicate(line, seen_line) for seen_line in seen):
                    result[-1].append(line_index)
                seen.add(line)
    return result


def remove_duplicate_spans(texts, width):
    docs = [words(text) for text in texts]
    ngrams = [
        [tuple(doc[i : i + width]) for i in range(len(doc) - width + 1)] for doc in docs
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    duplicate_positions = [
        {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(width)
        }
        for doc_ngrams in ngrams
    ]
    return [
        [w for i, w in enumerate(doc) if i not in to_drop]
        for doc, to_drop in zip(docs, duplicate_positions)
    ]


def find_overlapping_tokens(text, items, seeds):
    """Return the token positions in `text` that overlap with any of `items`."""
    tokens = re.findall(r"\w+", (text or "").lower())
    overlap_positions = set()
    for item in (re.findall(r"\w+", (item or "").lower()) for item in items):
        width = min(len(item), seeds.window)
        max_mismatches = seeds.substitutions if width == seeds.window else 0
        if width >= min(map(len, seeds.masks)):
            for i in range(len(tokens) - width + 1):
                for j in range(len(item) - width + 1):
                    if (
                        sum(a != b for a, b in zip(tokens[i : i + width], item[j:]))
                        <= max_mismatches
                    ):
                        overlap_positions.update(range(i, i + width))
    return overlap_positions
