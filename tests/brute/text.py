"""Reference tokenization, stemming, query parsing and ranking for individual strings."""

from collections import namedtuple
from functools import cache

import regex

WORD_PART_PATTERN = r"[0-9]*\p{L}[\p{L}0-9]*"
TOKEN_PATTERN = regex.compile(
    rf"[0-9a-z]+(?:[./][0-9a-z]+)+|({WORD_PART_PATTERN}(?:-{WORD_PART_PATTERN})*)|[-+]?[0-9]+"
)
ATOM_PATTERN = regex.compile(r'-?"[^"]*"?|[^ \t\n\r\f\v"]+')

# Snowball Russian suffix groups: (suffixes that must follow а or я, unconditional suffixes).
VOWELS = "аеиоуыэюя"
GERUND = ("в вши вшись", "ив ивши ившись ыв ывши ывшись")
REFLEXIVE = ("", "ся сь")
ADJECTIVE = (
    "",
    "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею",
)
PARTICIPLE = ("ем нн вш ющ щ", "ивш ывш ующ")
VERB = (
    "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены "
    "ить ыть ишь ую ю",
)
NOUN = (
    "",
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь "
    "ию ью ю ия ья я",
)

Atom = namedtuple("Atom", "atom_no clause_no negated phrase terms")


def _without(region, suffixes):
    """Strip the longest matching suffix from `region`, or return None if none can be removed."""
    after_vowel, unconditional = (group.split() for group in suffixes)
    longest = max(
        (s for s in after_vowel + unconditional if region.endswith(s)),
        key=len,
        default=None,
    )
    if longest is None:
        return None
    stripped = region[: -len(longest)]
    return (
        stripped if longest in unconditional or stripped.endswith(("а", "я")) else None
    )


def _find_region_start(word, start, match_vowel):
    offsets = (
        i + 1 for i in range(start, len(word)) if (word[i] in VOWELS) == match_vowel
    )
    return next(offsets, len(word))


def _first(*values):
    return next(value for value in values if value is not None)


@cache
def stem(token):
    word = token.replace("ё", "е")
    rv = _find_region_start(word, 0, True)
    r2 = _find_region_start(
        word, _find_region_start(word, _find_region_start(word, rv, False), True), False
    )
    tail = _without(word[rv:], GERUND)
    if tail is None:
        tail = _first(_without(word[rv:], REFLEXIVE), word[rv:])
        stripped = _without(tail, ADJECTIVE)
        if stripped is not None:
            tail = _first(_without(stripped, PARTICIPLE), stripped)
        else:
            tail = _first(_without(tail, VERB), _without(tail, NOUN), tail)
    tail = tail.removesuffix("и")
    stripped = _without(tail, ("", "ост ость"))
    if stripped is not None and rv + len(stripped) >= r2:
        tail = stripped
    if tail.endswith("ь"):
        return word[:rv] + tail[:-1]
    tail = _first(_without(tail, ("", "ейш ейше")), tail)
    return word[:rv] + (tail[:-1] if tail.endswith("нн") else tail)


def _classify_token(token, is_compound_part):
    if regex.fullmatch(r"[0-9]+", token):
        return "uint"
    if regex.fullmatch(r"[-+][0-9]+", token):
        return "int"
    if regex.fullmatch(r"[\p{L}-]+", token) and not token.isascii():
        return "hword" if "-" in token else "hword_part" if is_compound_part else "word"
    return "other"


@cache
def tokens(text):
    """Tokenize `text` into (token, kind) pairs."""
    result = []
    for match in TOKEN_PATTERN.finditer((text or "").lower()):
        result.append((match[0], _classify_token(match[0], False)))
        if match[1] and "-" in match[1]:
            result += [
                (part, _classify_token(part, True)) for part in match[1].split("-")
            ]
    return result


def analyse(text, stop, all_tokens=False, stemming=True):
    """Return a term vector mapping each lexeme in `text` to its positions."""
    filtered_tokens = [
        token for token, kind in tokens(text) if all_tokens or kind != "other"
    ]
    vector = {}
    for position, token in enumerate(filtered_tokens, 1):
        if token not in stop:
            vector.setdefault(stem(token) if stemming else token, []).append(position)
    return vector


def commas(values):
    return ",".join(str(value) for value in values if value is not None)


def format_tsvector(vector):
    return " ".join(f"{lexeme}:{commas(vector[lexeme])}" for lexeme in sorted(vector))


def parse(text, stop, all_tokens=False):
    """Parse a query into atoms grouped by clause number. Terms are (offset, lexeme) pairs."""
    clauses, clause_no, atom_no = {}, 1, 0
    for raw_atom in ATOM_PATTERN.findall(text or ""):
        if raw_atom.lower() == "or":
            clause_no += 1
            continue
        atom_no += 1
        body = raw_atom.removeprefix("-")
        vector = analyse(body, stop, all_tokens)
        occurrences = sorted((p, lexeme) for lexeme in vector for p in vector[lexeme])
        if occurrences:
            terms = tuple((p - occurrences[0][0], lexeme) for p, lexeme in occurrences)
            atom = Atom(
                atom_no, clause_no, body != raw_atom, body.startswith('"'), terms
            )
            clauses.setdefault(clause_no, []).append(atom)
    return clauses


def is_plain_query(clauses):
    atoms = [atom for clause in clauses.values() for atom in clause]
    return len(clauses) == 1 and not any(atom.negated or atom.phrase for atom in atoms)


def positive_lexemes(atoms):
    return {lexeme for atom in atoms if not atom.negated for _, lexeme in atom.terms}


def atom_matches(atom, vector):
    if not all(lexeme in vector for _, lexeme in atom.terms):
        return False
    return not atom.phrase or any(
        all(start + offset in vector[lexeme] for offset, lexeme in atom.terms)
        for start in vector[atom.terms[0][1]]
    )


def clause_matches(atoms, vector):
    return all(atom_matches(atom, vector) != atom.negated for atom in atoms)


def window_rank(lexemes, vector):
    positions = sorted(p for lexeme in lexemes for p in vector[lexeme])
    width = min(
        last - first + 1
        for first in positions
        for last in positions
        if all(any(first <= p <= last for p in vector[lexeme]) for lexeme in lexemes)
    )
    return (1 + width - len(lexemes)) / len(lexemes)
