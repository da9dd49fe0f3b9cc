"""Search query parsing and matching: words, "quoted phrases", -exclusions and `or`.

Search text is parsed into a *query*: an array of *clauses* combined with OR. Each clause is
a struct with these fields:

- `lexemes`: the sorted lexemes that an address must contain;
- `phrases`: term sequences that must also appear in order;
- `excluded`: (lexemes, phrases) conditions, none of which may match.

Queries are canonical: texts that differ only in case, word order or address type words parse to
equal values, so they can be deduplicated and evaluated once.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    exists,
    flatten,
    forall,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from adresar.functions.terms import (
    Analyzer,
    contains_all_lexemes,
    contains_phrase,
    lexemes,
)
from adresar.functions.values import ColumnOrName, let

_ATOM_PATTERN = r'-?"[^"]*+"?|[^\s"]++'
_EXCLUSIONS_TYPE = (
    "array<struct<lexemes: array<string>, phrases: array<array<string>>>>"
)


def _parse_atom(raw_atom: Column, atom_no: Column, analyzer: Analyzer) -> Column:
    terms = analyzer.terms(regexp_replace(raw_atom, "^-", ""))
    trimmed_terms = split(trim(array_join(terms, " ")), " ")
    return struct(
        atom_no.alias("atom_no"),
        raw_atom.startswith("-").alias("negated"),
        raw_atom.contains('"').alias("phrase"),
        trimmed_terms.alias("terms"),
    )


def parse_alternatives(text: ColumnOrName, analyzer: Analyzer) -> Column:
    """Split search text on `or` into an array of (clause_no, atoms) structs.

    Each atom is (atom_no, negated, phrase, terms). Clauses and atoms are numbered in input order
    before those without lexemes are dropped.
    """

    def split_on_or(raw_atoms: Column) -> Column:
        or_positions = transform(
            raw_atoms, lambda word, i: when(word.rlike(r"^[oO][rR]\z"), i + 1)
        )
        clause_ends = array_append(array_compact(or_positions), size(raw_atoms) + 1)

        def parse_clause(offset: Column, end: Column, clause_index: Column) -> Column:
            atoms = transform(
                F.slice(raw_atoms, offset + 1, end - offset - 1),
                lambda word, i: _parse_atom(
                    word, offset + 1 + i - clause_index, analyzer
                ),
            )
            non_empty_atoms = F.filter(atoms, lambda atom: length(atom.terms[0]) > 0)
            return struct(
                (clause_index + 1).alias("clause_no"), non_empty_atoms.alias("atoms")
            )

        return let(
            clause_ends,
            lambda ends: transform(
                ends,
                lambda end, i: parse_clause(coalesce(get(ends, i - 1), lit(0)), end, i),
            ),
        )

    raw_atoms = regexp_extract_all(coalesce(text, lit("")), lit(_ATOM_PATTERN), 0)
    return F.filter(
        let(raw_atoms, split_on_or), lambda alternative: size(alternative.atoms) > 0
    )


def build_clause(
    required: Column, phrases: Column | None = None, excluded: Column | None = None
) -> Column:
    """Build a clause from the `required` lexemes. Phrases and exclusions default to empty."""
    phrases = array().cast("array<array<string>>") if phrases is None else phrases
    excluded = array().cast(_EXCLUSIONS_TYPE) if excluded is None else excluded
    return struct(
        required.alias("lexemes"), phrases.alias("phrases"), excluded.alias("excluded")
    )


def _extract_lexemes(atoms: Column) -> Column:
    return lexemes(flatten(atoms.terms))


def _extract_phrases(atoms: Column) -> Column:
    phrase_atoms = F.filter(atoms, lambda atom: atom.phrase & (size(atom.terms) > 1))
    return sort_array(array_distinct(phrase_atoms.terms))


def _atoms_to_clause(atoms: Column) -> Column:
    def build_exclusion(atom: Column) -> Column:
        atom_array = array(atom)
        return struct(
            _extract_lexemes(atom_array).alias("lexemes"),
            _extract_phrases(atom_array).alias("phrases"),
        )

    positive_atoms = F.filter(atoms, lambda atom: ~atom.negated)
    exclusions = transform(F.filter(atoms, lambda atom: atom.negated), build_exclusion)
    return build_clause(
        _extract_lexemes(positive_atoms),
        _extract_phrases(positive_atoms),
        sort_array(exclusions),
    )


def build_query(alternatives: ColumnOrName) -> Column:
    """Build a query from `parse_alternatives` output, with one clause per alternative, in order."""
    return transform(
        alternatives, lambda alternative: _atoms_to_clause(alternative.atoms)
    )


def parse_query(text: ColumnOrName, analyzer: Analyzer) -> Column:
    """Parse search text into a query. Null text or text without lexemes yields no clauses."""
    return build_query(parse_alternatives(text, analyzer))


def is_plain_query(alternatives: ColumnOrName) -> Column:
    """Check whether `parse_alternatives` output is a single clause with no quotes or exclusions."""
    has_operators = exists(
        get(alternatives, 0).atoms, lambda atom: atom.negated | atom.phrase
    )
    return (size(alternatives) == 1) & ~has_operators


def get_required_lexemes(clauses: Column) -> Column:
    """Return the distinct lexemes required by any clause of a query."""
    return array_distinct(flatten(clauses.lexemes))


def apply_spelling_corrections(
    clauses: ColumnOrName, correct_term: Callable[[Column], Column]
) -> Column:
    """Apply `correct_term` to each required term of a query, leaving exclusions unchanged."""
    return transform(
        clauses,
        lambda clause: build_clause(
            lexemes(transform(clause.lexemes, correct_term)),
            transform(clause.phrases, lambda phrase: transform(phrase, correct_term)),
            clause.excluded,
        ),
    )


def matches_condition(terms: ColumnOrName, condition: Column) -> Column:
    """Check whether an address's terms contain all the `lexemes` and `phrases` of a condition."""
    has_all_phrases = forall(
        condition.phrases, lambda phrase: contains_phrase(terms, phrase)
    )
    return contains_all_lexemes(terms, condition.lexemes) & has_all_phrases


def matches_any_condition(terms: ColumnOrName, conditions: ColumnOrName) -> Column:
    """Check whether an address's terms match at least one (lexemes, phrases) condition."""
    return exists(conditions, lambda condition: matches_condition(terms, condition))


def matches_clause(terms: ColumnOrName, clause: Column) -> Column:
    """Check whether an address's terms match a clause and none of its exclusions."""
    return matches_condition(terms, clause) & ~matches_any_condition(
        terms, clause.excluded
    )
