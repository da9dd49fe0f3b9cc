"""Text analysis and operations on term arrays.

The *terms* of a text are an array with one element per position: a lexeme, or `GAP` in place of
a stop word. Concatenating the terms of several names is equivalent to analyzing those names
joined by spaces, so each name is analyzed once rather than once per descendant address.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    array_remove,
    call_function,
    concat,
    concat_ws,
    exists,
    expr,
    get,
    lit,
    ltrim,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from adresar.functions.stemmer import stem
from adresar.functions.tokens import is_word_or_number, tokenize
from adresar.functions.values import ColumnOrName, let

GAP = ""

_SQL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\{"})


@dataclass(frozen=True)
class Analyzer:
    """Converts text to terms. An index and its queries must use the same analyzer.

    `all_tokens` also keeps house numbers like 7а or 4/2 and Latin words, which are otherwise
    dropped without leaving a gap. Stop words are matched before stemming.
    """

    stop_words: frozenset[str] = frozenset()
    all_tokens: bool = False
    stemming: bool = True

    def terms(self, text: ColumnOrName) -> Column:
        """Analyze text into an array of terms. Null text yields an empty array."""
        tokens = (
            tokenize(text)
            if self.all_tokens
            else F.filter(tokenize(text), is_word_or_number)
        )
        if self.stop_words:
            tokens = call_function("transform", tokens, self._blank_stop_word())
        if not self.stemming:
            return tokens
        return transform(
            tokens, lambda token: when(token == GAP, GAP).otherwise(stem(token))
        )

    def _blank_stop_word(self) -> Column:
        """Build a lambda that replaces stop words with `GAP`.

        It is written as SQL so that a stop list of any length needs only one JVM call.
        """
        sql_literals = ", ".join(
            f"'{word.translate(_SQL_ESCAPES)}'" for word in sorted(self.stop_words)
        )
        return expr(f"word -> if(word IN ({sql_literals}), '{GAP}', word)")

    def settings(self) -> dict:
        """Return the configuration as a serializable dict to store with an index."""
        return asdict(self) | {"stop_words": sorted(self.stop_words)}

    @classmethod
    def from_settings(cls, settings: dict) -> "Analyzer":
        """Create an analyzer from stored `settings`."""
        return cls(**settings | {"stop_words": frozenset(settings["stop_words"])})


def lexemes(terms: ColumnOrName) -> Column:
    """Return the sorted, distinct lexemes in a term array."""
    return sort_array(array_distinct(array_remove(terms, GAP)))


def find_positions(terms: ColumnOrName, query_lexemes: ColumnOrName) -> Column:
    """Return the 1-based positions of the terms that are in `query_lexemes`."""
    return array_compact(
        transform(
            terms, lambda term, i: when(array_contains(query_lexemes, term), i + 1)
        )
    )


def format_term_vector(terms: ColumnOrName) -> Column:
    """Format terms as sorted, distinct lexemes with their positions, e.g. "7:4 дон:2,5"."""
    positioned_terms = transform(
        terms, lambda term, i: struct(term.alias("lexeme"), (i + 1).alias("at"))
    )

    def format_entries(entries: Column) -> Column:
        def format_entry(entry: Column, i: Column) -> Column:
            position = entry.at.cast("string")
            return (
                when(entry.lexeme == GAP, None)
                .when(
                    entry.lexeme == get(entries, i - 1).lexeme,
                    concat(lit(","), position),
                )
                .otherwise(concat(lit(" "), entry.lexeme, lit(":"), position))
            )

        return ltrim(concat_ws("", transform(entries, format_entry)))

    return let(sort_array(positioned_terms), format_entries)


def contains_all_lexemes(terms: ColumnOrName, query_lexemes: ColumnOrName) -> Column:
    """Check whether `terms` contains every lexeme in `query_lexemes`."""
    return size(array_except(query_lexemes, terms)) == 0


def contains_phrase(terms: ColumnOrName, phrase: Column) -> Column:
    """Check whether `phrase` occurs contiguously in `terms`. A gap in it matches any one position."""

    def matches_at(start: Column) -> Column:
        term_matches = transform(
            phrase,
            lambda term, i: (term == GAP) | term.eqNullSafe(get(terms, start - 1 + i)),
        )
        return array_min(term_matches)

    return exists(find_positions(terms, F.slice(phrase, 1, 1)), matches_at)
