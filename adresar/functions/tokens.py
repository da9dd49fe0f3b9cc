"""Tokenization of address text.

A hyphenated word yields the whole word followed by its parts, so "Ростов-на-Дону" is searchable
by its full name or by any part.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    flatten,
    instr,
    lit,
    lower,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from adresar.functions.values import ColumnOrName

# Possessive quantifiers prevent a stack overflow in the regex engine on very long texts.
_WORD_PART_PATTERN = r"[0-9]*+\p{L}[\p{L}0-9]*+"
_TOKEN_PATTERN = rf"[0-9a-z]++(?:[./][0-9a-z]++)++|{_WORD_PART_PATTERN}(?:-{_WORD_PART_PATTERN})*+|[-+]?[0-9]++"
_NUMBER_PATTERN = r"[-+]?[0-9]++"
_WORD_PATTERN = r"[a-z-]*+\p{L}[\p{L}-]*+"


def _extract_raw_tokens(text: ColumnOrName) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_TOKEN_PATTERN), 0)


def _expand_hyphenated(match: Column) -> Column:
    is_hyphenated = instr(match, "-") > 1
    return when(is_hyphenated, array_prepend(split(match, "-"), match)).otherwise(
        array(match)
    )


def tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens, in order. Null text yields an empty array."""
    return flatten(transform(_extract_raw_tokens(text), _expand_hyphenated))


def is_word(token: Column) -> Column:
    """Check whether a token has only letters and hyphens, with at least one non-ASCII letter."""
    return token.rlike(f"^{_WORD_PATTERN}$")


def is_word_or_number(token: Column) -> Column:
    """Check whether a token is a word or integer. The default index drops 7а, 4/2 and "ikea"."""
    return token.rlike(f"^(?:{_NUMBER_PATTERN}|{_WORD_PATTERN})$")


def words(text: ColumnOrName) -> Column:
    """Tokenize text and keep only the word tokens."""
    return F.filter(tokenize(text), is_word)


def tokenize_with_kinds(text: ColumnOrName) -> Column:
    """Split text into (token, kind) structs; kind is uint, int, word, hword, hword_part or other."""

    def classify(token: Column, index_in_match: Column) -> Column:
        kind = (
            when(token.rlike("^[0-9]+$"), "uint")
            .when(token.rlike(f"^{_NUMBER_PATTERN}$"), "int")
            .when(~is_word(token), "other")
            .when(token.contains("-"), "hword")
            .when(index_in_match > 0, "hword_part")
            .otherwise("word")
        )
        return struct(token.alias("token"), kind.alias("kind"))

    return flatten(
        transform(
            _extract_raw_tokens(text),
            lambda match: transform(_expand_hyphenated(match), classify),
        )
    )
