"""Porter's Snowball stemmer for Russian, implemented as a single regular expression.

The algorithm only strips suffixes, in a fixed sequence of steps. On the reversed word, those steps
become a sequence of optional prefixes, and the check that a suffix lies in region RV or R2
becomes a lookahead on the remaining letters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace, reverse

from adresar.functions.values import ColumnOrName

# Snowball suffix classes. AFTER_A suffixes match only after а or я, which is not stripped.
VOWELS = "аеиоуыэюя"
GERUND_SUFFIXES_AFTER_A = "в вши вшись"
GERUND_SUFFIXES = "ив ивши ившись ыв ывши ывшись"
REFLEXIVE_SUFFIXES = "ся сь"
ADJECTIVE_SUFFIXES = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
PARTICIPLE_SUFFIXES_AFTER_A = "ем нн вш ющ щ"
PARTICIPLE_SUFFIXES = "ивш ывш ующ"
VERB_SUFFIXES_AFTER_A = "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно"
VERB_SUFFIXES = (
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены "
    "ить ыть ишь ую ю"
)
NOUN_SUFFIXES = (
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь "
    "ию ью ю ия ья я"
)
DERIVATIONAL_SUFFIXES = "ост ость"
SUPERLATIVE_SUFFIXES = "ейш ейше"

_VOWEL, _OTHER = f"[{VOWELS}]", f"[^{VOWELS}]"
_IN_RV = f"(?={_OTHER}*+{_VOWEL})"
_IN_R2 = f"(?={_VOWEL}*+{_OTHER}++{_VOWEL}++{_OTHER}++{_VOWEL})"


def _build_suffix_pattern(
    suffixes: str, suffixes_after_a: str = "", region: str = _IN_RV
) -> str:
    """Build a regex that matches the longest reversed suffix of a class within `region`."""
    lookaheads = dict.fromkeys(suffixes.split(), "")
    lookaheads |= dict.fromkeys(suffixes_after_a.split(), f"(?=[ая]{_IN_RV})")
    longest_first = sorted(lookaheads, key=len, reverse=True)
    return f"(?:(?:{'|'.join(suffix[::-1] + lookaheads[suffix] for suffix in longest_first)}){region})"


def _build_reversed_stem_pattern() -> str:
    adjectival = f"{_build_suffix_pattern(ADJECTIVE_SUFFIXES)}{_build_suffix_pattern(PARTICIPLE_SUFFIXES, PARTICIPLE_SUFFIXES_AFTER_A)}?"
    inflection = f"(?:{adjectival}|{_build_suffix_pattern(VERB_SUFFIXES, VERB_SUFFIXES_AFTER_A)}|{_build_suffix_pattern(NOUN_SUFFIXES)})"
    doubled_n = f"(?:н(?=н{_IN_RV}))"
    steps = (
        f"{_build_suffix_pattern(GERUND_SUFFIXES, GERUND_SUFFIXES_AFTER_A)}|{_build_suffix_pattern(REFLEXIVE_SUFFIXES)}?{inflection}?",
        _build_suffix_pattern("и"),
        _build_suffix_pattern(DERIVATIONAL_SUFFIXES, region=_IN_R2),
        f"{_build_suffix_pattern(SUPERLATIVE_SUFFIXES)}{doubled_n}?|{doubled_n}|{_build_suffix_pattern('ь')}",
    )
    return "(?s)^" + "".join(f"(?:{step})?" for step in steps) + "(.*)"


_REVERSED_STEM_PATTERN = _build_reversed_stem_pattern()


def stem(token: ColumnOrName) -> Column:
    """Stem a lowercase token, normalizing ё to е. Numbers and Latin words are unchanged."""
    reversed_token = reverse(replace(token, lit("ё"), lit("е")))
    return reverse(regexp_extract(reversed_token, _REVERSED_STEM_PATTERN, 1))
