"""DuckDB SQL reference queries for text analysis, used by the tests to validate job output."""

from adresar.functions import stemmer
from adresar.queries.register_sql import (
    ADDRESS_ROWS,
    ENTITY_ROWS,
    CURRENT_HIERARCHY_ROWS,
    SEARCHABLE_ROWS,
)

_WORD_PART_PATTERN = r"[0-9]*\pL[\pL0-9]*"
_TOKEN_PATTERN = rf"[0-9a-z]+(?:[./][0-9a-z]+)+|{_WORD_PART_PATTERN}(?:-{_WORD_PART_PATTERN})*|[-+]?[0-9]+"
_VOWEL = f"[{stemmer.VOWELS}]"
_OTHER = f"[^{stemmer.VOWELS}]"


def _without(word_expr: str, suffixes: str, suffixes_after_a: str = "") -> str:
    after_a_pattern = (
        f"([ая])(?:{suffixes_after_a.replace(' ', '|')})|" if suffixes_after_a else "()"
    )
    return rf"regexp_replace({word_expr}, '(?:{after_a_pattern}(?:{suffixes.replace(' ', '|')}))$', '\1')"


def with_lexeme_sql(tokens_sql: str) -> str:
    """Return SQL that adds the Snowball stem of the input query's `token` column as `lexeme`."""
    return rf"""
        SELECT *, replace(token, 'ё', 'е') AS word,
            regexp_extract(word, '^{_OTHER}*{_VOWEL}?') AS head,
            word[length(head) + 1:] AS rv,
            {_without("rv", stemmer.GERUND_SUFFIXES, stemmer.GERUND_SUFFIXES_AFTER_A)} AS no_gerund,
            {_without("rv", stemmer.REFLEXIVE_SUFFIXES)} AS plain,
            {_without("plain", stemmer.ADJECTIVE_SUFFIXES)} AS no_adjective,
            {_without("plain", stemmer.VERB_SUFFIXES, stemmer.VERB_SUFFIXES_AFTER_A)} AS no_verb,
            regexp_replace(CASE
                WHEN no_gerund != rv THEN no_gerund
                WHEN no_adjective != plain
                    THEN {_without("no_adjective", stemmer.PARTICIPLE_SUFFIXES, stemmer.PARTICIPLE_SUFFIXES_AFTER_A)}
                WHEN no_verb != plain THEN no_verb
                ELSE {_without("plain", stemmer.NOUN_SUFFIXES)} END, 'и$', '') AS bare,
            if(regexp_matches(head || bare, '({_VOWEL}.*{_OTHER}.*){{2}}ость?$'),
               {_without("bare", stemmer.DERIVATIONAL_SUFFIXES)}, bare) AS root,
            head || regexp_replace(root, '(?:(н)н(?:ейше?)?|ейше?|ь)$', '\1') AS lexeme
        FROM ({tokens_sql})
    """


def tokenize_sql(texts_sql: str) -> str:
    """Return SQL that tokenizes (key, text) rows into (key, token_no, token, kind) rows."""
    return rf"""
        SELECT key, row_number() OVER (PARTITION BY key ORDER BY match_no, i)::INTEGER AS token_no,
            token, CASE
                WHEN regexp_full_match(token, '[0-9]+') THEN 'uint'
                WHEN regexp_full_match(token, '[-+][0-9]+') THEN 'int'
                WHEN regexp_matches(token, '[^\pL-]|^[a-z-]+$') THEN 'other'
                WHEN token LIKE '%-%' THEN 'hword'
                WHEN i > 1 THEN 'hword_part' ELSE 'word' END AS kind
        FROM (
            SELECT key, match_no, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS i
            FROM (
                SELECT key, generate_subscripts(matches, 1) AS match_no, unnest(
                    [if(m LIKE '_%-%', [m] || split(m, '-'), [m]) FOR m IN matches]
                ) AS pieces
                FROM (
                    SELECT key, regexp_extract_all(lower(text), '{_TOKEN_PATTERN}') AS matches
                    FROM ({texts_sql})
                )
            )
        )
    """


STOP_LIST = r"""
    SELECT lower(trim(line, e' \t\r\n')) AS word, count(*) AS line_count,
           string_agg(DISTINCT list_name, ',' ORDER BY list_name) AS list_names
    FROM stop_words WHERE word != '' GROUP BY word
"""


def term_positions_sql(texts_sql: str) -> str:
    """Return SQL that lists the positions of each lexeme in each text as (key, lexeme, spots)."""
    filtered_tokens_sql = f"""
        SELECT key, token, row_number() OVER (PARTITION BY key ORDER BY token_no) AS spot
        FROM ({tokenize_sql(texts_sql)}) WHERE kind != 'other'
        QUALIFY token NOT IN (SELECT word FROM ({STOP_LIST}))
    """
    return f"""
        SELECT key, lexeme, list(spot ORDER BY spot) AS spots
        FROM ({with_lexeme_sql(filtered_tokens_sql)}) GROUP BY key, lexeme
    """


def with_term_vector_sql(source_sql: str, key_col: str, text_col: str) -> str:
    """Return SQL that adds `fts`, `lexeme_count` and `vector` columns computed from `text_col`."""
    return f"""
        WITH analysed AS MATERIALIZED ({source_sql}), vectors AS (
            SELECT key, count(*) AS size, list({{'lexeme': lexeme, 'spots': spots}}) AS vector,
                string_agg(lexeme || ':' || array_to_string(spots, ','), ' ' ORDER BY lexeme) AS fts
            FROM ({term_positions_sql(f"SELECT {key_col} AS key, {text_col} AS text FROM analysed")}) GROUP BY key
        )
        SELECT analysed.*, coalesce(fts, '') AS fts, coalesce(size, 0)::INTEGER AS lexeme_count,
               vector
        FROM analysed LEFT JOIN vectors ON key = {key_col}
    """


REQUEST_TOKENS = f"""
    SELECT key AS request_id, token_no, token, kind
    FROM ({tokenize_sql("SELECT request_id AS key, request_text AS text FROM address_requests")})
"""

TERM_VECTORS = f"""
    SELECT request_id, fts, lexeme_count
    FROM ({with_term_vector_sql("FROM address_requests", "request_id", "request_text")})
"""

ADDRESS_TERMS = f"""
    SELECT id_, objectid, fts, lexeme_count
    FROM ({with_term_vector_sql(ADDRESS_ROWS, "row_no", "bare_names")})
"""

CONFIRMED_ADDRESSES = f"""
    WITH placed AS MATERIALIZED (SELECT objectid, path FROM ({CURRENT_HIERARCHY_ROWS}))
    SELECT objectid, if(path IS NOT NULL, coalesce(array_to_string(path, ','), ''), NULL) path_ids,
           fulladdress, geocoder_text, fts
    FROM (SELECT DISTINCT chosen_objectid AS objectid FROM address_requests)
    LEFT JOIN (
        WITH adm_hierarchy AS (FROM placed)
        FROM ({with_term_vector_sql(ADDRESS_ROWS, "row_no", "bare_names")})
    ) USING (objectid)
    WHERE objectid IS NOT NULL
"""

_NAME_WORDS = f"""
    SELECT token, count(*) AS occurrences
    FROM ({tokenize_sql(f"SELECT id_ AS key, name AS text FROM ({ENTITY_ROWS})")})
    WHERE kind LIKE '%word%' GROUP BY token
"""

STEM_VOCABULARY = (
    f"SELECT token, lexeme, occurrences FROM ({with_lexeme_sql(_NAME_WORDS)})"
)

_ATOMS = r"""
    SELECT regexp_replace(written, '^-', '') AS text,
        count(*) FILTER (lower(written) = 'or') OVER (PARTITION BY request_id ORDER BY i) AS ors,
        {'request_id': request_id, 'atom_no': (i - ors)::INTEGER, 'clause_no': (ors + 1)::INTEGER,
         'negated': written LIKE '-%', 'phrase': written LIKE '%"%'} AS key
    FROM (
        SELECT request_id, unnest(matches) AS written, generate_subscripts(matches, 1) AS i
        FROM (
            SELECT *, regexp_extract_all(request_text, '-?"[^"]*"?|[^\s\v"]+') AS matches
            FROM address_requests
        )
    )
"""

QUERY_TERMS = f"""
    SELECT key.request_id, key.atom_no,
           (spot - min(spot) OVER (PARTITION BY key))::INTEGER AS term_offset,
           key.clause_no, key.negated, key.phrase, lexeme
    FROM (SELECT key, lexeme, unnest(spots) AS spot FROM ({term_positions_sql(_ATOMS)}))
"""

INDEXED_ROWS = with_term_vector_sql(SEARCHABLE_ROWS, "row_no", "bare_names")

LEXEME_FREQUENCIES = f"""
    SELECT term.lexeme, count(*) AS row_count, sum(len(term.spots))::BIGINT AS occurrences,
           count(DISTINCT regioncode)::INTEGER AS region_count, count(*) / max(total) AS row_share
    FROM (SELECT *, count(*) OVER () AS total, unnest(vector) AS term FROM ({INDEXED_ROWS}))
    GROUP BY term.lexeme
"""
