"""The search table and searches, stated in DuckDB SQL. The tests hold the jobs to them."""

from adresar.queries.search import (
    EXAMPLE_REGIONS,
    RANKED_EXAMPLE,
    REGIONAL_EXAMPLE,
    UNRANKED_EXAMPLE,
)
from adresar.queries.text_sql import INDEXED_ROWS, QUERY_TERMS

_SEARCH_ROWS = f"""
    SELECT *, concat(
        '{{"isactive":', isactive, ',"updatedate":"', updatedate, '","objectid":', objectid,
        ',"id":', coalesce(id_::VARCHAR, 'null'), '}}'
    ) AS record_json
    FROM ({INDEXED_ROWS})
"""

SEARCH_TABLE = f"""
    SELECT id_, objectid, regioncode, fulladdress, geocoder_text, fts, record_json
    FROM ({_SEARCH_ROWS})
"""

POSTINGS = f"""
    SELECT term.lexeme, id_, objectid, regioncode, array_to_string(term.spots, ',') AS positions,
           len(term.spots)::INTEGER AS occurrences
    FROM (SELECT *, unnest(vector) AS term FROM ({INDEXED_ROWS}))
"""

_RANKED_HITS = f"""
    WITH search_rows AS MATERIALIZED ({_SEARCH_ROWS}), terms AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY request_id, atom_no) AS atom_size FROM ({QUERY_TERMS})
    ), clauses AS (
        SELECT request_id, clause_no, count(DISTINCT atom_no) FILTER (NOT negated) AS required,
               count(DISTINCT lexeme) FILTER (NOT negated) AS k
        FROM terms GROUP BY ALL
    ), found AS MATERIALIZED (
        SELECT * FROM terms JOIN (
            SELECT row_no, term.lexeme, unnest(term.spots) AS spot
            FROM (SELECT row_no, unnest(vector) AS term FROM search_rows)
        ) USING (lexeme)
    ), held AS (
        SELECT DISTINCT request_id, clause_no, atom_no, negated, row_no FROM found
        GROUP BY request_id, clause_no, atom_no, negated, row_no, if(phrase, spot - term_offset, 0)
        HAVING count(DISTINCT term_offset) = max(atom_size)
    ), holding AS (
        SELECT request_id, clause_no, row_no, k FROM held JOIN clauses USING (request_id, clause_no)
        WHERE NOT negated GROUP BY ALL HAVING count(*) = max(required)
        UNION ALL
        SELECT request_id, clause_no, row_no, k FROM clauses JOIN search_rows ON required = 0
        EXCEPT
        SELECT request_id, clause_no, row_no, k FROM held JOIN clauses USING (request_id, clause_no)
        WHERE negated
    ), spots AS (
        SELECT DISTINCT request_id, clause_no, row_no, k, lexeme, spot
        FROM found JOIN holding USING (request_id, clause_no, row_no) WHERE NOT negated
    ), covers AS (
        SELECT request_id, row_no, (2 + max(next_spot) - start - k) / k AS rank
        FROM (
            SELECT request_id, clause_no, row_no, k, a.spot AS start, min(b.spot) AS next_spot
            FROM spots a JOIN spots b USING (request_id, clause_no, row_no, k)
            WHERE b.spot >= a.spot GROUP BY request_id, clause_no, row_no, k, a.spot, b.lexeme
        ) GROUP BY request_id, clause_no, row_no, k, start HAVING count(*) = k
    )
    SELECT *, row_number() OVER (
        PARTITION BY request_id ORDER BY rank, length(fulladdress), id_, objectid, regioncode,
            fulladdress, geocoder_text, fts, record_json
    ) AS place
    FROM (
        SELECT request_id, row_no, min(rank) AS rank
        FROM holding LEFT JOIN covers USING (request_id, row_no) GROUP BY ALL
    ) JOIN search_rows USING (row_no)
"""


def _search_hits_sql(text: str, columns: str) -> str:
    return f"""
        WITH address_requests AS (SELECT 1 AS request_id, '{text}' AS request_text)
        SELECT {columns} FROM ({_RANKED_HITS})
    """


UNRANKED_EXAMPLE_HITS = _search_hits_sql(
    UNRANKED_EXAMPLE, "id_, objectid, fulladdress, fts, geocoder_text"
)

RANKED_EXAMPLE_HITS = _search_hits_sql(
    RANKED_EXAMPLE, "place, id_, objectid, fulladdress, fts, geocoder_text, rank"
)

REGIONAL_EXAMPLE_HITS = f"""
    SELECT row_number() OVER (ORDER BY overall) AS place, id_, objectid, regioncode, fulladdress,
           fts, geocoder_text, rank
    FROM ({_search_hits_sql(REGIONAL_EXAMPLE, "* RENAME (place AS overall)")})
    WHERE regioncode::INTEGER IN ({", ".join(EXAMPLE_REGIONS)})
"""

HIT_COUNTS = f"""
    SELECT request_id, count(place) AS hit_count, count(*) FILTER (isactive) AS active_hit_count
    FROM address_requests LEFT JOIN ({_RANKED_HITS}) USING (request_id) GROUP BY request_id
"""

BEST_MATCHES = f"""
    SELECT request_id, place IS NOT NULL AS matched, id_, objectid, hits.regioncode, fulladdress,
           geocoder_text, record_json, rank
    FROM address_requests LEFT JOIN (FROM ({_RANKED_HITS}) WHERE place = 1) hits USING (request_id)
"""

TOP_CANDIDATES = f"""
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY hit_no)::INTEGER AS place,
           id_, objectid, fulladdress, rank
    FROM (
        SELECT * EXCLUDE (place), place AS hit_no FROM ({_RANKED_HITS})
        QUALIFY hit_no = min(hit_no) OVER (PARTITION BY request_id, objectid)
    )
    QUALIFY place <= 5
"""
